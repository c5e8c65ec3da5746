"""Pre-build data quality gate: fail on faults, or quarantine the affected reports."""

import logging
from enum import StrEnum
from functools import partial

from wardledger.errors import DataQualityError
from wardledger.operators.faults import find_faults, split_by_faults
from wardledger.session import run_concurrently
from wardledger.sources.store import Store
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

logger = logging.getLogger(__name__)

FAULTS_TABLE = "faults"
QUARANTINE_TABLE = "quarantined_reports"


class OnFault(StrEnum):
    """How a build handles invalid dates and numbers: read as null, fail, or quarantine."""

    CONTINUE = "continue"
    STOP = "stop"
    SCREEN = "screen"


def inspect_filings(
    filings: Filings, variable_map: VariableMap, store: Store, on_fault: OnFault
) -> None:
    """Validate the filings, save all faults to the `faults` table, and apply the fault policy.

    `STOP` raises `DataQualityError` before any other table is written. `SCREEN` saves all headers
    and cells of the invalid reports under `quarantined_reports`.
    """
    table = store.table(FAULTS_TABLE)
    faults = table.save(find_faults(filings, variable_map))
    if fault_count := faults.count():
        message = (
            f"The input has {fault_count} faults, such as {faults.first().asDict()}"
        )
        if on_fault == OnFault.STOP:
            raise DataQualityError(f"{message}; see {table.path}")
        logger.warning("%s; see %s", message, table.path)
    if on_fault == OnFault.SCREEN:
        _, invalid_filings = split_by_faults(filings, faults)
        run_concurrently(
            store.spark,
            partial(
                store.table(f"{QUARANTINE_TABLE}/report_headers").save,
                invalid_filings.headers,
            ),
            partial(
                store.table(f"{QUARANTINE_TABLE}/numeric_cells").save,
                invalid_filings.numeric_cells,
            ),
            partial(
                store.table(f"{QUARANTINE_TABLE}/alpha_cells").save,
                invalid_filings.alpha_cells,
            ),
        )


def get_accepted_filings(filings: Filings, store: Store, on_fault: OnFault) -> Filings:
    """Return already inspected filings, excluding quarantined reports under `SCREEN`."""
    if on_fault != OnFault.SCREEN:
        return filings
    valid_filings, _ = split_by_faults(filings, store.table(FAULTS_TABLE).read())
    return valid_filings


def apply_quality_gate(
    filings: Filings, variable_map: VariableMap, store: Store, on_fault: OnFault
) -> Filings:
    """Validate the filings, unless the policy is `CONTINUE`, and return the accepted ones."""
    if on_fault != OnFault.CONTINUE:
        inspect_filings(filings, variable_map, store, on_fault)
    return get_accepted_filings(filings, store, on_fault)
