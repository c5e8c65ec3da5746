"""Panel job: build and save the hospital-year panel from both forms' wide tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardledger.forms import FORMS, Form, study_folders
from wardledger.functions.periods import in_years
from wardledger.operators.harmonization import (
    count_unreadable_dates,
    harmonize,
    union_forms,
)
from wardledger.operators.panel import STRICT_RULES, PanelRules, build_panel, sort_panel
from wardledger.plans.extraction import run_extraction, get_wide_table
from wardledger.plans.gate import OnFault, apply_quality_gate
from wardledger.schemas import DATE_COLUMNS
from wardledger.session import run_concurrently
from wardledger.sources.store import PARQUET, VersionedTable, Store
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

logger = logging.getLogger(__name__)


def get_panel_table(store: Store, rules: PanelRules = STRICT_RULES) -> VersionedTable:
    """Return a handle to the panel table for the given rules."""
    return store.table("panel_lenient" if rules.lenient else "panel")


def read_wide_tables(store: Store, file_format: str = PARQUET) -> DataFrame:
    """Read and union the saved wide tables of both forms."""
    return union_forms(
        {form: get_wide_table(store, form, file_format).read() for form in FORMS}
    )


def run_panel_build(
    filings: Filings,
    variable_map: VariableMap,
    store: Store,
    rules: PanelRules = STRICT_RULES,
    file_format: str = PARQUET,
    *,
    forms: Sequence[Form] = FORMS,
    strict: bool = False,
    on_fault: OnFault = OnFault.CONTINUE,
) -> DataFrame:
    """Extract both forms, build the panel from their wide tables, and return the saved panel.

    `forms` can override each form's years. With `strict`, malformed input fails the job.
    `on_fault` configures the quality gate, which runs first. A build that fails validation leaves
    the existing tables unchanged.
    """
    filings = apply_quality_gate(
        filings.within(study_folders(forms)), variable_map, store, on_fault
    )
    run_extraction(
        filings, variable_map, forms, store, file_formats=[file_format], strict=strict
    )
    return save_panel(store, rules, file_format)


def save_panel(
    store: Store, rules: PanelRules = STRICT_RULES, file_format: str = PARQUET
) -> DataFrame:
    """Build the panel from the saved wide tables and save it sorted by provider and year.

    Also writes counts of unparseable dates to `unreadable_dates`, since each becomes null and may
    drop a hospital-year from the panel. A rerun overwrites both tables.
    """
    wide_df = read_wide_tables(store, file_format)

    def build_and_save() -> DataFrame:
        panel = sort_panel(build_panel(harmonize(wide_df), rules))
        return get_panel_table(store, rules).save(panel, file_format=file_format)

    saved_panel, _ = run_concurrently(
        store.spark, build_and_save, lambda: _report_unreadable_dates(wide_df, store)
    )
    return saved_panel


def _report_unreadable_dates(wide_df: DataFrame, store: Store) -> None:
    counts = store.table("unreadable_dates").save(count_unreadable_dates(wide_df))
    for field, unreadable_count in counts.filter("unreadable > 0").take(
        len(DATE_COLUMNS)
    ):
        logger.warning(
            "%d values of %s could not be read as dates", unreadable_count, field
        )


def save_snapshot(panel: DataFrame, store: Store) -> None:
    """Save the full panel partitioned by year, overwriting any previous snapshot."""
    # Rebalance to limit the files per partition while still splitting skewed years across tasks.
    store.table("panel_by_year").save(
        panel.hint("rebalance", "year"), partition_by=["year"]
    )


def load_snapshot(store: Store, years: range) -> DataFrame:
    """Read the given years from the snapshot. Partition pruning skips the other years' files."""
    return store.table("panel_by_year").read().filter(in_years("year", years))
