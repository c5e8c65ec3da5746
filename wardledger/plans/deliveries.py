"""Incremental jobs: ingest deliveries, merge them into the report table, and refresh the panel.

Each job ends in a single commit and is idempotent, so an interrupted job can simply be rerun.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from wardledger.errors import StaleTableError
from wardledger.forms import FORMS
from wardledger.operators import restatement
from wardledger.operators.harmonization import harmonize
from wardledger.operators.panel import STRICT_RULES, PanelRules, build_panel
from wardledger.plans.extraction import get_wide_table
from wardledger.plans.panel import read_wide_tables
from wardledger.schemas import FOLDER_KEY, PANEL_KEY, REPORT_KEY
from wardledger.session import run_concurrently
from wardledger.sources.deliveries import build_folder_manifest, rejected_lines
from wardledger.sources.scratch import materialize
from wardledger.sources.store import Store
from wardledger.sources.variable_map import VariableMap

logger = logging.getLogger(__name__)

REPORTS_TABLE = "current_reports"
PANEL_TABLE = "current_panel"
QUARANTINE_TABLE = "quarantined_lines"
MANIFEST_TABLE = "delivered_folders"
# Metadata key for the wide table versions that the report table was initialized from.
_EXTRACTION_VERSION_KEY = "extraction"


def quarantine_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Upsert malformed lines into the quarantine table and return the table.

    Re-ingesting a file replaces its previously quarantined lines.
    """
    file_key = ["delivered_on", "file_path"]
    table = store.table(QUARANTINE_TABLE)
    table.upsert(
        rejected_lines(lines), file_key, touched=lines.select(*file_key).distinct()
    )
    return table.read()


def ingest_deliveries(
    lines: DataFrame, variable_map: VariableMap, store: Store
) -> DataFrame:
    """Parse delivered lines into harmonized reports, quarantining malformed lines.

    The `delivered_folders` table records which year folders are missing a file.
    """
    reports, _, _ = run_concurrently(
        store.spark,
        lambda: materialize(restatement.delivered_reports(lines, variable_map)),
        lambda: quarantine_lines(lines, store),
        lambda: _report_incomplete_folders(lines, store),
    )
    return reports


def _report_incomplete_folders(lines: DataFrame, store: Store) -> None:
    table = store.table(MANIFEST_TABLE)
    table.upsert(build_folder_manifest(lines), ["delivered_on", *FOLDER_KEY])
    if incomplete_count := table.read().filter("NOT complete").count():
        logger.warning(
            "%d delivered year folders lack a file; see %s",
            incomplete_count,
            table.path,
        )


def init_report_table(reports: DataFrame, store: Store) -> None:
    """Create the merge target for deliveries from harmonized reports, if it does not exist."""
    table = store.table(REPORTS_TABLE)
    if table.version() is None:
        table.save(restatement.to_initial_state(reports))


def init_from_extraction(store: Store, *, rebuild: bool = False) -> None:
    """Initialize the report table from the saved wide tables, or verify that it is not stale.

    Raises `StaleTableError` if there is a newer extraction. With `rebuild`, the table is instead
    rebuilt from that extraction, and previously delivered reports are merged back in.
    """
    table = store.table(REPORTS_TABLE)
    metadata = {
        _EXTRACTION_VERSION_KEY: [
            get_wide_table(store, form).version() for form in FORMS
        ]
    }
    if table.note(_EXTRACTION_VERSION_KEY) == metadata[_EXTRACTION_VERSION_KEY]:
        return
    reports = restatement.to_initial_state(harmonize(read_wide_tables(store)))
    if table.version() is not None:
        if not rebuild:
            raise StaleTableError(
                f"{table.path} is older than the extraction; rebuild it"
            )
        delivered_reports = (
            table.read().filter("delivered_on IS NOT NULL").drop("action")
        )
        upserts = materialize(
            restatement.get_report_upserts(reports, delivered_reports)
        )
        unchanged_reports = reports.join(upserts, list(REPORT_KEY), "anti")
        reports = unchanged_reports.unionByName(upserts, allowMissingColumns=True)
    table.save(reports, notes=metadata)


def merge_deliveries(delivered_reports: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest delivery of each report and return the full report table.

    `delivered_reports` is the output of `ingest_deliveries`. Only the latest rows are written, so
    out-of-order and duplicate deliveries are safe.
    """
    table = store.table(REPORTS_TABLE)
    upserts = materialize(
        restatement.get_report_upserts(table.read(), delivered_reports)
    )
    if not upserts.isEmpty():
        table.upsert(upserts, REPORT_KEY)
    return table.read()


def refresh_panel(store: Store, rules: PanelRules = STRICT_RULES) -> DataFrame:
    """Incrementally refresh the panel from the report table and return it.

    The panel's metadata records the last report table version processed. Only hospital-years
    affected by changes since that version are recomputed and written. A full refresh runs on the
    first call, when the rules change, or after the report table is rebuilt.
    """
    reports_table = store.table(REPORTS_TABLE)
    panel_table = store.table(PANEL_TABLE)
    current_version = reports_table.version()
    current_reports = reports_table.read(current_version)
    metadata = {"reports_version": current_version, "rules": asdict(rules)}
    metadata[_EXTRACTION_VERSION_KEY] = reports_table.note(_EXTRACTION_VERSION_KEY)
    if any(
        panel_table.note(key) != metadata[key]
        for key in ("rules", _EXTRACTION_VERSION_KEY)
    ):
        return panel_table.save(build_panel(current_reports, rules), notes=metadata)

    processed_version = panel_table.note("reports_version")
    if processed_version != current_version:
        previous_reports = reports_table.read(processed_version)
        changes = materialize(
            restatement.get_changes_between(previous_reports, current_reports)
        )
        affected_keys = restatement.get_affected_hospital_years(
            previous_reports, changes
        )
        panel_table.upsert(
            restatement.resolve_affected_years(current_reports, affected_keys, rules),
            PANEL_KEY,
            touched=affected_keys.toDF(*PANEL_KEY),
            notes=metadata,
        )
    return panel_table.read()
