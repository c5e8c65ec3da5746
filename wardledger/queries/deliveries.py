"""Queries that parse incremental deliveries and apply restatements to the reports and panel."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators import restatement
from wardledger.operators.panel_audits import find_restatements
from wardledger.plans import deliveries as jobs
from wardledger.queries.loading import create_scratch_store, study_reports
from wardledger.session import run_concurrently
from wardledger.sources import deliveries
from wardledger.sources.inputs import read_variable_map
from wardledger.sources.store import Store
from wardledger.sources.tables import read_table


def _read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_lines")


def _ingest_deliveries(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    return jobs.ingest_deliveries(
        _read_delivery_lines(spark, folder), read_variable_map(spark, folder), store
    )


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered report headers with their 18-column schema, adding form and folder year."""
    return deliveries.scan_reports(_read_delivery_lines(spark, folder))


def scan_numeric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered numeric cells, with codes as strings and values as numbers."""
    return deliveries.scan_numeric_cells(_read_delivery_lines(spark, folder))


def scan_alpha_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered text cells, preserving commas, quotes and leading zeros."""
    return deliveries.scan_alpha_cells(_read_delivery_lines(spark, folder))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed delivery lines and return them with their rejection reasons."""
    return jobs.quarantine_lines(
        _read_delivery_lines(spark, folder), create_scratch_store(spark)
    )


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivered year folder has all three of its files."""
    return deliveries.build_folder_manifest(_read_delivery_lines(spark, folder))


def extract_delivered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed wide reports for each delivery, quarantining malformed lines."""
    return _ingest_deliveries(spark, folder, create_scratch_store(spark))


def upsert_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert restated and late-arriving reports and return the saved report table."""
    store = create_scratch_store(spark)
    _, delivered_reports = run_concurrently(
        spark,
        lambda: jobs.init_report_table(study_reports(spark, folder), store),
        lambda: _ingest_deliveries(spark, folder, store),
    )
    return jobs.merge_deliveries(delivered_reports, store)


def refresh_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all deliveries and return the saved panel, rewriting only affected hospital-years."""
    store = create_scratch_store(spark)

    def save_initial_panel() -> None:
        jobs.init_report_table(study_reports(spark, folder), store)
        jobs.refresh_panel(store)

    _, delivered_reports = run_concurrently(
        spark, save_initial_panel, lambda: _ingest_deliveries(spark, folder, store)
    )
    jobs.merge_deliveries(delivered_reports, store)
    return jobs.refresh_panel(store)


def panel_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospital-years added, removed or restated by deliveries, with the change in charges."""
    charge_columns = ["tot_charges"]
    delivered_reports = restatement.delivered_reports(
        _read_delivery_lines(spark, folder),
        read_variable_map(spark, folder).only(charge_columns),
    )
    panel_before, panel_after = restatement.build_affected_panels(
        study_reports(spark, folder, charge_columns), delivered_reports
    )
    return find_restatements(panel_before, panel_after)
