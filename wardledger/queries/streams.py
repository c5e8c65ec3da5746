"""Streaming queries that process all available data in an input table and return the output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardledger.queries.loading import create_scratch_store
from wardledger.sources.inputs import read_filings, read_variable_map
from wardledger.sources.sizing import create_sized_session
from wardledger.sources.tables import stream_table
from wardledger.streaming import filings, lines
from wardledger.streaming.sinks import await_termination


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest delivery lines and return per-file counts for the typed tables and quarantine."""
    store = create_scratch_store(spark)
    await_termination(
        lines.ingest_lines(stream_table(spark, folder, "delivery_lines"), store)
    )
    return lines.count_ingested_lines(store)


def stream_latest_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest header for each delivered report, regardless of arrival order."""
    store = create_scratch_store(spark)
    await_termination(
        lines.track_latest_headers(stream_table(spark, folder, "delivery_lines"), store)
    )
    return store.table(lines.LATEST_HEADERS).read()


def stream_duplicate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hospital-years with multiple reports as their headers arrive."""
    store = create_scratch_store(spark)
    await_termination(
        filings.flag_duplicate_filings(
            stream_table(spark, folder, "report_headers"), store
        )
    )
    return store.table(filings.DUPLICATE_FILINGS).read()


def stream_extract_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each report's numeric variables from the stream of cells."""
    store = create_scratch_store(spark)
    cells = stream_table(spark, folder, "numeric_cells")
    streaming_filings = replace(read_filings(spark, folder), numeric_cells=cells)
    await_termination(
        filings.assemble_measures(
            streaming_filings, read_variable_map(spark, folder), store
        )
    )
    return store.table(filings.REPORT_MEASURES).read()


def stream_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Update the panel incrementally as headers arrive, revising years affected by late filings."""
    spark = create_sized_session(spark, folder)
    store = create_scratch_store(spark)
    headers = stream_table(spark, folder, "report_headers")
    streaming_filings = replace(read_filings(spark, folder), headers=headers)
    await_termination(
        filings.maintain_panel(
            streaming_filings, read_variable_map(spark, folder), store
        )
    )
    return store.table(filings.LIVE_PANEL).read()
