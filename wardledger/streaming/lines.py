"""Streaming ingestion of delivered CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.forms import ALPHA_KIND, HEADER_KIND, NUMERIC_KIND
from wardledger.operators.extraction import select_report_header
from wardledger.schemas import INPUT_SCHEMAS, REPORT_KEY
from wardledger.sources import deliveries
from wardledger.sources.inline import create_inline_table
from wardledger.sources.store import Store
from wardledger.streaming.sinks import start, start_upsert_stream

LATEST_HEADERS = "latest_headers"
INGESTED_LINES = "ingested_lines"

# Maps each of the four destination tables to the batch scan that produces the same rows.
DESTINATION_SCANNERS = {
    HEADER_KIND: deliveries.scan_reports,
    NUMERIC_KIND: deliveries.scan_numeric_cells,
    ALPHA_KIND: deliveries.scan_alpha_cells,
    deliveries.REJECTED: deliveries.rejected_lines,
}


def ingest_lines(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each line to one of three typed tables, or quarantine it with a rejection reason.

    The tables are partitions of a single Parquet sink, so each line is read and parsed once, and
    the sink's metadata log provides exactly-once semantics across restarts.
    """
    writer = (
        deliveries.route_lines(lines)
        .writeStream.format("parquet")
        .partitionBy("destination")
    )
    return start(
        writer.option("path", store.path(INGESTED_LINES)),
        store,
        INGESTED_LINES,
        interval,
    )


def _empty_lines_df(store: Store) -> DataFrame:
    return create_inline_table(store.spark, [], INPUT_SCHEMAS["delivery_lines"].toDDL())


def _read_ingest_sink(store: Store) -> DataFrame:
    schema = deliveries.route_lines(_empty_lines_df(store)).schema
    return store.spark.read.schema(schema).parquet(store.path(INGESTED_LINES))


def read_ingested(store: Store, destination: str) -> DataFrame:
    """Read one of the four tables written by `ingest_lines`; it is empty until a line arrives."""
    df = _read_ingest_sink(store).filter(F.col("destination") == destination)
    if destination == NUMERIC_KIND:
        df = df.withColumn("itm_val_num", F.col("number"))
    return df.select(DESTINATION_SCANNERS[destination](_empty_lines_df(store)).columns)


def count_ingested_lines(store: Store) -> DataFrame:
    """Count the accepted and rejected lines in the ingest sink for each delivered file."""
    is_rejected = F.col("destination") == deliveries.REJECTED
    counts = F.count_if(~is_rejected).alias("accepted"), F.count_if(is_rejected).alias(
        "rejected"
    )
    return _read_ingest_sink(store).groupBy("delivered_on", "file_path").agg(*counts)


def track_latest_headers(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each report's latest header, by delivery date then line ID, into `latest_headers`.

    The aggregation state holds the latest header seen, so a late-arriving older line has no effect.
    """
    order_cols = ("delivered_on", "line_id")
    headers = select_report_header(
        deliveries.scan_reports(lines), (*REPORT_KEY, *order_cols)
    )
    max_header = F.max(
        F.struct(*order_cols, "provider_number", "status", "fy_start", "fy_end")
    )
    latest_df = headers.groupBy(*REPORT_KEY).agg(max_header.alias("header"))
    return start_upsert_stream(
        latest_df.select(*REPORT_KEY, "header.*"),
        REPORT_KEY,
        store,
        LATEST_HEADERS,
        interval,
    )
