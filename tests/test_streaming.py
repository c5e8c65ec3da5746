"""Tests for the streaming jobs, covering out-of-order input, restarts and micro-batch replay."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_rows
from tests.building import make_cell, make_delivery, make_input_df, header, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import count_records_read
from wardledger import cli
from wardledger.queries import streams
from wardledger.schemas import FOLDER_KEY, INPUT_SCHEMAS
from wardledger.sources.inputs import read_filings
from wardledger.sources.store import Store
from wardledger.sources.tables import stream_table
from wardledger.sources.variable_map import STANDARD_MAP
from wardledger.streaming import filings, lines


def run_stream(stream: str, input_dir: Path, store: Store) -> None:
    cli.main(["stream", stream, "--input", str(input_dir), "--output", store.root])


def uncommit_last_batch(store: Store) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(store.path("stream_checkpoints")).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def feed_incrementally(stream: str, table: str, input_dir: Path, store: Store) -> str:
    rows = generate_edge_case_rows(reports=120)
    write_tables(input_dir, rows, [name for name in INPUT_SCHEMAS if name != table])
    write_tables(input_dir, rows[0::2], [table])
    run_stream(stream, input_dir, store)
    uncommit_last_batch(store)
    write_tables(input_dir, rows[1::2], [table])
    run_stream(stream, input_dir, store)
    return str(input_dir)


@pytest.mark.parametrize(
    ("stream", "table", "output", "statement"),
    [
        ("headers", "delivery_lines", lines.LATEST_HEADERS, "stream_latest_headers"),
        (
            "duplicates",
            "report_headers",
            filings.DUPLICATE_FILINGS,
            "stream_duplicate_filings",
        ),
        (
            "measures",
            "numeric_cells",
            filings.REPORT_MEASURES,
            "stream_extract_measures",
        ),
        ("panel", "report_headers", filings.LIVE_PANEL, "build_panel"),
    ],
)
def test_streaming_output_matches_batch_result(
    store, tmp_path, stream, table, output, statement
):
    input_dir = feed_incrementally(stream, table, tmp_path / "raw", store)
    assert_matches_sql(store.table(output).read(), statement, input_dir)


def test_every_line_is_ingested_exactly_once(store, tmp_path):
    input_dir = feed_incrementally("lines", "delivery_lines", tmp_path / "raw", store)
    statements = [
        "scan_report_files",
        "scan_numeric_files",
        "scan_alpha_files",
        "quarantine_lines",
    ]
    for table, statement in zip(lines.DESTINATION_SCANNERS, statements, strict=True):
        assert_matches_sql(lines.read_ingested(store, table), statement, input_dir)


def test_late_report_updates_or_deletes_its_panel_row(store, tmp_path):
    write_tables(
        tmp_path, [make_cell(report_id, "tot_charges", "10") for report_id in (1, 2)]
    )
    steps = [
        (header(1, end="06/30/2012"), [("unique reports", 10.0)]),
        (header(2, start="07/01/2012"), [("total for year", 20.0)]),
        (header(3, start=None), []),
    ]
    for new_header, expected in steps:
        write_tables(tmp_path, [new_header], ["report_headers"])
        run_stream("panel", tmp_path, store)
        panel_df = store.table(filings.LIVE_PANEL).read()
        assert_same_rows(panel_df.select("source", "tot_charges"), expected)


def test_measures_stream_handles_empty_header_table(store, tmp_path):
    write_tables(tmp_path, [make_cell(1, "beds", "10")])
    run_stream("measures", tmp_path, store)
    assert store.table(filings.REPORT_MEASURES).read().collect() == []


def test_streams_table_partitioned_by_folder_key(spark, store, tmp_path):
    headers_df = make_input_df(
        spark, "report_headers", [header(1), header(2, folder=2013)]
    )
    headers_df.write.partitionBy(*FOLDER_KEY).parquet(
        str(tmp_path / "report_headers.parquet")
    )
    run_stream("duplicates", tmp_path, store)
    assert store.table(filings.DUPLICATE_FILINGS).read().first().total_reports == 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_ingest_lines, "stream_ingest_lines"),
        (streams.stream_latest_headers, "stream_latest_headers"),
        (streams.stream_duplicate_filings, "stream_duplicate_filings"),
        (streams.stream_extract_measures, "stream_extract_measures"),
        (streams.stream_panel, "build_panel"),
    ],
)
def test_source_without_files_returns_empty_table(spark, tmp_path, query, statement):
    for name in INPUT_SCHEMAS.keys() - {"variable_map"}:
        (tmp_path / "bare" / f"{name}.parquet").mkdir(parents=True)
    result_df = query(spark, str(tmp_path / "bare"))
    assert_matches_sql(result_df, statement, write_tables(tmp_path / "empty", []))


def test_ingestion_reads_each_line_once(spark, store, tmp_path):
    write_tables(tmp_path, make_delivery("2020-01-17", map(header, range(100))))
    assert (
        count_records_read(spark, lambda: run_stream("lines", tmp_path, store)) == 100
    )


@pytest.mark.parametrize(
    ("job", "part", "table"),
    [
        (filings.maintain_panel, "headers", "report_headers"),
        (filings.assemble_measures, "numeric_cells", "numeric_cells"),
    ],
)
def test_small_micro_batch_avoids_full_history_scan(
    spark, store, tmp_path, job, part, table
):
    history_size = 60_000
    cell_template = make_cell(0, "beds", "10")
    rows = [
        row
        for n in range(history_size)
        for row in (header(n, str(n)), cell_template | {"rpt_rec_num": n})
    ]
    input_dir = write_tables(tmp_path, rows)
    streaming_filings = replace(
        read_filings(spark, input_dir), **{part: stream_table(spark, input_dir, table)}
    )
    query = job(
        streaming_filings,
        STANDARD_MAP.only(["beds"]),
        store,
        interval="50 milliseconds",
    )

    def process_late_record() -> None:
        late_df = make_input_df(
            spark, table, [header(7, "7"), make_cell(7, "beds", "11")]
        ).coalesce(1)
        late_df.write.mode("append").parquet(f"{input_dir}/{table}.parquet")
        while query.lastProgress.batchId < 1:
            query.processAllAvailable()

    try:
        query.processAllAvailable()
        assert 0 < count_records_read(spark, process_late_record) < history_size / 5
    finally:
        query.stop()
