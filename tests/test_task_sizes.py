"""More input gives more tasks, and neither larger ones nor a plan that shuffles more per row."""

import gzip

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_cell, write_year_folders
from tests.comparing import assert_matches_sql
from tests.measuring import collect_stage_metrics
from wardledger.forms import FORM_2010, NUMERIC_KIND
from wardledger.operators.cell_profiles import resolve_values_with_year
from wardledger.operators.extraction import pivot_cells
from wardledger.operators.input_audits import find_duplicate_candidates
from wardledger.queries import audits, streams
from wardledger.sources import sizing
from wardledger.sources.filesystem import Directory
from wardledger.sources.inputs import open_input
from wardledger.sources.year_folders import scan_files

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def small_tasks(monkeypatch):
    """Shrink a task's share, so that the tiny tables need more tasks than the session has."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**14)


def generate_cells_df(
    spark, count: int, report: str, line: str = "'00100'"
) -> DataFrame:
    return spark.range(0, count, numPartitions=8).selectExpr(
        "'v2010' AS form_version",
        "2012 AS folder_year",
        f"{report} AS report",
        "'H000000' AS wksht_cd",
        f"{line} AS line_num",
        "'00100' AS clmn_num",
        "'50' AS itm_val_num",
    )


def assert_tasks_scale_with_input(spark, settings, query, folder: str) -> None:
    settings(
        {
            SHUFFLE_PARTITIONS_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def run() -> None:
        assert_matches_sql(query(spark, folder), query.__name__, folder)

    due = int(
        sizing.create_sized_session(spark, folder).conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    assert due > 16 and due in collect_stage_metrics(spark, run, "numTasks")
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"


def test_a_sized_session_keeps_finer_settings(
    spark, settings, small_tasks, tiny_tables
):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings({SHUFFLE_PARTITIONS_KEY: "5000", advisory: "1k"})
    sized = sizing.create_sized_session(spark, tiny_tables).conf
    assert (sized.get(SHUFFLE_PARTITIONS_KEY), sized.get(advisory)) == ("5000", "1024")
    assert sized.get("spark.sql.files.maxPartitionBytes") == str(sizing.TASK_BYTES)


def test_compressed_csv_parts_are_not_packed_into_large_tasks(
    spark, small_tasks, tmp_path
):
    parts = tmp_path / FORM_2010.file_path(2012, NUMERIC_KIND)
    parts.mkdir(parents=True)
    lines = "".join(f"{n},S300001,01400,00200,{n * n}\n" for n in range(3000))
    count = 4 * spark.sparkContext.defaultParallelism + 10
    for number in range(count):
        (parts / f"part-{number}.csv.gz").write_bytes(gzip.compress(lines.encode()))
    scanned = scan_files(
        sizing.create_sized_session(spark, str(tmp_path)), str(tmp_path), NUMERIC_KIND
    )
    per_task = scanned.groupBy(F.spark_partition_id()).count().collect()
    assert [row["count"] for row in per_task] == [3000] * count


def test_each_cell_table_is_shuffled_once_into_its_variables(
    spark, settings, tiny_tables
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    variables = pivot_cells(*open_input(spark, tiny_tables))
    assert (
        sum(
            map(
                bool,
                collect_stage_metrics(spark, variables.collect, "shuffleWriteRecords"),
            )
        )
        == 2
    )


def test_over_a_million_repeats_are_found_without_shuffling_the_cells(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    found = find_duplicate_candidates(
        generate_cells_df(spark, 2_500_000, "if(id < 2200000, id DIV 2, id)")
    )
    counts = []
    counting = found.selectExpr("count_if(report < 1100000)", "count(*)")
    shuffled = collect_stage_metrics(
        spark, lambda: counts.extend(counting.first()), "shuffleWriteRecords"
    )
    assert 2_200_000 == counts[0] <= counts[1] < 2_201_000
    assert sum(shuffled) < 100


def test_the_repeat_audit_sizes_its_tasks(spark, settings, small_tasks, tiny_tables):
    assert_tasks_scale_with_input(
        spark, settings, audits.repeated_cell_audit, tiny_tables
    )


@pytest.mark.parametrize("name", ["plain", "a b+c"])
def test_csv_rows_get_their_year_without_decoding_a_path(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(F, "url_decode", lambda _: F.lit(""))
    rows = [make_cell(1, "beds", "5", folder=year) for year in (2011, 2012)]
    scanned = scan_files(spark, write_year_folders(tmp_path / name, rows), NUMERIC_KIND)
    assert sorted(row.folder_year for row in scanned.collect()) == [2011, 2012]


def test_csv_rows_get_their_year_under_another_spelling_of_the_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Directory, "uri_of", lambda *_: "other:/spelling")
    scanned = scan_files(
        spark, write_year_folders(tmp_path, [make_cell(1, "beds", "5")]), NUMERIC_KIND
    )
    assert [row.folder_year for row in scanned.collect()] == [2012]


def test_the_report_profile_sizes_its_tasks(spark, settings, small_tasks, tiny_tables):
    assert_tasks_scale_with_input(
        spark, settings, audits.report_cell_profile, tiny_tables
    )


def test_the_address_catalog_sizes_its_tasks(spark, settings, small_tasks, tiny_tables):
    assert_tasks_scale_with_input(
        spark, settings, audits.cell_address_catalog, tiny_tables
    )


def test_the_live_panel_sizes_its_tasks(spark, settings, small_tasks, tiny_tables):
    assert_tasks_scale_with_input(spark, settings, streams.stream_panel, tiny_tables)


def test_the_yearly_total_sizes_its_tasks(spark, settings, small_tasks, tiny_tables):
    assert_tasks_scale_with_input(
        spark, settings, audits.cell_totals_by_year, tiny_tables
    )


def test_a_larger_report_is_cut_into_more_parts(spark):
    cells = generate_cells_df(spark, 300_000, "7L", "string(id)")
    reports = generate_cells_df(spark, 1, "7L").withColumn("fyear", F.lit(2012))
    values = resolve_values_with_year(
        cells.withColumnRenamed("report", "rpt_rec_num"), reports, salts=8
    )
    parts = [part["count"] for part in values.groupBy("salt").count().collect()]
    assert sum(parts) == 300_000 and max(parts) < 12_000
