"""Properties of the physical plans that decide whether the jobs hold up on a cluster."""

import threading

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_cell, header, write_tables, write_year_folders
from tests.comparing import assert_matches_sql
from tests.measuring import count_records_read, collect_stage_metrics
from wardledger.forms import study_folders
from wardledger.operators.cell_profiles import cell_totals, resolve_values_with_year
from wardledger.operators.extraction import attach_cell_copies, extract_wide
from wardledger.operators.panel import classify_reports
from wardledger.queries import (
    audits,
    descriptive,
    extraction,
    panel,
    size_effects,
    study,
)
from wardledger.sources.inputs import read_filings
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import STANDARD_MAP


def get_executed_plan(rows: DataFrame) -> str:
    """The plan as adaptive execution finally ran it."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(rows: DataFrame) -> float:
    tasks = (
        materialize(rows)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [task["count"] for task in tasks.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_if_large(settings):
    """Shrink Spark's size limits, so that a few megabytes behave as terabytes would."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def test_a_chain_with_a_third_of_all_reports_is_split_over_tasks(spark, as_if_large):
    reports = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "id AS report",
        "if(id % 3 = 0, 'chain', string(id)) AS provider_number",
        "2012 + int(id % 3) AS fyear",
        "date'2012-01-01' + int(id % 97) AS fy_start",
        "date'2012-12-31' AS fy_end",
    )
    assert largest_task_share(classify_reports(reports)) < 0.1


def test_a_header_repeated_for_a_third_of_all_rows_is_split_over_tasks(
    spark, as_if_large
):
    rows = materialize(
        spark.range(0, 90_000, numPartitions=16).selectExpr(
            "'v2010' AS form_version",
            "2012 AS folder_year",
            "if(id % 3 = 0, 7, id) AS rpt_rec_num",
            *[
                f"string(id) AS {name}"
                for name in ("prvdr_num", "npi", "rpt_stus_cd", "proc_dt")
            ],
            *[f"'' AS {name}" for name in ("fy_bgn_dt", "fy_end_dt", "fi_creat_dt")],
            "if(id % 2 = 0, 'S300001', 'S200001') AS wksht_cd",
            "if(id % 2 = 0, '01400', '00200') AS line_num",
            "if(id % 2 = 0, '00200', '00300') AS clmn_num",
            "'50' AS itm_val_num",
        )
    )
    wide = extract_wide(Filings(rows, rows, rows), STANDARD_MAP.only(["beds", "zip"]))
    assert largest_task_share(wide) < 0.1


def test_all_variables_come_from_one_filtered_scan_per_table(
    spark, settings, tiny_tables
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    filings = read_filings(spark, tiny_tables).within(study_folders())
    plan = get_executed_plan(extract_wide(filings, STANDARD_MAP))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "_cells.parquet" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "In(wksht_cd" in scan
        assert "GreaterThanOrEqual(folder_year,1998)" in scan


def test_a_count_reads_only_the_columns_it_needs(spark, tiny_tables):
    plan = get_executed_plan(descriptive.reports_per_year(spark, tiny_tables))
    assert (
        "ReadSchema: struct<fy_end_dt:string,form_version:string,folder_year:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        size_effects.nearest_neighbors,
        descriptive.price_density,
        audits.cell_totals_by_year,
    ],
)
def test_plans_pair_rows_only_by_key_and_stay_in_the_jvm(spark, tiny_tables, query):
    plan = get_executed_plan(query(spark, tiny_tables))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.mark.parametrize("query", [panel.classify_reports, panel.build_panel])
def test_results_stay_whole_when_shuffle_files_are_lost(
    spark, as_if_large, tiny_tables, query
):
    """Forgetting an executor's map outputs is what the scheduler does when it loses one."""
    environment = spark._jsc.sc().env()
    finished = threading.Event()

    def lose_executor_three_times() -> None:
        for _ in range(3):
            finished.wait(0.7)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )

    losses = threading.Thread(target=lose_executor_three_times)
    losses.start()
    try:
        assert_matches_sql(query(spark, tiny_tables), query.__name__, tiny_tables)
    finally:
        finished.set()
        losses.join()


@pytest.mark.parametrize("query", [panel.build_panel, study.run_study])
def test_a_build_reads_the_raw_cells_once(spark, tmp_path, query):
    rows = []
    for form, year in study_folders():
        rows += [
            header(1, form=form, folder=year),
            make_cell(1, "zip", "01234", form, year),
        ]
        rows += [make_cell(1, "beds", "50", form, year)] * 1000
    folder = write_tables(tmp_path, rows)
    assert count_records_read(
        spark, lambda: query(spark, folder).collect()
    ) < 1.1 * len(rows)


def test_the_study_opens_only_its_own_year_folders(spark, tmp_path):
    rows = [
        header(1),
        make_cell(1, "beds", "5"),
        *[make_cell(1, "beds", "5", folder=2018)] * 50,
    ]
    folder = write_year_folders(tmp_path, rows)
    assert (
        count_records_read(spark, extraction.harmonize_reports(spark, folder).collect)
        == 2
    )


def test_cell_totals_shuffle_the_cells_once_and_split_a_huge_report(spark, as_if_large):
    folder = ("'v2010' AS form_version", "2012 AS folder_year")
    cells = spark.range(0, 90_000, numPartitions=16).selectExpr(
        *folder,
        "if(id % 3 = 0, 7, id DIV 300) AS rpt_rec_num",
        "'H000000' AS wksht_cd",
        "string(id % 300) AS line_num",
        "'00100' AS clmn_num",
        "'50' AS itm_val_num",
    )
    reports = spark.range(300).selectExpr(*folder, "id AS report", "2012 AS fyear")
    cells = materialize(cells)
    reports = materialize(reports)
    shuffled = collect_stage_metrics(
        spark, cell_totals(cells, reports).collect, "shuffleWriteRecords"
    )
    assert [rows for rows in shuffled if rows > 20_000] == [90_000]

    distinct = cells.withColumn(
        "line_num", F.monotonically_increasing_id().cast("string")
    )
    assert (
        largest_task_share(
            resolve_values_with_year(materialize(distinct), reports, salts=16)
        )
        < 0.15
    )


@pytest.mark.parametrize(
    ("query", "checkpoints"),
    [
        (descriptive.hospitals_per_year, 0),
        (descriptive.distinct_providers, 0),
        (descriptive.analysis_sample, 1),
        (descriptive.price_distribution, 1),
    ],
)
def test_queries_write_few_checkpoints(
    spark, tiny_tables, monkeypatch, query, checkpoints
):
    frames, written = type(spark.range(1)), []
    checkpoint = frames.checkpoint
    monkeypatch.setattr(
        frames, "checkpoint", lambda rows: written.append(1) or checkpoint(rows)
    )
    # A path of its own keeps a panel that other tests share from being used.
    query(spark, f"{tiny_tables}/.").collect()
    assert len(written) == checkpoints


def test_passing_and_merging_share_one_scan_of_the_cells(spark, as_if_large, tmp_path):
    folder = write_tables(
        tmp_path, [header(1), header(2), *[make_cell(1, "beds", "50")] * 10_000]
    )
    assert (
        count_records_read(spark, lambda: descriptive.analysis_sample(spark, folder))
        < 11_000
    )


def test_a_cell_filed_for_a_third_of_all_rows_is_shown_by_many_tasks(
    spark, as_if_large
):
    folder = ("'v2010' AS form_version", "2012 AS folder_year")
    address = ("'S300001' AS wksht_cd", "'01400' AS line_num", "'00200' AS clmn_num")
    cells = spark.range(0, 90_000, numPartitions=16).selectExpr(
        *folder,
        *address,
        "if(id % 3 = 0, 7, id) AS rpt_rec_num",
        "string(id) AS itm_val_num",
    )
    reports = spark.range(90_000).selectExpr(*folder, "id AS report")
    shown = attach_cell_copies(
        reports, Filings(*[materialize(cells)] * 3), STANDARD_MAP, "beds"
    )
    assert largest_task_share(shown) < 0.1


def test_a_saved_key_with_a_third_of_all_rows_is_read_by_many_tasks(
    spark, store, as_if_large
):
    rows = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )
    table = store.table("t")
    table.save(rows)
    table.upsert(rows.where("key % 3 = 2"), ["key"])
    assert largest_task_share(table.read()) < 0.1
