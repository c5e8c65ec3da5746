from tests.awkward import generate_edge_case_rows
from tests.building import header, make_delivery_line, write_tables
from tests.comparing import assert_same_rows, connect_duckdb
from wardledger import cli
from wardledger.plans.analysis import STRICT_STUDY
from wardledger.plans.vintages import VINTAGES_TABLE
from wardledger.queries.statements import load_sql
from wardledger.queries.study import study_vintages


def compute_expected_vintages(input_dir: str) -> list[tuple]:
    """Compute the expected vintages by rerunning the full study in DuckDB as of each delivery date."""
    connection = connect_duckdb(input_dir)
    connection.sql("CREATE TABLE all_lines AS FROM delivery_lines")
    delivery_dates = connection.sql(
        "SELECT DISTINCT delivered_on FROM all_lines"
    ).fetchall()
    sample_sql, effects_sql = (
        load_sql(name, panel_input="upsert_reports")
        for name in ("analysis_sample", "ate_table")
    )
    rows = []
    for (as_of,) in [(None,), *delivery_dates]:
        as_of_filter = f"delivered_on <= '{as_of}'" if as_of else "false"
        connection.sql(
            f"CREATE OR REPLACE VIEW delivery_lines AS FROM all_lines WHERE {as_of_filter}"
        )
        panel_size = len(connection.sql(load_sql("refresh_panel")).fetchall())
        arms = [
            arm
            for (arm,) in connection.sql(
                f"SELECT penalty FROM ({sample_sql})"
            ).fetchall()
        ]
        effects = connection.sql(effects_sql).fetchall()
        rows += [
            (as_of, name, panel_size, len(arms), sum(arms), ate, se)
            for name, ate, se in effects
        ]
    return rows


def test_each_vintage_matches_point_in_time_recomputation(spark, tmp_path):
    invalid_line = make_delivery_line(99, "2020-05-05", "notes.bak", None)
    input_dir = write_tables(
        tmp_path, [*generate_edge_case_rows(reports=1000), invalid_line]
    )
    expected = compute_expected_vintages(input_dir)
    assert len({row[-2] for row in expected} - {None}) > 1
    assert_same_rows(study_vintages(spark, input_dir), expected)


def test_rerun_without_deliveries_or_sample_overwrites_with_one_empty_vintage(
    spark, store, tmp_path
):
    table = STRICT_STUDY.result_table(store, VINTAGES_TABLE)
    table.save(spark.range(9))
    cli.main(
        [
            "vintages",
            "--input",
            write_tables(tmp_path, [header(1)]),
            "--output",
            store.root,
        ]
    )
    expected = [
        (None, name, 1, 0, 0, None, None) for name in ("INV", "MAH", "IPW", "OLS")
    ]
    assert_same_rows(table.read(), expected)
