import csv
import datetime
from pathlib import Path

import pytest
from tests.building import (
    make_cell,
    to_csv_line,
    make_delivery,
    make_filings,
    make_input_df,
    header,
    write_year_folders,
)
from tests.comparing import assert_same_rows
from wardledger import cli
from wardledger.errors import DataQualityError, StaleTableError
from wardledger.forms import FORM_2010
from wardledger.operators.extraction import extract_wide
from wardledger.operators.harmonization import harmonize
from wardledger.operators.restatement import delivered_reports
from wardledger.plans import deliveries
from wardledger.plans.extraction import run_extraction, get_wide_table
from wardledger.plans.panel import load_snapshot, get_panel_table, save_snapshot
from wardledger.plans.study import run_study
from wardledger.sources.inline import create_inline_table
from wardledger.sources.store import CSV, CURRENT_POINTER_FILE, VersionedTable, Store
from wardledger.sources.variable_map import STANDARD_MAP
from wardledger.sources.year_folders import scan_year_folders

CHARGES_MAP = STANDARD_MAP.only(["tot_charges"])


def fail_before_commit(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    """Simulate a job failure after a table's files are written but before they are committed."""
    original_publish = VersionedTable._publish

    def publish_or_fail(table, commit):
        if Path(table.path).name == table_name:
            raise InterruptedError
        original_publish(table, commit)

    monkeypatch.setattr(VersionedTable, "_publish", publish_or_fail)


class TestExtraction:
    ROWS = [
        header(1),
        make_cell(1, "beds", "N/A"),
        make_cell(1, "tot_charges", "5"),
        make_cell(1, "zip", "01234"),
    ]

    def test_saves_tables_from_year_folders_and_overwrites_on_rerun(
        self, store, tmp_path, caplog
    ):
        for rows in (self.ROWS, [header(2, folder=2013)]):
            raw = scan_year_folders(
                store.spark, write_year_folders(tmp_path / "raw", rows)
            )
            [wide_df] = run_extraction(raw, STANDARD_MAP, [FORM_2010], store)
        expected = [(1, 2012, None, 5.0, "01234"), (2, 2013, None, None, None)]
        assert_same_rows(
            wide_df.select("report", "year", "beds", "tot_charges", "zip"), expected
        )
        assert_same_rows(get_wide_table(store, FORM_2010, CSV).read(), wide_df)
        assert_same_rows(
            store.table("quarantined_cells_v2010").read().select("filed"), [("N/A",)]
        )
        assert (
            store.table("folder_gaps_v2010").read().count() == len(FORM_2010.years) - 1
        )
        assert (
            "Folder 2013 of form v2010 has no numeric_rows, alpha_rows" in caplog.text
        )

    def test_strict_mode_does_not_save_wide_table_on_invalid_values(self, spark, store):
        with pytest.raises(DataQualityError):
            run_extraction(
                make_filings(spark, self.ROWS),
                STANDARD_MAP,
                [FORM_2010],
                store,
                strict=True,
            )
        assert get_wide_table(store, FORM_2010).version() is None


def test_load_snapshot_prunes_year_partitions(spark, store):
    rows = [("a", 2007, 1.0), ("b", 2008, 2.0), ("b", 2008, 2.0), ("c", None, 3.0)]
    panel_df = create_inline_table(
        spark, rows, "provider_number STRING, year INT, beds DOUBLE"
    )
    save_snapshot(panel_df.limit(1), store)
    save_snapshot(panel_df, store)
    assert_same_rows(store.table("panel_by_year").read(), rows)
    for path in Path(store.root).rglob("year=2007/*.parquet"):
        path.write_text("damaged on purpose, so that opening it would fail")
    assert_same_rows(load_snapshot(store, range(2008, 2016)), rows[1:3])


class TestDeliveries:
    FIRST_FILED = [
        *(
            header(number, name)
            for number, name in [(1, "kept"), (2, "left"), (2, "left")]
        ),
        *(make_cell(number, "tot_charges", "10") for number in (1, 2)),
    ]
    EARLY = make_delivery(
        "2020-01-17",
        [header(2, "passing"), header(3, "new"), make_cell(2, "tot_charges", "20")],
    )
    LATE = make_delivery(
        "2020-04-16", [header(2, "entered"), header(3, "new"), header(3, "new")]
    )

    @pytest.fixture
    def started(self, spark, store) -> Store:
        wide_df = extract_wide(make_filings(spark, self.FIRST_FILED), CHARGES_MAP)
        deliveries.init_report_table(harmonize(wide_df), store)
        return store

    @staticmethod
    def merge(store: Store, lines: list[dict]):
        delivered_df = delivered_reports(
            make_input_df(store.spark, "delivery_lines", lines), CHARGES_MAP
        )
        return deliveries.merge_deliveries(delivered_df, store)

    @pytest.mark.parametrize(
        "batches",
        [[EARLY, LATE], [LATE, EARLY, LATE], [EARLY + LATE]],
        ids=["in order", "out of order and twice", "at once"],
    )
    def test_merge_keeps_latest_delivery_regardless_of_arrival_order(
        self, started, batches
    ):
        for lines in batches:
            merged_df = self.merge(started, lines)
        latest_date = datetime.date(2020, 4, 16)
        assert_same_rows(
            merged_df.select(
                "provider_number", "tot_charges", "delivered_on", "action"
            ),
            [("kept", 10.0, None, "kept"), ("entered", None, latest_date, "replaced")]
            + [("new", None, latest_date, "inserted")] * 2,
        )

    def test_refresh_recovers_from_failure_and_writes_only_affected_years(
        self, started
    ):
        initial_df = deliveries.refresh_panel(started)
        panel_table = started.table(deliveries.PANEL_TABLE)
        self.merge(started, self.EARLY)
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            InterruptedError
        ):
            fail_before_commit(monkeypatch, deliveries.PANEL_TABLE)
            deliveries.refresh_panel(started)
        assert_same_rows(panel_table.read(), initial_df)

        deliveries.refresh_panel(started)
        self.merge(started, self.LATE)
        for _ in range(2):
            providers_df = deliveries.refresh_panel(started).select("provider_number")
            assert_same_rows(
                providers_df, [("kept",), ("entered",), ("new",), ("new",)]
            )
        assert panel_table.version() == 3
        rewritten_df = started.spark.read.parquet(*panel_table.data_folders()[1:])
        assert rewritten_df.filter("provider_number = 'kept'").isEmpty()


class TestCommandLine:
    ROWS = [
        header(1, "b"),
        header(2, None),
        header(3, "a", end="6/30/2013"),
        header(4, "a"),
    ]

    def test_lenient_panel_is_written_as_sorted_csv(self, spark, store, tmp_path):
        raw_dir = write_year_folders(tmp_path / "raw", self.ROWS)
        store.table("panel_lenient").save(spark.range(1), file_format=CSV)
        cli.main(["panel", "--lenient", "--input", raw_dir, "--output", store.root])
        current_dir = (
            Path(store.path("panel_lenient", CURRENT_POINTER_FILE)).read_text().strip()
        )
        files = sorted(Path(current_dir).glob("*.csv"))
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        keys = [(row["provider_number"], row["year"]) for row in rows]
        assert keys == [("a", "2012"), ("a", "2013"), ("b", "2012")]

    def test_study_report_and_deliver_end_to_end(self, spark, store, tmp_path, capsys):
        raw_dir = write_year_folders(tmp_path / "raw", self.ROWS)
        delivery_dir = write_year_folders(tmp_path / "late", [header(1, "c")])
        output_args = ["--output", store.root]
        cli.main(["study", "--input", raw_dir, *output_args])
        cli.main(["report", *output_args])
        cli.main(
            [
                "deliver",
                "--input",
                delivery_dir,
                "--delivered-on",
                "2020-01-17",
                *output_args,
            ]
        )
        assert "hospitals_per_year" in capsys.readouterr().out
        saved_providers = [
            row.provider_number for row in get_panel_table(store).read().collect()
        ]
        assert saved_providers == ["a", "a", "b", None]
        refreshed_df = (
            store.table(deliveries.PANEL_TABLE).read().select("provider_number")
        )
        assert_same_rows(refreshed_df, [("a",), ("a",), ("c",), (None,)])

    def test_deliver_detects_stale_table_and_rebuild_preserves_deliveries(
        self, store, tmp_path
    ):
        delivery_dir = write_year_folders(
            tmp_path / "late", [header(1, "restated"), header(2, "late")]
        )
        deliver_command = [
            "deliver",
            "--input",
            delivery_dir,
            "--delivered-on",
            "2020-01-17",
            "--output",
            store.root,
        ]

        def run_extract(*rows: dict) -> None:
            raw_dir = write_year_folders(tmp_path / "raw", rows)
            cli.main(["extract", "--input", raw_dir, "--output", store.root])

        run_extract(header(1, "first"))
        cli.main(deliver_command)
        run_extract(header(2, "found"), header(3, "corrected"))
        with pytest.raises(StaleTableError):
            cli.main(deliver_command)
        cli.main([*deliver_command, "--rebuild"])
        expected = [
            ("restated", "replaced"),
            ("late", "replaced"),
            ("corrected", "kept"),
        ]
        reports_df, panel_df = (
            store.table(name).read()
            for name in (deliveries.REPORTS_TABLE, deliveries.PANEL_TABLE)
        )
        assert_same_rows(reports_df.select("provider_number", "action"), expected)
        assert_same_rows(
            panel_df.select("provider_number"), [row[:1] for row in expected]
        )

    @pytest.mark.parametrize("job", ["panel", "study"])
    def test_accepts_year_and_prefix_options_and_quarantines_malformed_lines(
        self, store, tmp_path, job
    ):
        # The malformed lines are synthetic test data.
        bad_lines = [
            "2,too,short",
            to_csv_line(make_cell(1, "beds", "1")) + ",250",
            "one,X,1,1,unmapped",
        ]
        valid_rows = [
            header(1),
            make_cell(1, "tot_charges", "5"),
            make_cell(1, "street", "12 Main St\nSuite 4"),
        ]
        folder = tmp_path / "raw" / "v2010" / "Year 2021"
        folder.mkdir(parents=True)
        for kind, row, line in zip(
            ("RPT", "NMRC", "ALPHA"), valid_rows, bad_lines, strict=True
        ):
            (folder / f"h_2021_{kind}.CSV").write_text(f"{to_csv_line(row)}\n{line}\n")
        options = [
            "--years",
            "v2010=2020-2021",
            "--folder-prefix",
            "Year ",
            "--file-prefix",
            "v2010=h",
        ]
        command = [
            job,
            "--input",
            str(tmp_path / "raw"),
            "--output",
            store.root,
            *options,
        ]
        with pytest.raises(DataQualityError, match="does not fit"):
            cli.main([*command, "--strict"])
        assert get_wide_table(store, FORM_2010).version() is None
        cli.main(command)
        panel_df = get_panel_table(store).read().select("beds", "tot_charges", "street")
        assert_same_rows(panel_df, [(None, 5.0, "12 Main St\nSuite 4")])
        files = [
            f"v2010/Year 2021/h_2021_{kind}.CSV" for kind in ("RPT", "NMRC", "ALPHA")
        ]
        expected_quarantine = [
            ("v2010", 2021, *entry) for entry in zip(files, bad_lines, strict=True)
        ]
        assert_same_rows(store.table("bad_lines_v2010").read(), expected_quarantine)
        assert_same_rows(
            store.table("folder_gaps_v2010").read(), [("v2010", 2020, 0, 0, 0)]
        )

    def test_strict_panel_build_fails_on_unparseable_date(self, store, tmp_path):
        raw_dir = write_year_folders(tmp_path / "raw", [header(1, end="PENDING")])
        with pytest.raises(DataQualityError, match="PENDING"):
            cli.main(["panel", "--strict", "--input", raw_dir, "--output", store.root])

    def test_expired_lists_only_folders_unreferenced_by_retained_versions(
        self, spark, store, capsys
    ):
        table, data_folders = store.table("results/t"), []
        for size in range(3):
            table.save(spark.range(size))
            data_folders += table.data_folders()
        table.append(spark.range(1))
        cli.main(["expired", "--keep-versions", "3", "--output", store.root])
        assert capsys.readouterr().out.splitlines() == data_folders[:1]
        assert all(Path(folder).is_dir() for folder in data_folders)
