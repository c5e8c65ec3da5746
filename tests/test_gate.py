import pytest

from tests.building import make_cell, header, write_tables, write_year_folders
from tests.comparing import assert_same_rows
from wardledger import cli
from wardledger.errors import DataQualityError
from wardledger.plans.gate import FAULTS_TABLE, QUARANTINE_TABLE
from wardledger.plans.panel import get_panel_table
from wardledger.queries.study import panel_quality_gate

# The malformed values are synthetic test data.
ACCEPTED_ROWS = [
    header(1, "sound", proc_dt=None),
    header(2, "reversed", start="01/01/2013"),
    make_cell(1, "tot_charges", "5"),
    *(make_cell(1, "beds", text) for text in ("40", "41")),
    make_cell(1, "beds", "unmapped", line_num="99999"),
    make_cell(9, "beds", "orphaned"),
    header(8, "outside", end="PENDING", folder=2018),
]
INVALID_ROWS = [
    *[header(3, "undated", end="02/30/2012")] * 2,
    header(4, "junk"),
    make_cell(4, "beds", "N/A"),
    make_cell(4, "tot_charges", "70"),
    make_cell(4, "zip", "01234"),
]


def test_quality_gate_blocks_build_only_on_faults(spark, tmp_path):
    expected_screened = ("screened", "saved", 2, 0, 0, 2, 5.0)
    passed_df = panel_quality_gate(spark, write_tables(tmp_path, ACCEPTED_ROWS))
    assert_same_rows(
        passed_df, [expected_screened, ("as_filed", "saved", 2, 0, 0, 2, 5.0)]
    )
    failed_df = panel_quality_gate(spark, write_tables(tmp_path, INVALID_ROWS))
    assert_same_rows(
        failed_df, [expected_screened, ("as_filed", "stopped", 5, 2, 1, 2, 5.0)]
    )


def test_screening_is_idempotent_and_failed_study_preserves_panel(store, tmp_path):
    raw_dir = write_year_folders(tmp_path / "raw", ACCEPTED_ROWS + INVALID_ROWS)
    command = ["study", "--input", raw_dir, "--output", store.root, "--on-fault"]
    for _ in range(2):
        cli.main([*command, "screen"])
    assert store.table(FAULTS_TABLE).version() == 1
    expected_quarantine = {
        "report_headers": [3, 3, 4],
        "numeric_cells": [4, 4],
        "alpha_cells": [4],
    }
    for name, report_ids in expected_quarantine.items():
        quarantine_df = store.table(f"{QUARANTINE_TABLE}/{name}").read()
        assert_same_rows(quarantine_df.select("rpt_rec_num"), zip(report_ids))

    with pytest.raises(DataQualityError, match="3 faults"):
        cli.main([*command, "stop"])
    faults_df = store.table(FAULTS_TABLE).read().select("report", "field", "raw_text")
    assert_same_rows(
        faults_df, [(3, "fy_end_dt", "02/30/2012")] * 2 + [(4, "beds", "N/A")]
    )
    panel_df = get_panel_table(store).read().select("provider_number")
    assert_same_rows(panel_df, [("sound",), ("reversed",)])
