import datetime

import pytest

from tests.building import make_cell, make_filings, header
from tests.comparing import assert_same_rows
from wardledger.operators.extraction import extract_wide
from wardledger.operators.harmonization import harmonize
from wardledger.operators.panel import (
    LENIENT_RULES,
    PRIMARY,
    STRICT_RULES,
    SUPERSEDED,
    TOTAL,
    UNDATED,
    UNIQUE,
    WEIGHTED,
    PanelRules,
    build_panel,
    classify_filings,
    classify_reports,
    resolve_reports,
    with_report_number,
)
from wardledger.sources.scratch import materialize
from wardledger.sources.variable_map import STANDARD_MAP

VARIABLES = ("beds", "tot_charges", "hrrp_payment", "street")
VARIABLE_MAP = STANDARD_MAP.only(VARIABLES)

# Each row is (provider number, fiscal year start, fiscal year end, *VARIABLES).
REPORTS = [
    ("alone", "01/01/2012", "12/31/2012", 100, 1000, -5, "A"),
    ("halves", "01/01/2012", "06/30/2012", 50, 400, None, None),
    ("halves", "07/01/2012", "12/31/2012", 60, 600, -3, "B"),
    ("gappy", "01/01/2012", "06/30/2012", None, 400, None, "C"),
    ("gappy", "07/01/2012", "12/31/2012", 60, None, None, "C"),
    ("interim", "10/01/2011", "01/31/2012", 70, 487, None, "D"),
    ("interim", "01/01/2012", "12/31/2012", 80, 2000, None, "D"),
    ("moved", "04/01/2011", "03/31/2012", 90, 1278, None, "E"),
    ("moved", "04/01/2012", "12/31/2012", 95, 639, None, "E"),
    ("370 days", "12/26/2011", "06/28/2012", 40, 100, None, "F"),
    ("370 days", "06/29/2012", "12/31/2012", 40, 300, None, "F"),
    ("tied", "01/01/2012", "12/31/2012", 40, 10, None, "G"),
    ("tied", "01/01/2012", "12/31/2012", 40, 20, None, "G"),
    ("360 days", "11/26/2011", "01/05/2012", 40, 100, None, "H"),
    ("360 days", "01/06/2012", "12/31/2012", 40, 1000, None, "H"),
    ("no start", None, "06/30/2012", 40, 100, None, "I"),
    ("no start", "07/01/2012", "12/31/2012", 40, 200, None, "I"),
    ("no end", "01/01/2012", None, 40, 7, None, "J"),
    (None, "01/01/2012", "03/31/2012", 10, 1, None, "K"),
    (None, "12/31/2012", "04/01/2012", 20, 2, None, "L"),
]
COMMON_EXPECTED_ROWS = [
    ("alone", UNIQUE, 100.0, 1000.0, 5.0, "A"),
    ("interim", PRIMARY, 80.0, 2000.0, None, "D"),
    ("moved", WEIGHTED, 95.0, 1004.0, 0.0, "E"),
    ("370 days", WEIGHTED, 40.0, 200.0, 0.0, "F"),
    ("tied", PRIMARY, 40.0, 10.0, None, "G"),
    ("tied", PRIMARY, 40.0, 20.0, None, "G"),
    ("360 days", WEIGHTED, 40.0, 910.0, 0.0, "H"),
]
EXPECTED = {
    STRICT_RULES: [
        *COMMON_EXPECTED_ROWS,
        ("halves", TOTAL, 60.0, 1000.0, 3.0, None),
        ("gappy", TOTAL, None, None, 0.0, "C"),
        ("no end", UNIQUE, 40.0, 7.0, None, "J"),
        (None, TOTAL, 20.0, 3.0, 0.0, "K"),
    ],
    LENIENT_RULES: [
        *COMMON_EXPECTED_ROWS,
        ("halves", TOTAL, 60.0, 1000.0, 3.0, "B"),
        ("gappy", TOTAL, 60.0, 400.0, 0.0, "C"),
        ("interim", WEIGHTED, 70.0, 122.0, 0.0, "D"),
        ("no start", TOTAL, 40.0, 300.0, 0.0, "I"),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for report_id, (provider, start, end, *values) in enumerate(REPORTS, start=1):
        filing_date = f"03/{report_id}/2013"
        rows.append(
            header(
                report_id,
                provider,
                start,
                end,
                proc_dt=filing_date,
                fi_creat_dt=filing_date,
            )
        )
        named_values = zip(VARIABLES, values, strict=True)
        rows += [
            make_cell(report_id, name, str(value))
            for name, value in named_values
            if value is not None
        ]
    return make_filings(spark, rows[::-1])


@pytest.fixture(scope="module")
def reports(raw):
    return materialize(harmonize(extract_wide(raw, VARIABLE_MAP)))


@pytest.mark.parametrize(
    "rules", [STRICT_RULES, LENIENT_RULES], ids=["strict", "lenient"]
)
def test_build_panel_handles_all_rules_thresholds_and_ties(reports, rules):
    panel_df = build_panel(reports, rules)
    assert_same_rows(
        panel_df.select("provider_number", "source", *VARIABLES), EXPECTED[rules]
    )


def test_merged_row_spans_source_report_dates(reports):
    merged_row = build_panel(reports).filter("provider_number = 'halves'").first()
    expected_dates = [(2012, 1, 1), (2012, 12, 31), (2013, 3, 3), (2013, 3, 2)]
    actual_dates = [
        merged_row.fy_start,
        merged_row.fy_end,
        merged_row.date_processed,
        merged_row.date_created,
    ]
    assert actual_dates == [datetime.date(*ymd) for ymd in expected_dates]


def test_day_thresholds_are_configurable(reports):
    panel_df = build_panel(reports, PanelRules(max_total_days=371, full_year_days=359))
    boundary_df = panel_df.filter("provider_number LIKE '% days'").select(
        "source", "tot_charges"
    )
    assert_same_rows(boundary_df, [(TOTAL, 400.0), (PRIMARY, 1000.0)])


def test_classification_labels_reports_excluded_from_panel(reports):
    classified_df = with_report_number(classify_reports(reports)).filter(
        "provider_number IN ('interim', 'no start', 'moved')"
    )
    assert_same_rows(
        classified_df.select("report", "report_number", "total_days", "rule", "weight"),
        [
            (6, 1, 487, SUPERSEDED, None),
            (7, 2, 487, PRIMARY, None),
            (8, 1, 639, WEIGHTED, 365 / 639),
            (9, 2, 639, WEIGHTED, 274 / 639),
            (16, 1, None, UNDATED, None),
            (17, 2, None, UNDATED, None),
        ],
    )


def test_year_filtered_build_from_raw_filings_matches_full_build(raw, reports):
    partial_panel_df = resolve_reports(
        classify_filings(raw, VARIABLE_MAP, years=range(2012, 2013))
    )
    assert_same_rows(
        partial_panel_df, build_panel(reports.repartition(7)).filter("year = 2012")
    )
    assert classify_filings(raw, VARIABLE_MAP, years=range(1990, 1991)).collect() == []
