"""Test queries against hand-computed results on a small synthetic set of filings."""

from datetime import date

import pytest

from tests.building import make_cell, make_delivery, header, write_tables
from tests.comparing import assert_same_rows
from wardledger.operators.panel import (
    LENIENT_RULES,
    STRICT_RULES,
    build_panel,
    panel_row_counts,
)
from wardledger.queries import audits, deliveries, descriptive, panel, size_effects
from wardledger.queries.loading import load_study_headers
from wardledger.schemas import PANEL_KEY

CHARGES_ADDRESS = ("G300000", "00100", "00100")


def make_report_rows(
    report_number: int, provider, start, end, charges=None, form="v2010", folder=2012
) -> list[dict]:
    cells = (
        [make_cell(report_number, "tot_charges", charges, form, folder)]
        if charges
        else []
    )
    return [header(report_number, provider, start, end, form, folder), *cells]


ROWS = [
    # The same period filed on both forms, giving two tied primary reports.
    *make_report_rows(1, "both", "1/1/2011", "12/31/2011", "100", "v1996", 2011),
    *make_report_rows(1, "both", "01/01/2011", "12/31/2011", "110", folder=2011),
    # Two partial-year reports covering 180 + 183 days, after a one-day gap.
    *make_report_rows(2, "both", "1/2/2012", "6/30/2012", "40"),
    *make_report_rows(3, "both", "7/1/2012", "12/31/2012", "60"),
    # A primary report that overlaps and supersedes another report for the same hospital-year.
    *make_report_rows(4, "sibling", "1/1/2012", "3/31/2012", "10"),
    *make_report_rows(5, "sibling", "1/1/2012", "12/31/2012", "200"),
    # A duplicated header with a null start date, so its hospital-year is dropped.
    *make_report_rows(6, "undated", None, "12/31/2012", "7") * 2,
    # Two reports with a null provider that together cover exactly 370 days.
    *make_report_rows(7, None, "1/1/2013", "7/5/2013", "30", folder=2013),
    *make_report_rows(8, None, "1/1/2013", "7/5/2013", "50", folder=2013),
    # End dates on the day before the study period and on its first day, plus a null end date.
    *make_report_rows(9, "early", "1/1/2007", "12/31/2007", None, "v1996", 2007),
    *make_report_rows(10, "early ", "1/2/2007", "1/1/2008", "N/A", "v1996", 2007),
    *make_report_rows(11, "open", "1/1/2012", None, "5"),
    # A folder outside the study, orphan cells with a header in another folder, and duplicate cells.
    *make_report_rows(12, "both", "1/1/2012", "12/31/2012", "999", folder=2018),
    *[make_cell(2, "tot_charges", "1", folder=2013)] * 2,
    make_cell(2, "city", None, folder=2013),
    make_cell(5, "tot_charges", "200.0"),
    make_cell(5, "beds", "8"),
    make_cell(5, "beds", "9"),
    make_cell(5, "city", "ELM"),
    *make_delivery(
        "2020-01-17",
        [
            *make_report_rows(3, "both", "7/1/2012", "12/31/2012", "60.5"),
            *make_report_rows(5, "sibling", "1/1/2012", "12/31/2012", "201"),
            *make_report_rows(11, "open", "1/1/2012", "12/31/2012", "5"),
        ],
    ),
]

EXPECTED = {
    descriptive.version_overlap: [
        (2007, 2, None),
        (2011, 1, 1),
        (2012, None, 7),
        (2013, None, 2),
    ],
    descriptive.duplicate_reports_per_year: [
        (2008, 0),
        (2011, 2),
        (2012, 6),
        (2013, 2),
    ],
    descriptive.duplicate_hospitals_per_year: [(2008, 0), (2011, 1), (2012, 3)],
    descriptive.hospitals_per_year: [(2008, 1), (2011, 2), (2012, 2), (2013, 1)],
    descriptive.distinct_providers: [(4, 3)],
    panel.cross_form_filings: [("both", 2011, 1, 1, 1)],
    panel.fiscal_period_breaks: [
        ("both", date(2012, 1, 2), date(2012, 6, 30), date(2011, 12, 31), 1, True),
        ("both", date(2012, 7, 1), date(2012, 12, 31), date(2012, 6, 30), 0, True),
        ("sibling", date(2012, 1, 1), date(2012, 12, 31), date(2012, 3, 31), -91, True),
    ],
    panel.panel_reconciliation: [
        (2007, "unique reports", 1, 1, None, None),
        (2008, "unique reports", 1, 1, None, None),
        (None, "unique reports", 1, 1, 5.0, 5.0),
        (2011, "primary report", 2, 2, 210.0, 210.0),
        (2012, "total for year", 2, 1, 100.0, 100.0),
        (2012, "primary report", 1, 1, 200.0, 200.0),
        (2012, "superseded", 1, 0, 10.0, None),
        (2012, "undated", 2, 0, 14.0, None),
        (2013, "weighted_average", 2, 1, 80.0, 40.0),
    ],
    panel.panel_rule_differences: [
        ("both", 2012, 1, 1, 16, 6),
        ("sibling", 2012, 1, 2, 17, 23),
        ("undated", 2012, 0, 1, 0, 6),
        (None, 2013, 1, 0, 16, 0),
        ("open", None, 1, 0, 18, 0),
    ],
    panel.panel_repeated_keys: [("both", 2011, 2, 100.0, 110.0)],
    deliveries.panel_restatements: [
        ("sibling", 2012, "restated", 1, 1, 200.0, 201.0),
        ("open", None, "removed", 1, 0, 5.0, None),
        ("open", 2012, "added", 0, 1, None, 5.0),
    ],
    audits.cell_totals_by_year: [
        ("v1996", 2011, "G300000", "00100", "0100", 1, 100.0),
        ("v2010", 2011, *CHARGES_ADDRESS, 1, 110.0),
        ("v2010", 2012, *CHARGES_ADDRESS, 5, 317.0),
        ("v2010", 2013, *CHARGES_ADDRESS, 2, 80.0),
    ],
    audits.report_cell_profile: [
        ("v1996", 2007, 9, 1, 0, 0, 0, 0),
        ("v2010", 2012, 5, 1, 4, 1, 3, 3),
        ("v2010", 2012, 6, 2, 2, 0, 1, 1),
        *(
            ("v1996", folder, report, 1, 1, 0, 1, 1)
            for folder, report in [(2011, 1), (2007, 10)]
        ),
        *(("v2010", 2012, report, 1, 1, 0, 1, 1) for report in (2, 3, 4, 11)),
        *(
            ("v2010", *key, 1, 1, 0, 1, 1)
            for key in [(2011, 1), (2013, 7), (2013, 8), (2018, 12)]
        ),
    ],
    audits.orphan_cell_audit: [("v2010", 2013, 2, 2, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), ROWS)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_coverage_deduplicates_headers_and_excludes_invalid_or_conflicting_values(
    spark, folder
):
    coverage = audits.variable_coverage(spark, folder).collect()
    assert len(coverage) == 2 * 17 + 3 * 19
    assert_same_rows(
        [row for row in coverage if row.filled],
        [
            ("v1996", 2011, "tot_charges", 1, 1, 1.0),
            ("v2010", 2011, "tot_charges", 1, 1, 1.0),
            ("v2010", 2012, "tot_charges", 6, 6, 1.0),
            ("v2010", 2012, "city", 6, 1, 1 / 6),
            ("v2010", 2013, "tot_charges", 2, 2, 1.0),
        ],
    )


@pytest.mark.parametrize("rules", [STRICT_RULES, LENIENT_RULES])
def test_panel_row_counts_match_built_panel(spark, small_tables, rules):
    reports = load_study_headers(spark, small_tables)
    expected_counts = build_panel(reports, rules).groupBy(*PANEL_KEY).count()
    assert_same_rows(panel_row_counts(reports, rules), expected_counts)


def test_covariate_balance_for_eight_hospitals(spark, tmp_path):
    """Each quartile has both treated and control hospitals, so all weights are 2. Nearest-neighbor
    matching uses the controls with 40, 60, 80 and 200 beds 1, 1, 2 and 0 times respectively, and
    the treated hospitals with 42, 62, 82 and 90 beds once each."""
    shared_values = {
        "tot_charges": 1,
        "tot_discounts": 0,
        "ip_charges": 1000,
        "icu_charges": 0,
    }
    shared_values |= {"ancillary_charges": 0, "tot_mcare_payment": 0}
    shared_values |= {"tot_discharges": 500, "mcare_discharges": 300}
    rows = []
    for beds in (40, 42, 60, 62, 80, 82, 90, 200):
        values = shared_values | {"beds": beds, "hrrp_payment": int(beds % 20 > 0)}
        rows += [
            header(beds, str(beds)),
            *(make_cell(beds, name, str(v)) for name, v in values.items()),
        ]
    pooled_std = ((15_500 / 3 + 1388 / 3) / 2) ** 0.5
    assert_same_rows(
        size_effects.covariate_balance(spark, write_tables(tmp_path, rows)),
        [
            ("beds", "none", 95.0, 69.0, -26 / pooled_std),
            ("beds", "weighted", 95.0, 69.0, -26 / pooled_std),
            ("beds", "matched", 80.0, 69.0, -11 / pooled_std),
            ("mcare_discharges", "none", 300.0, 300.0, None),
            ("mcare_discharges", "weighted", 300.0, 300.0, None),
            ("mcare_discharges", "matched", 300.0, 300.0, None),
        ],
    )
