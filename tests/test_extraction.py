import datetime

import pytest

from tests.building import make_cell, make_filings, header
from tests.comparing import assert_same_rows
from wardledger.errors import DataQualityError
from wardledger.forms import FORM_1996, FORM_2010, FORMS, study_folders
from wardledger.operators import cell_profiles, input_audits
from wardledger.operators.extraction import (
    attach_cell_copies,
    extract_wide,
    extract_with_quarantine,
    to_form_table,
    select_report_header,
)
from wardledger.operators.harmonization import (
    count_unreadable_dates,
    harmonize,
    union_forms,
)
from wardledger.schemas import PAYMENT_COLUMNS
from wardledger.sources.variable_map import STANDARD_MAP, MappedCell, VariableMap

# The invalid and conflicting values are synthetic test data.
DUPLICATE_ROWS = [
    *(header(number) for number in (1, 2, 2, 3)),
    *(make_cell(1, "beds", text) for text in ("5", "5.0", None, "", "N/A")),
    *(make_cell(2, "beds", text) for text in ("5", "6", "5")),
    *(make_cell(1, "city", text) for text in ("ELM", "ELM", "", None)),
    *(make_cell(2, "city", text) for text in ("ELM", "Elm")),
]


def test_deduplicates_equal_cells_and_nulls_conflicts(spark):
    wide_df = extract_wide(make_filings(spark, DUPLICATE_ROWS), STANDARD_MAP)
    expected = [(1, 5.0, "ELM"), (2, None, None), (2, None, None), (3, None, None)]
    assert_same_rows(wide_df.select("report", "beds", "city"), expected)


def test_quarantines_invalid_and_conflicting_cells_without_changing_output(spark):
    raw = make_filings(spark, DUPLICATE_ROWS)
    wide_df, quarantine_df, *_ = extract_with_quarantine(raw, STANDARD_MAP)
    assert_same_rows(wide_df, extract_wide(raw, STANDARD_MAP))
    assert_same_rows(
        quarantine_df.drop("form_version", "folder_year", "line_num", "clmn_num"),
        [
            (1, "beds", "numeric", "S300001", "junk", "N/A", None),
            (2, "beds", "numeric", "S300001", "conflict", "5.0", "6.0"),
            (2, "city", "alpha", "S200001", "conflict", "ELM", "Elm"),
        ],
    )


def test_attach_cell_copies_preserves_duplicates(spark):
    raw = make_filings(spark, DUPLICATE_ROWS)
    joined_df = attach_cell_copies(
        select_report_header(raw.headers), raw, STANDARD_MAP, "beds"
    )
    expected = (
        [(1, 5.0)] * 2 + [(1, None)] * 3 + [(2, 5.0)] * 4 + [(2, 6.0)] * 2 + [(3, None)]
    )
    assert_same_rows(joined_df.select("report", "beds"), expected)


def test_cells_join_on_exact_address_form_and_folder(spark):
    rows = [
        header(1, folder=2011),
        header(1, folder=2012),
        header(1, form="v1996", folder=2011),
        make_cell(1, "beds", "10", folder=2011),
        make_cell(1, "beds", "20", form="v1996", folder=2011),
        make_cell(1, "beds", "30", clmn_num="0200"),
        make_cell(1, "beds", "40", wksht_cd="s300001"),
        make_cell(2, "beds", "50"),
    ]
    wide_df = extract_wide(make_filings(spark, rows), STANDARD_MAP)
    expected = [("v2010", 2011, 10.0), ("v1996", 2011, 20.0), ("v2010", 2012, None)]
    assert_same_rows(wide_df.select("form_version", "folder_year", "beds"), expected)


def test_custom_variable_map_defines_output_columns(spark):
    address = ("numeric", "S300001", "01400", "00200")
    custom_map = VariableMap(
        MappedCell("v2010", name, *address) for name in ("adult's beds", "a.b")
    )
    raw = make_filings(spark, [header(1), make_cell(1, "beds", "7")])
    wide_df = extract_wide(raw, custom_map)
    assert wide_df.columns[-2:] == ["adult's beds", "a.b"]
    assert wide_df.first()[-2:] == (7.0, 7.0)
    with pytest.raises(ValueError, match="named like report columns"):
        extract_wide(raw, VariableMap([MappedCell("v2010", "status", *address)]))


def test_aggregate_count_does_not_grow_with_map_size(spark):
    def make_variable_map(size: int) -> VariableMap:
        cells = (
            (f"v{n}", ("numeric", "alpha")[n % 2], "G000000", f"{n:05d}")
            for n in range(size)
        )
        return VariableMap(MappedCell("v2010", *fields, "00100") for fields in cells)

    def count_min_aggregates(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("aggregate.Min")

    rows = [header(1), header(2)]
    for n in range(0, 400, 3):
        address = {"wksht_cd": "G000000", "line_num": f"{n:05d}", "clmn_num": "00100"}
        rows.append(make_cell(1, ("beds", "city")[n % 2], str(n), **address))
    narrow_df, wide_df = (
        extract_wide(make_filings(spark, rows), make_variable_map(size))
        for size in (40, 400)
    )
    expected_values = [None if n % 3 else (float, str)[n % 2](n) for n in range(400)]
    assert_same_rows(
        wide_df.select(make_variable_map(400).names()), [expected_values, [None] * 400]
    )
    assert count_min_aggregates(wide_df) == count_min_aggregates(narrow_df) > 0


def test_harmonizes_form_tables_into_one_typed_table(spark):
    rows = [
        header(1, " 10001", "7/1/2008", "06/30/2009", form="v1996", folder=2008),
        header(1, "", end="02/30/2012", proc_dt=None),
        make_cell(1, "tot_discounts", "-4", form="v1996", folder=2008),
        make_cell(1, "hvbp_payment", "-2"),
        make_cell(1, "hrrp_payment", "-3"),
    ]
    wide_df = extract_wide(make_filings(spark, rows), STANDARD_MAP)
    tables = {form: to_form_table(wide_df, form) for form in FORMS}
    tables[FORM_1996] = tables[FORM_1996].drop(*PAYMENT_COLUMNS)
    unioned_df = union_forms(tables)
    columns = (
        "provider_number",
        "fyear",
        "fy_start",
        "tot_discounts",
        *PAYMENT_COLUMNS,
    )
    assert_same_rows(
        harmonize(unioned_df).select(*columns),
        [
            (" 10001", 2009, datetime.date(2008, 7, 1), 4.0, None, None),
            (None, None, datetime.date(2012, 1, 1), None, -2.0, 3.0),
        ],
    )
    assert_same_rows(
        count_unreadable_dates(unioned_df).filter("unreadable > 0"), [("fy_end", 1)]
    )


def test_finds_folders_missing_a_record_type(spark):
    rows = [
        header(1),
        make_cell(1, "beds", "1"),
        make_cell(1, "zip", "1"),
        header(2, folder=2013),
    ]
    incomplete_df = input_audits.find_incomplete_folders(
        make_filings(spark, rows), study_folders([FORM_2010])
    )
    years = set(FORM_2010.years) - {2012}
    assert_same_rows(
        incomplete_df, [("v2010", year, int(year == 2013), 0, 0) for year in years]
    )


def test_strict_numeric_check_fails_only_on_invalid_mapped_cells(spark):
    unmapped_df = make_filings(
        spark, [make_cell(1, "beds", "N/A", line_num="09900")]
    ).numeric_cells
    assert (
        input_audits.find_invalid_measures(
            unmapped_df, STANDARD_MAP, strict=True
        ).count()
        == 1
    )
    mapped_df = make_filings(spark, [make_cell(1, "beds", "N/A")]).numeric_cells
    with pytest.raises(DataQualityError, match="N/A"):
        input_audits.find_invalid_measures(mapped_df, STANDARD_MAP, strict=True)


def test_strict_date_check_fails_only_on_unparseable_dates(spark):
    headers_df = make_filings(
        spark, [header(1, start=""), header(2, start="1/1/2013")]
    ).headers
    assert_same_rows(
        input_audits.find_invalid_dates(headers_df, strict=True).select(
            "field", "problem", "raw_text"
        ),
        [("fy_bgn_dt", "missing", ""), ("fy_end_dt", "reversed", "12/31/2012")],
    )
    with pytest.raises(DataQualityError, match="PENDING"):
        input_audits.find_invalid_dates(
            make_filings(spark, [header(1, end="PENDING")]).headers, strict=True
        )


def test_catalog_distinct_report_count_is_exact_for_boundary_ids(spark):
    report_ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        127,
        2**40,
        2**40 + 64,
        2**63 - 1,
    ]
    rows = [
        make_cell(n, "beds", "1", folder=year)
        for n in report_ids
        for year in (2012, 2012, 2013)
    ]
    catalog_df = cell_profiles.address_catalog(
        make_filings(spark, rows).numeric_cells, STANDARD_MAP
    )
    assert_same_rows(
        catalog_df.select("cells", "reports", "variable_name"), [(36, 24, "beds")]
    )
