import datetime
import itertools
import math
import re

from tests.comparing import assert_same_rows
from wardledger.functions.formatting import format_amount
from wardledger.functions.parsing import normalize_state, parse_date, to_measure
from wardledger.functions.periods import ends_in_years
from wardledger.functions.sql import double_literal, named_columns, text_literal
from wardledger.sources.inline import create_inline_table


def apply_column_function(spark, function, values, data_type="STRING") -> dict:
    df = create_inline_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", function("value")).collect())


def test_to_measure_accepts_signs_decimals_exponents_and_spaces(spark):
    expected = {
        " 12 ": 12,
        "+3.50": 3.5,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
        "1.2E+06": 1.2e6,
        "-0": 0,
    }
    assert apply_column_function(spark, to_measure, expected) == expected


def test_to_measure_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "-inf",
        "1,250",
        "(4800)",
        "$9",
        "5d",
        "5f",
    ]
    invalid += [
        "0x1p3",
        "1e999",
        "5\n",
        "\t5",
        "1 2",
        "١٢",
        "1٢3",
        "e5",
        ".",
        "-",
        "9" * 400,
    ]
    assert set(apply_column_function(spark, to_measure, invalid).values()) == {None}


def test_to_measure_matches_reference_regex_on_all_short_strings(spark):
    number_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    alphabet = "01.e- \txpd"
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    expected = {
        text: float(text) if number_pattern.fullmatch(text) else None for text in texts
    }
    assert apply_column_function(spark, to_measure, texts) == expected


def test_parse_date_accepts_only_valid_month_day_year_dates(spark):
    expected = {
        "1/5/2012": datetime.date(2012, 1, 5),
        "01/05/2012": datetime.date(2012, 1, 5),
        "2/29/2012": datetime.date(2012, 2, 29),
        "1/1/0001": datetime.date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "02/30/2012",
        "2/29/2011",
        "13/1/2012",
        "00/00/0000",
        "1/1/0000",
    ]
    invalid += [
        "2012-06-30",
        " 1/5/2012",
        "1/5/2012\n",
        "1/5/12",
        "001/5/2012",
        "PENDING",
    ]
    expected |= dict.fromkeys(invalid)
    assert apply_column_function(spark, parse_date, expected) == expected


def test_ends_in_years_requires_valid_date_in_range(spark):
    texts = [
        "12/31/2007",
        "1/1/2008",
        "12/31/2015",
        "1/1/2016",
        "02/30/2012",
        "in 2012",
        None,
    ]
    in_range = apply_column_function(
        spark, lambda column: ends_in_years(column, range(2008, 2016)), texts
    )
    assert {text for text in texts if in_range[text]} == {"1/1/2008", "12/31/2015"}


def test_normalize_state_trims_spaces_and_uppercases_ascii_only(spark):
    expected = {" ql ": "QL", "Qé": "Qé", "\tql": "\tQL", "  ": None, None: None}
    assert apply_column_function(spark, normalize_state, expected) == expected


def test_format_amount_rounds_half_to_even_and_adds_thousands_separators(spark):
    expected = {
        -1204.5: "-1,204.50",
        0.125: "0.12",
        0.375: "0.38",
        -0.004: "0.00",
        None: None,
    }
    assert apply_column_function(spark, format_amount, expected, "DOUBLE") == expected


def test_sql_helpers_escape_identifiers_and_preserve_literals(spark):
    text = "it's a \\ `test`"
    columns = {"a.b`c": text_literal(text), "x y": double_literal(math.pi)}
    result_df = spark.range(1).select(*named_columns(**columns))
    assert result_df.columns == list(columns)
    assert_same_rows(result_df, [(text, math.pi)], tolerance=0)
