"""Parse numbers and dates from the string columns of the raw files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.sql import quoted

# Spark's casts accept values that are invalid in a filing, such as 'NaN', '5d' or '0x1p3'.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.expr(f"if({quoted(column)} = '', NULL, {quoted(column)})")


def to_measure(column: str) -> Column:
    """Parse a string column as a double, returning null unless it is a finite decimal number."""
    quoted_col = quoted(column)
    parsed = f"try_cast({quoted_col} AS DOUBLE)"
    # Fast path: nearly all values start with 1-9 and end in a digit. If they cast, skip the regex.
    fast_path = f"{quoted_col} >= '1' AND {quoted_col} < ':' AND contains('0123456789', substring({quoted_col}, -1))"
    is_decimal = f"(({fast_path}) OR {quoted_col} RLIKE r'{DECIMAL_PATTERN}')"
    return F.expr(f"if(abs({parsed}) < double('inf') AND {is_decimal}, {parsed}, NULL)")


def parse_date(column: str) -> Column:
    """Parse a month/day/year string column, returning null unless it is a valid date."""
    quoted_col = quoted(column)
    return F.expr(
        f"if({quoted_col} RLIKE r'{MONTH_DAY_YEAR_PATTERN}', try_to_date({quoted_col}, 'M/d/yyyy'), NULL)"
    )


def normalize_state(column: str) -> Column:
    """Trim a state code and uppercase its ASCII letters, returning null if it is blank."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.nullif(F.translate(F.trim(column), letters, letters.upper()), F.lit(""))
