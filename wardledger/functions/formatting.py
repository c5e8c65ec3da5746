"""Number formatting for published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(amount: Column | str, digits: int = 2) -> Column:
    """Format an amount like -1,204.50, rounding half to even. A result of zero has no sign."""
    return F.format_number(F.bround(amount, digits), digits)
