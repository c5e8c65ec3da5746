"""Column expressions for the fiscal periods of reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.parsing import parse_date


def fiscal_year(period_end: str = "fy_end") -> Column:
    """Return a report's fiscal year, defined as the calendar year in which its period ends."""
    return F.year(period_end)


def period_days(period_start: str = "fy_start", period_end: str = "fy_end") -> Column:
    """Return end minus start in days: 364 for calendar 2011, negative for a reversed period."""
    return F.datediff(period_end, period_start)


def _year_bounds(years: range) -> tuple[int, int]:
    if years.step != 1:
        raise ValueError(f"The years must be consecutive, not {years}")
    return years.start, years.stop - 1


def in_years(column: str, years: range) -> Column:
    """Check whether a year column falls within a range of consecutive years."""
    return F.col(column).between(*_year_bounds(years))


def ends_in_years(raw_period_end: str, years: range) -> Column:
    """Check whether a raw period end is a valid date in `years`. Other years are not parsed."""
    first_year, last_year = _year_bounds(years)
    in_range = F.substring(raw_period_end, -4, 4).between(
        f"{first_year:04d}", f"{last_year:04d}"
    )
    return in_range & parse_date(raw_period_end).isNotNull()
