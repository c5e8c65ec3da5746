"""Harmonize the wide rows of both forms into a single typed reports table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.forms import Form, study_folders
from wardledger.functions.parsing import parse_date
from wardledger.functions.periods import ends_in_years, fiscal_year
from wardledger.functions.sql import quoted
from wardledger.operators.extraction import select_report_header
from wardledger.schemas import DATE_COLUMNS, REPORT_COLUMNS
from wardledger.sources.tables import folder_predicate

# Hospitals file these deductions with either sign. The quality payment is excluded because its
# sign is meaningful.
DEDUCTION_COLUMNS = ("tot_discounts", "hrrp_payment")


def union_forms(form_tables: Mapping[Form, DataFrame]) -> DataFrame:
    """Union the saved wide tables of several forms, filling missing variables with null.

    For years when both forms were in use, rows from both are kept.
    """
    tagged_dfs = [
        df.withColumn("form_version", F.lit(form.version))
        for form, df in form_tables.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined.withColumnRenamed("year", "folder_year")


def parse_dates(reports: DataFrame) -> DataFrame:
    """Parse the four date columns (null if unparseable) and add the fiscal year."""
    parsed = reports.withColumns(
        {column: parse_date(column) for column in DATE_COLUMNS}
    )
    return parsed.withColumn("fyear", fiscal_year())


def parse_study_headers(headers: DataFrame, years: range | None = None) -> DataFrame:
    """Return the study folders' headers with parsed dates, optionally filtered by fiscal year."""
    reports = select_report_header(headers.filter(folder_predicate(study_folders())))
    if years is not None:
        reports = reports.filter(ends_in_years("fy_end", years))
    return parse_dates(reports)


def normalize_signs(reports: DataFrame) -> DataFrame:
    """Make the deductions positive, so that they don't cancel out when reports are summed."""
    deduction_cols = [
        column for column in DEDUCTION_COLUMNS if column in reports.columns
    ]
    return reports.withColumns({column: F.abs(column) for column in deduction_cols})


def harmonize(wide: DataFrame) -> DataFrame:
    """Parse dates, make deductions positive and add `fyear`. No rows are dropped."""
    reports = normalize_signs(parse_dates(wide))
    standard_cols = [column for column in REPORT_COLUMNS if column in reports.columns]
    extra_cols = [
        quoted(column) for column in reports.columns if column not in REPORT_COLUMNS
    ]
    return reports.selectExpr(*standard_cols, *extra_cols)


def count_unreadable_dates(wide: DataFrame) -> DataFrame:
    """Count the non-null values in each date column that `harmonize` would convert to null."""
    counts = [
        F.count_if(F.col(column).isNotNull() & parse_date(column).isNull()).alias(
            column
        )
        for column in DATE_COLUMNS
    ]
    return wide.agg(*counts).unpivot([], list(DATE_COLUMNS), "field", "unreadable")
