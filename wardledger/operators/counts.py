"""Report and hospital counts, including providers that file more than one report per year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.forms import FORM_1996, FORM_2010
from wardledger.functions.sql import named_columns
from wardledger.schemas import HOSPITAL_YEAR_KEY


def version_overlap(reports: DataFrame) -> DataFrame:
    """Count reports per folder year, with one column per form (null if unused that year)."""
    return reports.groupBy(F.col("folder_year").alias("year")).agg(
        *named_columns(
            count_1996=f"sum(1) FILTER (WHERE form_version = '{FORM_1996.version}')",
            count_2010=f"sum(1) FILTER (WHERE form_version = '{FORM_2010.version}')",
        )
    )


def reports_per_year(reports: DataFrame, year_col: str = "fyear") -> DataFrame:
    """Count report rows per fiscal year or `folder_year`. Null years form their own group."""
    return reports.groupBy(year_col).agg(*named_columns(reports="count(*)"))


def duplicate_reports_per_year(reports: DataFrame) -> DataFrame:
    """Count reports per fiscal year from providers that filed more than one.

    Null provider numbers are treated as a single provider.
    """
    report_counts = reports.groupBy(*HOSPITAL_YEAR_KEY).count()
    return report_counts.groupBy("fyear").agg(
        *named_columns(duplicates="sum(if(count > 1, count, 0))")
    )


def duplicate_hospitals_per_year(reports: DataFrame) -> DataFrame:
    """Count the non-null providers that filed more than one report, per fiscal year."""
    report_counts = (
        reports.dropna(subset="provider_number").groupBy(*HOSPITAL_YEAR_KEY).count()
    )
    return report_counts.groupBy("fyear").agg(
        *named_columns(hospitals="count_if(count > 1)")
    )


def hospitals_per_year(panel: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Panel rows per year, of which each row stands for `rows`. Tied primary reports all count."""
    return panel.groupBy("year").agg(*named_columns(hosp_count=f"sum({weight_sql})"))


def distinct_providers(panel: DataFrame) -> DataFrame:
    """Return the exact count of distinct provider numbers, both including and excluding null."""
    providers = panel.select("provider_number").distinct()
    return providers.agg(
        *named_columns(providers="count(*)", known_providers="count(provider_number)")
    )
