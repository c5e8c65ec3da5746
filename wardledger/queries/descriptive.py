"""Descriptive statistics for the filings and panel: counts, charges, prices and the sample."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators import counts, distributions, prices, sketches
from wardledger.operators.panel import panel_row_counts
from wardledger.operators.prices import PRICE_INPUTS, SAMPLE_YEAR, STUDY_YEARS
from wardledger.plans.analysis import LENIENT_STUDY, STRICT_STUDY
from wardledger.queries.loading import (
    load_study_headers,
    study_panel,
    study_prices,
    study_sample,
)
from wardledger.schemas import PANEL_KEY


def version_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports per folder year and form version to show the transition between forms."""
    return counts.version_overlap(load_study_headers(spark, folder))


def reports_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports per fiscal year."""
    return counts.reports_per_year(load_study_headers(spark, folder))


def duplicate_reports_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports from hospitals that filed more than one, per study year."""
    return counts.duplicate_reports_per_year(
        load_study_headers(spark, folder, STUDY_YEARS)
    )


def duplicate_hospitals_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count hospitals that filed more than one report, per study year."""
    return counts.duplicate_hospitals_per_year(
        load_study_headers(spark, folder, STUDY_YEARS)
    )


def hospitals_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count hospitals in the panel per study year, after resolving multiple reports."""
    row_counts = panel_row_counts(load_study_headers(spark, folder, STUDY_YEARS))
    return counts.hospitals_per_year(row_counts, "panel_rows")


def distinct_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count of distinct hospitals in the panel across all study years."""
    return counts.distinct_providers(
        panel_row_counts(load_study_headers(spark, folder, STUDY_YEARS))
    )


def approx_distinct_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and cumulative distinct hospitals from a mergeable sketch per fiscal year."""
    return sketches.approx_distinct_providers(load_study_headers(spark, folder))


def trimmed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return total charges and log charges, excluding each year's top and bottom 1%."""
    charges = study_panel(spark, folder, ["tot_charges"]).select(
        *PANEL_KEY, "tot_charges"
    )
    return distributions.trim_charges(charges)


def charge_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, min, max and median of trimmed log charges per year."""
    return distributions.summarize(trimmed_charges(spark, folder), "log_charge")


def charge_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the kernel density of trimmed log charges per year, for a violin plot."""
    return distributions.kernel_density(trimmed_charges(spark, folder), "log_charge")


def approx_charge_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the trimming thresholds and median of total charges per year in a single pass."""
    panel = study_panel(spark, folder, ["tot_charges"])
    return sketches.approx_percentiles(panel, "tot_charges", ["year"])


def estimated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid prices per non-Medicare discharge, with their components and penalty flags."""
    return study_prices(spark, folder).select(
        *PANEL_KEY,
        "beds",
        "mcare_discharges",
        "discount_factor",
        "price_num",
        "price_denom",
        "price",
        "hrrp_penalty",
        "penalty",
    )


def price_filter_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hospitals removed by each price validity filter per year."""
    return prices.filter_attrition(study_panel(spark, folder, PRICE_INPUTS))


def _select_price_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return study_prices(spark, folder).select("year", *columns)


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, min, max and median of valid prices per year."""
    return distributions.summarize(
        _select_price_columns(spark, folder, "price"), "price"
    )


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the kernel density of prices per year, for a violin plot."""
    return distributions.kernel_density(
        _select_price_columns(spark, folder, "price"), "price"
    )


def sample_plot_points(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Draw a deterministic uniform sample of each year's prices, small enough for a swarm plot."""
    points = _select_price_columns(spark, folder, "provider_number", "price")
    return distributions.sample_per_group(points, ["year"], ["provider_number"], size)


def penalty_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of penalized hospitals per year."""
    return prices.penalty_share_by_year(study_prices(spark, folder))


def bed_quartile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bed quartile cut points and the number of unassigned hospitals per year."""
    return prices.quartile_cuts(_select_price_columns(spark, folder, "beds"))


def analysis_sample(
    spark: SparkSession, folder: str, year: int = SAMPLE_YEAR
) -> DataFrame:
    """Return the cross-section for the estimators: price, penalty and bed quartile per hospital."""
    return study_sample(spark, folder, STRICT_STUDY, year)


def analysis_sample_lenient(
    spark: SparkSession, folder: str, year: int = SAMPLE_YEAR
) -> DataFrame:
    """Return the cross-section from the lenient panel, also excluding the largest hospitals."""
    return study_sample(spark, folder, LENIENT_STUDY, year)


def mean_price_by_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unadjusted mean price of penalized and non-penalized hospitals."""
    return prices.mean_price(study_sample(spark, folder), "penalty")


def mean_price_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hospital count and mean price by penalty status and bed quartile."""
    return prices.mean_price(study_sample(spark, folder), "penalty", "bed_quart")


def price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean price per bed quartile, pivoted on penalty status."""
    return prices.price_pivot(study_sample(spark, folder))
