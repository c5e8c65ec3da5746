"""Queries that estimate the penalty's effect on price, adjusting for continuous measures of size.

Each query accepts a `Design`, so it can be run on other columns of the analysis sample.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardledger.estimators import regression, strata, weighting
from wardledger.estimators.design import Design
from wardledger.estimators.matching import Matching, Metric
from wardledger.estimators.neighbor_join import SearchTolerance
from wardledger.estimators.propensity import PropensityModel, fit_propensity
from wardledger.operators.prices import (
    PRICE_INPUTS,
    SAMPLE_YEAR,
    STUDY_YEARS,
    analysis_sample,
    filter_valid_prices,
)
from wardledger.queries.loading import (
    create_scratch_store,
    study_panel,
    study_sample,
    study_sample_with_state,
)
from wardledger.schemas import PANEL_KEY
from wardledger.session import run_concurrently

SIZE_DESIGN = Design(
    outcome="price", treatment="penalty", covariates=("beds", "mcare_discharges")
)
NEAR_TIE_TOLERANCE = SearchTolerance(relative=0.09, absolute=0.009)


def _units(spark: SparkSession, folder: str, design: Design) -> DataFrame:
    columns = ("provider_number", design.treatment, *design.covariates, design.outcome)
    return study_sample(spark, folder).select(*columns)


def nearest_neighbors(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Summarize each hospital's nearest neighbors in the opposite treatment group, keeping ties."""
    units = _units(spark, folder, design)
    summary_columns = (
        "distance",
        "matches",
        f"matched_{design.outcome}",
        "effect",
        "use_count",
    )
    return Matching(units, design).units().select(*units.columns, *summary_columns)


def approx_nearest_neighbors(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Find one match per hospital, at most 9% plus 0.009 farther than its nearest neighbor."""
    return Matching(_units(spark, folder, design), design).approximate_matches(
        NEAR_TIE_TOLERANCE
    )


def _estimate_matching_ate(
    units: DataFrame, design: Design, metric: Metric
) -> DataFrame:
    estimate = Matching(units, design, metric).estimate()
    return estimate.selectExpr("n_matched + n_unmatched AS n", "ate", "se")


def ate_match_inverse_variance(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by matching on covariates scaled to unit variance, accounting for match reuse."""
    return _estimate_matching_ate(
        study_sample(spark, folder), design, Metric.INVERSE_VARIANCE
    )


def ate_match_mahalanobis(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by Mahalanobis matching, which accounts for correlated covariates."""
    return _estimate_matching_ate(
        study_sample(spark, folder), design, Metric.MAHALANOBIS
    )


def ate_match_bias_adjusted(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Compute both matching estimates with regression bias adjustment for inexact matches."""
    sample = study_sample(spark, folder)

    def estimate(label: str, metric: Metric) -> DataFrame:
        adjusted = Matching(sample, design, metric).conservative_estimate()
        return adjusted.selectExpr(f"'{label}' AS metric", "*")

    estimates = run_concurrently(
        spark,
        partial(estimate, "inverse_variance", Metric.INVERSE_VARIANCE),
        partial(estimate, "mahalanobis", Metric.MAHALANOBIS_WITHIN_ARMS),
    )
    return reduce(DataFrame.unionByName, estimates)


def ate_match_within_state(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by exact matching on state and nearest-neighbor matching on size."""
    matching = Matching(
        study_sample_with_state(spark, folder), design, within=["state"]
    )
    return matching.estimate().drop("se")


def covariate_balance(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Report covariate balance: unadjusted, weighted by quartile propensity, and matched."""
    sample = study_sample(spark, folder)
    scored = strata.with_stratum_propensity(sample, design.treatment, "bed_quart")
    weighted = scored.withColumn("ipw", weighting.ipw_weight(design.treatment))
    units = Matching(weighted, design).units()
    weights = {"none": "1", "weighted": "ipw", "matched": "1 + use_count"}
    return weighting.covariate_balance(
        units, design.treatment, design.covariates, weights
    )


def propensity_model(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Fit the logistic propensity model. Convergence, or the reason it failed, is logged."""
    model = fit_propensity(
        study_sample(spark, folder), design.treatment, design.covariates
    )
    return model.to_frame(spark).select("term", "estimate", "se")


def score_later_years(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Fit, save and reload the sample year's propensity model, then score later years with it."""
    panel = study_panel(
        spark, folder, PRICE_INPUTS, range(SAMPLE_YEAR, STUDY_YEARS.stop)
    )
    model = fit_propensity(analysis_sample(panel), design.treatment, design.covariates)
    model_df = (
        create_scratch_store(spark)
        .table("propensity_model")
        .save(model.to_frame(spark))
    )
    score = PropensityModel.from_frame(model_df).probability()
    later_years_df = filter_valid_prices(panel.filter(f"year > {SAMPLE_YEAR}"))
    return later_years_df.select(
        *PANEL_KEY, *design.covariates, design.treatment, score.alias("ps")
    )


def _add_propensity_scores(
    spark: SparkSession, folder: str, design: Design
) -> DataFrame:
    sample = study_sample(spark, folder)
    model = fit_propensity(sample, design.treatment, design.covariates)
    return sample.withColumn("ps", model.probability())


def ate_ipw_regression(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by IPW regression of price on penalty, using logistic propensity scores."""
    return weighting.ate_ipw_regression(
        _add_propensity_scores(spark, folder, design), design
    )


def ate_doubly_robust(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by a propensity-weighted regression that also adjusts for the covariates."""
    return weighting.ate_doubly_robust(
        _add_propensity_scores(spark, folder, design), design
    )


def ate_ols_continuous(
    spark: SparkSession, folder: str, design: Design = SIZE_DESIGN
) -> DataFrame:
    """Estimate the ATE by OLS on the covariates and their centered interactions with the penalty."""
    return regression.ate_ols(study_sample(spark, folder), design)
