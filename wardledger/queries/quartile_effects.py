"""Queries that estimate the penalty's effect on price, adjusting for the bed-size quartile."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.estimators import regression, strata, weighting
from wardledger.estimators.propensity import fit_propensity
from wardledger.operators.features import center_columns, add_treatment_interactions
from wardledger.operators.prices import QUARTILE_DUMMIES, QUARTILES, with_bed_quartile
from wardledger.plans import analysis
from wardledger.plans.analysis import (
    LENIENT_STUDY,
    PENALTY_PRICE_DESIGN,
    quartile_moments,
)
from wardledger.queries.loading import (
    create_scratch_store,
    study_prices,
    study_sample,
    study_sample_with_state,
)

# The top quartile is the regression's reference level.
_NON_REFERENCE_QUARTILES = QUARTILES[:-1]
_NON_REFERENCE_DUMMIES = QUARTILE_DUMMIES[:-1]
_CENTERED_DUMMIES = {
    f"size{level}_centered": f"bed_size{level}" for level in _NON_REFERENCE_QUARTILES
}
_INTERACTIONS = {
    f"size{level}_diff": f"size{level}_centered" for level in _NON_REFERENCE_QUARTILES
}


def ate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the main ATE table: two matching estimators, IPW and regression."""
    return analysis.save_effect_table(
        study_sample(spark, folder), create_scratch_store(spark)
    )


def ate_table_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ATE table for the lenient sample, with conservative and robust standard errors."""
    return analysis.effect_table(
        study_sample(spark, folder, LENIENT_STUDY), LENIENT_STUDY
    )


def ate_table_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Format the robust ATE table for publication, with one column per estimator."""
    return analysis.format_effect_table(ate_table_robust(spark, folder))


def _compute_moments_by_year(spark: SparkSession, folder: str) -> DataFrame:
    prices = study_prices(spark, folder).select("year", "beds", "price", "penalty")
    return quartile_moments(with_bed_quartile(prices), "year")


def overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each year's bed quartiles have treated and control units, as estimators require."""
    return strata.stratum_overlap(
        _compute_moments_by_year(spark, folder), "bed_quart", QUARTILES, ["year"]
    )


def ate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ATE by regression for each year, using that year's quartiles."""
    effects = strata.stratified_effects(
        _compute_moments_by_year(spark, folder), len(QUARTILES), ["year"]
    )
    return effects.selectExpr("year", "n", "n_treated", "ate", "se_regression AS se")


def ate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each state's ATE over the national quartiles where it has both treatment groups."""
    moments = quartile_moments(study_sample_with_state(spark, folder), "state")
    return strata.effects_on_overlap(moments, ["state"])


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix: raw and centered quartile dummies, plus treatment interactions."""
    units = study_sample(spark, folder).select(
        "provider_number", "price", "penalty", *_NON_REFERENCE_DUMMIES
    )
    return add_treatment_interactions(
        center_columns(units, _CENTERED_DUMMIES), "penalty", _INTERACTIONS
    )


def ate_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Return all coefficients of the interacted regression; the one on `penalty` is the ATE."""
    moments = quartile_moments(study_sample(spark, folder))
    fit = regression.saturated_regression(moments, "bed_quart", QUARTILES)
    terms = (regression.INTERCEPT, "penalty", *_NON_REFERENCE_DUMMIES, *_INTERACTIONS)
    return regression.coefficient_table(spark, dict(zip(terms, fit, strict=True)))


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hospital's quartile-based propensity score and inverse propensity weight."""
    units = study_sample(spark, folder).select(
        "provider_number", "price", "penalty", "bed_quart"
    )
    scored = strata.with_stratum_propensity(units, "penalty", "bed_quart")
    return scored.withColumn("ipw", weighting.ipw_weight("penalty"))


def ate_ipw(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ATE as the difference in inverse-propensity-weighted mean prices."""
    return analysis.weighted_means(study_sample(spark, folder))


def ate_ipw_regularized(
    spark: SparkSession, folder: str, ridge: float = 1.0
) -> DataFrame:
    """Estimate the lenient sample's mean potential outcomes by IPW with a ridge propensity model."""
    sample = study_sample(spark, folder, LENIENT_STUDY)
    model = fit_propensity(sample, "penalty", QUARTILE_DUMMIES, ridge=ridge)
    return weighting.ate_ipw(
        sample.withColumn("ps", model.probability()), PENALTY_PRICE_DESIGN
    )


def matched_potential_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lenient sample's mean potential outcomes using one match per hospital."""
    sample = study_sample(spark, folder, LENIENT_STUDY)
    return strata.single_match_outcomes(
        sample,
        PENALTY_PRICE_DESIGN,
        "bed_quart",
        len(QUARTILES),
        tie_break="provider_number",
    )


def ate_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ATE with a bootstrap standard error (200 resamples) to check the analytic ones."""
    sample = study_sample(spark, folder)
    return strata.bootstrap_effect(
        sample,
        PENALTY_PRICE_DESIGN,
        "bed_quart",
        len(QUARTILES),
        identity=["provider_number"],
    )
