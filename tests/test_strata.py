"""Tests for the stratified estimators and their equivalence to the general ones on quartile dummies."""

import numpy as np
import pytest
from pytest import approx

from tests.comparing import assert_same_rows
from wardledger.estimators import regression, strata, weighting
from wardledger.estimators.design import Design
from wardledger.estimators.matching import Matching, Metric
from wardledger.estimators.propensity import fit_propensity
from wardledger.operators.features import one_hot
from wardledger.plans.analysis import (
    PENALTY_PRICE_DESIGN,
    effect_table,
    format_effect_table,
    quartile_moments,
)
from wardledger.sources.inline import create_inline_table

# Prices keyed by (bed quartile, penalty).
OUTCOMES_BY_CELL = {
    (1, 0): [100, 110, 120],
    (1, 1): [130, 150],
    (2, 0): [200, 220],
    (2, 1): [230, 250, 270],
    (3, 0): [300, 310, 320, 330],
    (3, 1): [320, 330],
    (4, 0): [400, 440],
    (4, 1): [450, 470, 490, 510],
}
EXPECTED_ESTIMATES = {
    "n": 22,
    "n_treated": 11,
    "mean_control": 273.181818,
    "mean_treated": 308.181818,
    "ate": 35.0,
    "se_matching": 8.736476,
    "se_matching_conservative": 10.361682,
    "se_weighting": 53.896838,
    "se_weighting_robust": 7.371878,
    "se_regression": 8.189180,
    "se_regression_robust": 6.191299,
}
DUMMIES = {"q1": 1, "q2": 2, "q3": 3}
DUMMY_DESIGN = Design("price", "penalty", tuple(DUMMIES))


def sample(spark, prices_by_cell=OUTCOMES_BY_CELL):
    rows = [
        (str(999 - price), *cell, price)
        for cell, prices in prices_by_cell.items()
        for price in prices
    ]
    df = create_inline_table(
        spark, rows, "provider STRING, bed_quart INT, penalty INT, price DOUBLE"
    )
    return one_hot(df, "bed_quart", DUMMIES)


def approx_expected(*names: str):
    return approx(tuple(EXPECTED_ESTIMATES[name] for name in names))


def test_stratified_effects_from_cell_moments(spark):
    effects_df = strata.stratified_effects(quartile_moments(sample(spark)), 4)
    assert effects_df.first().asDict() == approx(EXPECTED_ESTIMATES)


@pytest.mark.parametrize("metric", [Metric.INVERSE_VARIANCE, Metric.MAHALANOBIS])
def test_matching_on_dummies_equals_stratified_estimates(spark, metric):
    matching = Matching(sample(spark), DUMMY_DESIGN, metric)
    assert matching.estimate().first()[2:] == approx_expected("ate", "se_matching")
    assert matching.conservative_estimate().first() == approx_expected(
        "ate", "se_matching_conservative"
    )


def test_weighting_and_regression_on_dummies_equal_stratified_estimates(spark):
    sample_df = sample(spark)
    scored_df = sample_df.withColumn(
        "ps", fit_propensity(sample_df, "penalty", DUMMIES).probability()
    )
    assert_same_rows(
        scored_df, strata.with_stratum_propensity(sample_df, "penalty", "bed_quart")
    )
    fields_by_estimator = {
        weighting.ate_ipw: ("mean_control", "mean_treated", "ate"),
        weighting.ate_ipw_regression: ("n", "ate", "se_weighting"),
        weighting.ate_doubly_robust: ("n", "ate", "se_weighting_robust"),
        regression.ate_ols: ("n", "ate", "se_regression", "se_regression_robust"),
    }
    for estimator, fields in fields_by_estimator.items():
        assert estimator(scored_df, DUMMY_DESIGN).first() == approx_expected(*fields)


def test_quartile_with_missing_arm_is_logged_and_gives_null_estimates(spark, caplog):
    effects_df = effect_table(sample(spark, {**OUTCOMES_BY_CELL, (3, 1): []}))
    assert_same_rows(
        effects_df, [(name, None, None) for name in ("INV", "MAH", "IPW", "OLS")]
    )
    assert "quartile 3 has 0 penalised and 4 other" in caplog.text
    assert_same_rows(
        format_effect_table(effects_df), [("ATE", *[None] * 4), ("SE", *[None] * 4)]
    )


def test_regression_se_is_null_with_zero_degrees_of_freedom(spark):
    sample_df = sample(
        spark, {cell: prices[:1] for cell, prices in OUTCOMES_BY_CELL.items()}
    )
    effects = strata.stratified_effects(quartile_moments(sample_df), 4).first()
    assert (effects.ate, effects.se_regression) == (32.5, None)


def test_effects_on_overlap_uses_only_quartiles_with_both_arms(spark):
    moments = quartile_moments(
        sample(spark, {**OUTCOMES_BY_CELL, (3, 1): [], (4, 0): []})
    )
    assert_same_rows(strata.effects_on_overlap(moments, []), [(18, 10, 35.0)])


def test_single_match_breaks_ties_by_lowest_provider(spark):
    prices_by_cell = {
        (1, 0): [100, 120],
        (1, 1): [130],
        (2, 0): [200],
        (2, 1): [230, 270],
    }
    result_df = strata.single_match_outcomes(
        sample(spark, prices_by_cell),
        PENALTY_PRICE_DESIGN,
        "bed_quart",
        2,
        tie_break="provider",
    )
    mean_control = (100 + 120 * 2 + 200 * 3) / 6
    mean_treated = (130 * 3 + 230 + 270 * 2) / 6
    assert_same_rows(
        result_df, [(mean_control, mean_treated, mean_treated - mean_control)]
    )


def test_bootstrap_matches_analytic_estimates_with_mostly_duplicate_rows(spark):
    rng = np.random.default_rng(2)
    prices_by_cell = {
        cell: rng.choice(prices, 80).tolist()
        for cell, prices in OUTCOMES_BY_CELL.items()
    }
    sample_df = sample(spark, prices_by_cell)

    def run_bootstrap(df):
        return strata.bootstrap_effect(
            df, PENALTY_PRICE_DESIGN, "bed_quart", 4, ["provider"]
        ).first()

    analytic = strata.stratified_effects(quartile_moments(sample_df), 4).first()
    bootstrapped = run_bootstrap(sample_df)
    assert (bootstrapped.n, bootstrapped.ate) == approx((640, analytic.ate))
    assert bootstrapped.se_bootstrap == approx(analytic.se_weighting_robust, rel=0.2)
    assert run_bootstrap(sample_df.repartition(5)) == approx(
        tuple(bootstrapped), rel=1e-12
    )
    assert run_bootstrap(sample_df.filter("bed_quart > 1 OR penalty = 1")) == (
        560,
        None,
        None,
    )
