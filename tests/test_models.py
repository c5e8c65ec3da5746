"""Test logistic and linear regression with continuous covariates."""

from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.brute_force import Units
from wardledger.errors import ConvergenceError
from wardledger.estimators import propensity, regression, strata, weighting
from wardledger.estimators.design import Design
from wardledger.estimators.matching import Matching, Metric
from wardledger.estimators.propensity import PropensityModel, fit_propensity
from wardledger.sources.inline import create_inline_table

DESIGN = Design("the outcome", "is.treated", ("a", "b"))
SCHEMA = "`the outcome` DOUBLE, `is.treated` BOOLEAN, a DOUBLE, b DOUBLE"


@pytest.fixture(scope="module")
def units() -> Units:
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.lognormal(5, 1, 300), rng.normal(1e4, 3, 300)])
    d = (rng.logistic(size=300) + x[:, 0] / 150 - (x[:, 1] - 1e4) / 4 > 2).astype(int)
    return Units(rng.normal(0, 5 + 5 * d) + 3 * d + x[:, 0] / 50 * (1 + d), d, x)


def make_units_df(spark, units: Units, *extra_rows):
    rows = zip(units.y, units.d.astype(bool), *units.x.T, strict=True)
    return create_inline_table(spark, [*rows, *extra_rows], SCHEMA)


def test_logistic_fit_skips_incomplete_rows_and_round_trips_through_store(
    spark, store, units
):
    df = make_units_df(
        spark, units, (1, None, 1, 1), (1, True, None, 1), (1, True, np.nan, 1)
    )
    model = fit_propensity(df, DESIGN.treatment, DESIGN.covariates)
    estimates, std_errors, _ = brute_force.fit_logit(units)
    assert model.converged
    assert model.estimates == approx(estimates)
    assert model.standard_errors == approx(std_errors)
    assert (
        PropensityModel.from_frame(store.table("model").save(model.to_frame(spark)))
        == model
    )


def test_ridge_penalty_handles_perfect_separation_and_constant_covariates(spark):
    x = np.array([[1.0, 7], [2, 7], [3, 7], [9, 7]])
    separated_units = Units(np.zeros(4), np.array([0, 0, 0, 1]), x)
    model = fit_propensity(
        make_units_df(spark, separated_units),
        DESIGN.treatment,
        DESIGN.covariates,
        ridge=2,
    )
    assert model.estimates == approx(
        brute_force.fit_logit(separated_units, ridge=2)[0], abs=1e-9
    )


@pytest.mark.parametrize(
    ("arms", "a", "b", "statuses"),
    [
        ([], [], [], {propensity.EMPTY_ARM}),
        ([1, 1, 1], [1, 2, 3], [3, 1, 2], {propensity.EMPTY_ARM}),
        ([0, 1, 0, 1], [1, 2, 3, 4], [0.1] * 4, {propensity.SINGULAR}),
        ([0, 1, 0, 1], [1, 2, 3, 4], [2.5, 4.5, 6.5, 8.5], {propensity.SINGULAR}),
        ([0, 0, 0, 1, 1], [1, 2, 3, 3.1, 9], [5, 1, 4, 2, 3], {propensity.SEPARATED}),
        (
            [0, 0, 1, 0, 1, 1],
            [1, 2, 2, 2, 2, 3],
            [5, 1, 2, 3, 4, 2],
            {propensity.SINGULAR, propensity.SEPARATED},
        ),
    ],
    ids=[
        "no rows",
        "one arm",
        "constant",
        "collinear",
        "separated",
        "separated but for ties",
    ],
)
def test_degenerate_fit_logs_status_and_returns_null_estimates(
    spark, caplog, arms, a, b, statuses
):
    df = create_inline_table(spark, zip(a, map(bool, arms), a, b, strict=True), SCHEMA)
    model = fit_propensity(df, DESIGN.treatment, DESIGN.covariates)
    assert model.status in statuses
    assert model.status in caplog.text
    assert {(row.estimate, row.se) for row in model.to_frame(spark).collect()} == {
        (None, None)
    }
    scored_df = df.withColumn("ps", model.probability())
    assert weighting.ate_ipw(scored_df, DESIGN).first() == (None, None, None)
    assert weighting.ate_ipw_regression(scored_df, DESIGN).first() == (
        len(arms),
        None,
        None,
    )
    assert weighting.ate_doubly_robust(scored_df, DESIGN).first() == (
        len(arms),
        None,
        None,
    )


def test_regression_is_invariant_to_covariate_scale_and_offset(spark, units):
    expected = [values[1] for values in brute_force.fit_interacted_regression(units)]
    for x in (units.x, units.x * [1e-6, 1e3] + [0, 1e9]):
        actual = regression.ate_ols(
            make_units_df(spark, units._replace(x=x)), DESIGN
        ).first()
        assert actual == approx((300, *expected))


def test_regression_is_null_for_collinear_regressors_or_too_few_rows(spark, units):
    df = make_units_df(spark, units)
    collinear_df = df.withColumn("b", df.a * 0.3 - 2)
    assert regression.ate_ols(collinear_df, DESIGN).first() == (300, None, None, None)
    small_sample = Units(units.y[:6], np.array([0, 1] * 3), units.x[:6])
    assert regression.ate_ols(make_units_df(spark, small_sample), DESIGN).first() == (
        6,
        None,
        None,
        None,
    )


def test_raises_convergence_error_when_max_steps_is_reached(spark, units):
    with pytest.raises(ConvergenceError):
        fit_propensity(
            make_units_df(spark, units),
            DESIGN.treatment,
            DESIGN.covariates,
            max_steps=3,
        )


def fit_exact_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit OLS with an intercept using Gauss-Jordan elimination in exact rational arithmetic."""
    data = np.vectorize(Fraction)(np.column_stack([np.ones(len(y)), x, y]))
    augmented = (data.T @ data)[:-1]
    for row in range(len(augmented)):
        pivot_row = augmented[row] / augmented[row, row]
        augmented -= np.outer(augmented[:, row], pivot_row)
        augmented[row] = pivot_row
    return augmented[:, -1].astype(float)


@pytest.mark.parametrize("outlier", [1e10, 1e12])
def test_fits_are_numerically_stable_with_extreme_outlier(spark, units, outlier):
    outlier_index = np.flatnonzero(units.d)[0]
    x = units.x.copy()
    x[outlier_index, 0] = outlier
    df = make_units_df(spark, units._replace(x=x))
    control_coefs, treated_coefs = (
        fit_exact_least_squares(x[units.d == arm], units.y[units.d == arm])
        for arm in (0, 1)
    )
    expected = (treated_coefs - control_coefs) @ [1, *x.mean(axis=0)]
    assert regression.ate_ols(df, DESIGN).first().ate == approx(expected, rel=1e-9)
    # The outlier is treated with probability 1, so it adds nothing to the log-likelihood.
    inliers = Units(*(np.delete(values, outlier_index, axis=0) for values in units))
    model = fit_propensity(df, DESIGN.treatment, DESIGN.covariates)
    assert model.estimates == approx(brute_force.fit_logit(inliers)[0])


class TestMillionsOfRows:
    """Test at a scale where rounding error in naive sums exceeds any fixed rank tolerance."""

    DESIGN = Design("price", "penalty", ("beds", "discharges"))

    @staticmethod
    def sample(spark, num_rows: int, discharges_expr: str):
        return spark.range(0, num_rows, numPartitions=4).selectExpr(
            "1 + pmod(xxhash64(id, 1), 4) AS bed_quart",
            "int(pmod(xxhash64(id, 2), 3) = 0) AS penalty",
            "5000 + pmod(xxhash64(id, 3), 9000) AS price",
            "31.1D + pmod(xxhash64(id, 4), 7) AS beds",
            f"{discharges_expr} AS discharges",
            "0.3D AS ps",
        )

    def test_coefficients_are_null_when_stratum_has_empty_arm(self, spark):
        sample_df = self.sample(spark, 2_000_000, "0").filter(
            "bed_quart > 1 OR penalty = 0"
        )
        moments = strata.stratum_moments(sample_df, self.DESIGN, "bed_quart")
        fit = regression.saturated_regression(moments, "bed_quart", [1, 2, 3, 4])
        assert fit == [(None, None, None)] * 8

    def test_estimates_are_null_for_collinear_covariates(self, spark):
        num_rows, design = 10_000_000, self.DESIGN
        sample_df = self.sample(spark, num_rows, "13 * beds")
        assert regression.ate_ols(sample_df, design).first() == (
            num_rows,
            None,
            None,
            None,
        )
        assert weighting.ate_doubly_robust(sample_df, design).first() == (
            num_rows,
            None,
            None,
        )
        assert (
            fit_propensity(sample_df, "penalty", design.covariates).status
            == propensity.SINGULAR
        )
        assert (
            Matching(sample_df, design, Metric.MAHALANOBIS).estimate().first().ate
            is None
        )
        assert Matching(sample_df, design).conservative_estimate().first() == (
            None,
            None,
        )

    def test_ate_is_unchanged_by_near_collinearity(self, spark):
        noise_expr = "pmod(xxhash64(id, 5), 10)"
        baseline_df, near_collinear_df = (
            self.sample(spark, 3_000_000, x)
            for x in (noise_expr, f"13 * beds + {noise_expr} / 1e5")
        )
        expected = regression.ate_ols(baseline_df, self.DESIGN).first()
        assert tuple(
            regression.ate_ols(near_collinear_df, self.DESIGN).first()
        ) == approx(tuple(expected))
