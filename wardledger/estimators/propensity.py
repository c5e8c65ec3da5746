"""Logistic propensity score model, fitted by Newton's method with one aggregation per iteration.

Under separation no maximum likelihood estimate exists, but MLlib's logistic models still return
large finite coefficients. The resulting weights are meaningless, so this module reports a failure.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardledger.errors import ConvergenceError
from wardledger.estimators.design import Design
from wardledger.estimators.linalg import Basis, sum_terms
from wardledger.estimators.regression import INTERCEPT
from wardledger.functions.sql import linear_combination, named_columns, quoted
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import materialize

logger = logging.getLogger(__name__)

CONVERGED = "converged"
EMPTY_ARM = "an arm is empty"
SEPARATED = "the covariates separate the arms"
SINGULAR = "the covariates are collinear, or separate part of the arms"

# Newton's method converges quadratically, so one more step after a change this small is enough.
_CONVERGENCE_TOLERANCE = 1e-4
# A step indicates separation if no margin falls by more than this fraction of the largest gain,
# because repeating it would improve the likelihood indefinitely.
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PropensityModel:
    """A fitted propensity model. Estimates are on the original covariate scale, intercept first."""

    covariates: tuple[str, ...]
    status: str
    estimates: tuple[float, ...] | None = None
    standard_errors: tuple[float, ...] | None = None

    @property
    def converged(self) -> bool:
        """Whether the fit reached a unique finite maximum. If not, `status` gives the reason."""
        return self.status == CONVERGED

    def probability(self) -> Column:
        """Return the predicted treatment probability as a column, null if the fit failed."""
        if not self.converged:
            return F.lit(None).cast("double")
        log_odds = linear_combination(
            self.estimates, ["1", *map(quoted, self.covariates)]
        )
        return F.expr(f"1 / (1 + exp(-{log_odds}))")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term, for reporting and storage."""
        terms = (INTERCEPT, *self.covariates)
        nulls = (None,) * len(terms)
        values = zip(
            terms, self.estimates or nulls, self.standard_errors or nulls, strict=True
        )
        rows = [(*term, position, self.status) for position, term in enumerate(values)]
        schema = "term STRING, estimate DOUBLE, se DOUBLE, position INT, status STRING"
        return create_inline_table(spark, rows, schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "PropensityModel":
        """Deserialize a model from the output of `to_frame`."""
        rows = sorted(df.collect(), key=lambda row: row.position)
        covariates = tuple(row.term for row in rows[1:])
        if rows[0].status != CONVERGED:
            return cls(covariates, rows[0].status)
        estimates = tuple(row.estimate for row in rows)
        return cls(covariates, CONVERGED, estimates, tuple(row.se for row in rows))


def fit_propensity(
    df: DataFrame,
    treatment: str,
    covariates: Sequence[str],
    *,
    ridge: float = 0.0,
    max_steps: int = 200,
) -> PropensityModel:
    """Fit a logistic regression of the treatment on numeric covariates by maximum likelihood.

    The L2 penalty is `ridge` times half the sum of squared slopes; the intercept is not penalised.
    Rows with missing values are dropped. Raises `ConvergenceError` if the fit is still improving
    after `max_steps` iterations, since a maximum may still exist.
    """
    design = Design(treatment, treatment, tuple(covariates))
    model = _fit_newton(design.complete_cases(df), design, ridge, max_steps)
    level = logging.INFO if model.converged else logging.WARNING
    logger.log(
        level, "Propensity model of %s on %s: %s", treatment, covariates, model.status
    )
    return model


def _fit_newton(
    units_df: DataFrame, design: Design, ridge: float, max_steps: int
) -> PropensityModel:
    """Fit the model using Newton's method with step halving.

    Each step is computed in a basis that is orthonormal under the current information matrix, which
    preserves numerical accuracy with outliers and large row counts.
    """
    covariate_exprs = {f"x{index}": sql for index, sql in enumerate(design.xs)}
    patterns_df = units_df.select(
        *named_columns(sign=f"2D * {design.arm} - 1", **covariate_exprs)
    )
    patterns_df = materialize(patterns_df.groupBy("sign", *covariate_exprs).count())
    arm_counts = dict(patterns_df.groupBy("sign").sum("count").collect())
    if len(arm_counts) < 2:
        return PropensityModel(design.covariates, EMPTY_ARM)

    basis = Basis.of(["1D", *covariate_exprs])
    penalty = np.array([0, *[ridge] * len(covariate_exprs)])
    estimates = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_objective = -np.inf
    estimates[0], is_full_step = np.log(arm_counts[1] / arm_counts[-1]), False
    for _ in range(max_steps):
        candidate = estimates + step
        stats = _aggregate_likelihood(patterns_df, basis, candidate, step)
        objective = stats.log_likelihood - penalty @ candidate**2 / 2
        if objective < best_objective - 1e-9 * abs(best_objective):
            step, is_full_step = step / 2, False
            continue
        is_diverging = stats.least_gain > -_LOSS_TOLERANCE * stats.greatest_gain
        if not ridge and (stats.least_margin > 0 or is_diverging):
            return PropensityModel(design.covariates, SEPARATED)
        refined = basis.refined(
            stats, stats.score - basis.transform @ (penalty * candidate), penalty
        )
        if refined is None:
            return PropensityModel(design.covariates, SINGULAR)
        basis, score = refined
        if not basis.settled:
            continue
        estimates = candidate
        best_objective = objective
        step = score @ basis.transform
        if is_full_step and stats.change < _CONVERGENCE_TOLERANCE:
            values = np.array(
                [estimates + step, np.linalg.norm(basis.transform, axis=0)]
            )
            return PropensityModel(
                design.covariates, CONVERGED, *map(tuple, values.tolist())
            )
        is_full_step = True
    raise ConvergenceError(
        f"The propensity model was still improving after {max_steps} steps"
    )


def _aggregate_likelihood(
    patterns_df: DataFrame, basis: Basis, estimates: np.ndarray, step: np.ndarray
) -> Row:
    """Aggregate the log-likelihood, its derivatives, and the margin changes from the last step.

    A unit's margin is the log-odds of its observed arm.
    """
    margin, gain = (
        f"sign * {linear_combination(b, basis.terms)}" for b in (estimates, step)
    )
    margins_df = basis.project(patterns_df).select(
        "*", *named_columns(margin=margin, gain=gain)
    )
    probabilities_df = margins_df.selectExpr(
        "*", "1 / (1 + exp(-margin)) AS own_arm", "1 / (1 + exp(margin)) AS other_arm"
    )
    return probabilities_df.agg(
        *named_columns(
            **basis.sums("(count * own_arm * other_arm)"),
            log_likelihood="sum(count * (least(margin, 0) - log1p(exp(-abs(margin)))))",
            score=sum_terms(basis.axes, "(count * sign * other_arm)"),
            least_margin="min(margin)",
            least_gain="min(gain)",
            greatest_gain="max(gain)",
            change="max(abs(gain) / (1 + abs(margin)))",
        )
    ).first()
