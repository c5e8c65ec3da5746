"""Least squares from aggregated cross-products, with classical and robust standard errors.

MLlib's linear regression has no robust standard errors, and returns an arbitrary solution for
collinear regressors, where the effect estimate should be null.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardledger.estimators.design import ARMS, Design
from wardledger.estimators.linalg import orthonormalize
from wardledger.functions.sql import double_literal, linear_combination, named_columns
from wardledger.sources.inline import create_inline_table

INTERCEPT = "intercept"


class Coefficient(NamedTuple):
    """An estimate with classical and robust (HC0) standard errors. Undefined values are None."""

    estimate: float | None = None
    se: float | None = None
    se_robust: float | None = None


def least_squares(
    rows: DataFrame,
    outcome: str,
    terms: Sequence[str],
    contrast: Sequence[float],
    weight: str = "1D",
) -> Coefficient:
    """Minimise sum(weight * e^2) and return the given linear contrast of the coefficients.

    `outcome`, `terms` and `weight` are non-null SQL expressions. All fields are None if the terms
    are collinear, and the standard errors are None if there are no residual degrees of freedom.
    """
    fit = orthonormalize(rows, terms, weight, outcome)
    if fit is None:
        return Coefficient()
    basis, coefficients = fit
    basis_contrast = basis.transform @ contrast
    residuals_df = basis.project(rows).select(
        *named_columns(
            w=weight,
            e=f"{outcome} - {linear_combination(coefficients, basis.axes)}",
            influence=linear_combination(basis_contrast, basis.axes),
        )
    )
    n, rss, robust_variance = residuals_df.agg(
        *named_columns(
            n="count(*)",
            squares="sum(w * e * e)",
            robust="sum(pow(w * e * influence, 2))",
        )
    ).first()
    estimate = float(basis_contrast @ coefficients)
    if n <= len(terms):
        return Coefficient(estimate)
    classical_variance = basis_contrast @ basis_contrast * rss / (n - len(terms))
    return Coefficient(
        estimate, math.sqrt(classical_variance), math.sqrt(robust_variance)
    )


def saturated_regression(
    moments_df: DataFrame, stratum: str, levels: Sequence[int]
) -> list[Coefficient]:
    """Regress on the treatment, stratum dummies, and treatment-by-centred-dummy interactions.

    Coefficients are returned in that order, after the intercept; the last level is the reference.
    The model fits every cell mean, so it is computed entirely from `strata.stratum_moments` output,
    and the cell counts determine exactly whether it is identified.
    """
    cells = {
        row[stratum]: row
        for row in moments_df.filter(moments_df[stratum].isin(*levels)).collect()
    }
    if not all(
        level in cells and cells[level].n0 and cells[level].n1 for level in levels
    ):
        return [Coefficient()] * (2 * len(levels))
    n, mean, variance = (
        np.array([cells[level][f"{name}{arm}"] for arm in ARMS for level in levels])
        for name in ("n", "mean", "var")
    )
    control, treated = np.split(np.identity(len(n)), 2)
    effects = treated - control
    stratum_weights = (control + treated) @ n / n.sum()
    contrasts = np.vstack(
        [
            control[-1],
            stratum_weights @ effects,
            control[:-1] - control[-1],
            effects[:-1] - effects[-1],
        ]
    )
    columns = [contrasts @ mean]
    if n.sum() > len(n):
        pooled_variance = n @ variance / (n.sum() - len(n))
        columns += [
            np.sqrt(contrasts**2 @ (var / n)) for var in (pooled_variance, variance)
        ]
    return [Coefficient(*values) for values in np.column_stack(columns).tolist()]


def coefficient_table(
    spark: SparkSession, coefficients: Mapping[str, Coefficient]
) -> DataFrame:
    """Return the coefficients as a DataFrame with one row per term."""
    rows = [(term, *coefficient) for term, coefficient in coefficients.items()]
    return create_inline_table(
        spark, rows, "term STRING, estimate DOUBLE, se DOUBLE, se_robust DOUBLE"
    )


def ate_ols(rows: DataFrame, design: Design) -> DataFrame:
    """Estimate the ATE by OLS on the covariates and their centred interactions with the treatment.

    Returns one row with `n`, `ate`, `se` and `se_robust`. The estimates are null if the regressors
    are collinear or there are no residual degrees of freedom.
    """
    units_df = design.complete_cases(rows)
    means = np.zeros(1 + len(design.xs))
    # Two-pass mean: averaging the deviations from the first pass corrects its rounding error.
    for _ in range(2):
        deviation_exprs = (
            f"avg({x} - {double_literal(m)})" for x, m in zip(("1D", *design.xs), means)
        )
        n, *corrections = units_df.selectExpr("count(*)", *deviation_exprs).first()
        means += np.array(corrections, dtype=float)
    # The model equals one regression per arm; the ATE is their difference at the covariate means.
    terms = [
        f"if({design.arm} = {arm}, {x}, 0D)" for arm in ARMS for x in ("1D", *design.xs)
    ]
    effect = least_squares(units_df, design.y, terms, [*-means, *means])
    if effect.se is None:
        effect = Coefficient()
    schema = "n BIGINT, ate DOUBLE, se DOUBLE, se_robust DOUBLE"
    return create_inline_table(rows.sparkSession, [(n, *effect)], schema)
