"""Inverse propensity weighting (IPW) estimators and covariate balance diagnostics.

The estimators take a column of propensity scores, from a fitted model or from strata. Weights are
never clipped. If the scores are null because the model fit failed, the estimates are also null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.estimators.design import ARMS, CONTROL, TREATED, Design
from wardledger.estimators.regression import least_squares
from wardledger.functions.sql import named_columns, quoted, text_literal
from wardledger.sources.inline import create_inline_table

_ESTIMATE_SCHEMA = "n BIGINT, ate DOUBLE, se DOUBLE"


def ipw_weight(treatment: str, score: str = "ps") -> Column:
    """Return the inverse probability of the unit's observed arm."""
    ps = quoted(score)
    arm_probability = (
        f"CASE int({quoted(treatment)}) WHEN 1 THEN {ps} WHEN 0 THEN 1 - {ps} END"
    )
    return F.expr(f"try_divide(1D, {arm_probability})")


def weighted_mean(value: str, weight: str, where: str = "true") -> str:
    """Return SQL for the weighted mean of the non-null values in rows matching `where`."""
    filter_clause = f"FILTER (WHERE ({where}) AND ({value}) IS NOT NULL)"
    return f"try_divide(sum(({weight}) * ({value})) {filter_clause}, sum({weight}) {filter_clause})"


def _with_ipw_weights(rows: DataFrame, design: Design, score: str) -> DataFrame:
    return design.complete_cases(rows).withColumn(
        "_weight", ipw_weight(design.treatment, score)
    )


def ate_ipw(rows: DataFrame, design: Design, score: str = "ps") -> DataFrame:
    """Return one row with each arm's weighted mean outcome and their difference (Hajek estimator)."""
    means_df = _with_ipw_weights(rows, design, score).agg(
        *named_columns(
            mean_control=weighted_mean(
                design.y, "_weight", f"{design.arm} = {CONTROL}"
            ),
            mean_treated=weighted_mean(
                design.y, "_weight", f"{design.arm} = {TREATED}"
            ),
        )
    )
    return means_df.selectExpr("*", "mean_treated - mean_control AS ate")


def ate_ipw_regression(rows: DataFrame, design: Design, score: str = "ps") -> DataFrame:
    """Return one row with the ATE and classical SE from a weighted regression on treatment alone."""
    weighted_df = _with_ipw_weights(rows, design, score)
    effect = least_squares(weighted_df, design.y, ["1D", design.arm], [0, 1], "_weight")
    return create_inline_table(
        rows.sparkSession,
        [(weighted_df.count(), effect.estimate, effect.se)],
        _ESTIMATE_SCHEMA,
    )


def ate_doubly_robust(rows: DataFrame, design: Design, score: str = "ps") -> DataFrame:
    """Return one row with the ATE and robust SE from a covariate-adjusted weighted regression.

    The study multiplies each unit's outcome and regressors by its weight before least squares,
    so the effective weight is squared. Propensity scores are treated as known.
    """
    weighted_df = _with_ipw_weights(rows, design, score)
    terms = ["1D", design.arm, *design.xs]
    contrast = [0, 1] + [0] * len(design.xs)
    effect = least_squares(weighted_df, design.y, terms, contrast, "pow(_weight, 2)")
    row = (weighted_df.count(), effect.estimate, effect.se_robust)
    return create_inline_table(rows.sparkSession, [row], _ESTIMATE_SCHEMA)


def covariate_balance(
    units_df: DataFrame,
    treatment: str,
    covariates: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Return the arm means and standardised mean difference per covariate and weighting scheme.

    `weights` maps scheme names to SQL expressions. The denominator pools the arms' unweighted sample
    variances, so it is the same for every scheme. The result is empty if either arm is empty.
    """
    arm_conditions = [f"int({quoted(treatment)}) = {arm}" for arm in ARMS]

    def balance_struct_sql(covariate: str, adjustment: str) -> str:
        x = f"double({quoted(covariate)})"
        control, treated = (
            weighted_mean(x, weights[adjustment], condition)
            for condition in arm_conditions
        )
        variances = " + ".join(
            f"var_samp({x}) FILTER (WHERE {condition})" for condition in arm_conditions
        )
        return f"""struct(
            {text_literal(covariate)} AS covariate, {text_literal(adjustment)} AS adjustment,
            {control} AS mean_control, {treated} AS mean_treated,
            try_divide({treated} - {control}, sqrt(({variances}) / 2)) AS std_diff)"""

    structs = ", ".join(
        balance_struct_sql(name, scheme) for name in covariates for scheme in weights
    )
    balance_df = units_df.agg(
        *named_columns(comparisons=f"array({structs})")
    ).selectExpr("inline(comparisons)")
    return balance_df.dropna(subset=["mean_control", "mean_treated"])
