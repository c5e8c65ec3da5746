"""Treatment effects when the only covariate is a stratum, such as the bed-size quartile.

In this case every unit ties with all opposite-arm units in its stratum, the propensity score is the
stratum's treated fraction, and the interacted regression fits each cell mean. Matching, weighting
and regression all yield the size-weighted mean of the per-stratum differences, and differ only in
their standard errors. Everything is derived from each cell's count, mean and variance, so a single
aggregation replaces the matched pairs, whose number would grow quadratically with sample size.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.estimators.design import ARMS, Design
from wardledger.estimators.weighting import weighted_mean
from wardledger.functions.sql import named_columns, quoted, text_literal
from wardledger.operators.distributions import with_random_key
from wardledger.operators.joins import join_group_stats

# Standard error column for each estimator in the two variants of the effect table:
# inverse-variance matching, Mahalanobis matching, weighting and regression.
CLASSICAL_ERRORS = {
    "INV": "se_matching",
    "MAH": "se_matching",
    "IPW": "se_weighting",
    "OLS": "se_regression",
}
ROBUST_ERRORS = {
    "INV": "se_matching_conservative",
    "MAH": "se_matching_conservative",
    "IPW": "se_weighting_robust",
    "OLS": "se_regression_robust",
}

_HAS_BOTH_ARMS_SQL = "n0 > 0 AND n1 > 0"


def stratum_moments(
    df: DataFrame, design: Design, stratum: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the outcome's `n`, `mean` and population `var` for each arm, by group and stratum.

    Rows with a null stratum are excluded from the statistics, but their group stays in the result.
    """
    agg_exprs = {
        f"{name}{arm}": f"{agg_func}({design.y}) "
        f"FILTER (WHERE {design.arm} = {arm} AND {quoted(stratum)} IS NOT NULL)"
        for name, agg_func in (("n", "count"), ("mean", "avg"), ("var", "var_pop"))
        for arm in ARMS
    }
    return (
        design.complete_cases(df).groupBy(*by, stratum).agg(*named_columns(**agg_exprs))
    )


def stratum_overlap(
    moments_df: DataFrame, stratum: str, levels: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the arm sizes and a `has_both` flag per group and level, including empty levels."""

    def arm_sizes_sql(level: int) -> str:
        control, treated = (
            f"coalesce(sum(n{arm}) FILTER (WHERE {quoted(stratum)} = {level:d}), 0)"
            for arm in ARMS
        )
        sizes = f"{control} AS n_control, {treated} AS n_treated"
        return f"struct({level:d} AS {quoted(stratum)}, {sizes})"

    return (
        moments_df.groupBy(*by)
        .agg(*named_columns(_levels=f"array({', '.join(map(arm_sizes_sql, levels))})"))
        .select(*by, F.inline("_levels"))
        .selectExpr("*", "n_control > 0 AND n_treated > 0 AS has_both")
    )


def _weighted_sum_of_squares_sql(value: str, weight: str) -> str:
    """Return SQL for the weighted sum of squares of per-stratum values about their weighted mean."""
    total = f"sum({weight} * {value})"
    uncentered_ss = f"sum({weight} * {value} * {value})"
    return (
        f"greatest({uncentered_ss} - try_divide({total} * {total}, sum({weight})), 0D)"
    )


def stratified_effects(
    moments_df: DataFrame, num_strata: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n`, `n_treated`, both potential outcome means, `ate` and six standard errors per group.

    - `se_matching` accounts for reused matches under homoskedasticity (Abadie and Imbens, 2006).
    - `se_matching_conservative` bounds each unit's variance by its arm's effect variance.
    - `se_weighting` is the classical error of the weighted regression on the treatment alone.
    - `se_weighting_robust` is the HC0 error of `weighting.ate_doubly_robust` on stratum dummies.
    - `se_regression` and `se_regression_robust` come from the interacted regression.

    The estimates are null unless all `num_strata` strata contain both arms, because dropping a
    stratum would change the target population.
    """
    cells_df = moments_df.selectExpr(
        "*", "double(n0 + n1) AS size", "mean1 - mean0 AS delta"
    )
    # A unit's weight is size / (its arm's n), and it is used as a match K = weight - 1 times.
    # `reuse` sums K^2 + 2K - K / (its arm's n) over units; `noise` is the residual sum of squares.
    agg_exprs = {
        "n": "coalesce(sum(n0 + n1), 0)",
        "n_treated": "coalesce(sum(n1), 0)",
        "overlapping": f"count_if({_HAS_BOTH_ARMS_SQL}) = {num_strata:d}",
        "total0": "sum(size * mean0)",
        "total1": "sum(size * mean1)",
        "total_effect": "sum(size * delta)",
        "effect_scatter": _weighted_sum_of_squares_sql("delta", "size"),
        "mean_scatter": f"{_weighted_sum_of_squares_sql('mean0', 'size')} + {_weighted_sum_of_squares_sql('mean1', 'size')}",
        "noise": "sum(n0 * var0 + n1 * var1)",
        "weighted_noise": "sum(size * (var0 + var1))",
        "sandwich": "sum(size * size * (try_divide(var0, n0) + try_divide(var1, n1)))",
        "reuse": "sum(2 * size + try_divide(n1 - 1, n0) * n1 + try_divide(n0 - 1, n1) * n0)",
    }
    for arm in ARMS:
        agg_exprs[f"squared_weights{arm}"] = f"sum(try_divide(size * size, n{arm}))"
        agg_exprs[f"effect_variance{arm}"] = (
            f"try_divide(sum(n{arm} * var{arm}) + {_weighted_sum_of_squares_sql('delta', f'n{arm}')}, sum(n{arm}))"
        )
    unit_variance = "(weighted_noise + effect_scatter) / (2 * n)"
    residual_variance = f"try_divide(noise, n - {2 * num_strata:d})"
    estimate_exprs = {
        "mean_control": "total0 / n",
        "mean_treated": "total1 / n",
        "ate": "total_effect / n",
        "se_matching": f"sqrt(noise + effect_scatter + reuse * {unit_variance}) / n",
        "se_matching_conservative": (
            "sqrt(squared_weights0 * effect_variance0 + squared_weights1 * effect_variance1) / n"
        ),
        "se_weighting": "sqrt(try_divide(weighted_noise + mean_scatter, n - 2) * 2 / n)",
        "se_weighting_robust": "sqrt(sandwich + effect_scatter) / n",
        "se_regression": f"sqrt({residual_variance} * (squared_weights0 + squared_weights1)) / n",
        "se_regression_robust": "sqrt(sandwich) / n",
    }
    guarded_exprs = {
        name: f"if(overlapping, {sql}, NULL)" for name, sql in estimate_exprs.items()
    }
    return (
        cells_df.groupBy(*by)
        .agg(*named_columns(**agg_exprs))
        .select(*by, "n", "n_treated", *named_columns(**guarded_exprs))
    )


def effect_table(
    effects_df: DataFrame, se_cols: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `stratified_effects` to one row per estimator, with `keep` columns, `ate` and `se`."""
    structs = [
        f"struct({text_literal(estimator)} AS estimator, ate, {se} AS se)"
        for estimator, se in se_cols.items()
    ]
    return effects_df.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def effects_on_overlap(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the ATE per group, using only the strata that contain both arms.

    Suitable for groups too small to populate every cell. `n_used` counts the rows in those strata.
    """
    return moments_df.groupBy(*by).agg(
        *named_columns(
            n="sum(n0 + n1)",
            n_used=f"sum(if({_HAS_BOTH_ARMS_SQL}, n0 + n1, 0))",
            ate=weighted_mean("mean1 - mean0", "n0 + n1"),
        )
    )


def with_stratum_propensity(
    units_df: DataFrame, treatment: str, stratum: str
) -> DataFrame:
    """Add `ps`, the stratum's treated fraction, which equals a logistic fit on stratum dummies."""
    propensity_df = units_df.groupBy(stratum).agg(
        *named_columns(ps=f"avg(int({quoted(treatment)}))")
    )
    return join_group_stats(units_df, propensity_df, [stratum])


def single_match_outcomes(
    df: DataFrame, design: Design, stratum: str, num_strata: int, tie_break: str
) -> DataFrame:
    """Estimate both potential outcome means and the ATE using exactly one match per unit.

    All opposite-arm units in a stratum are equidistant, so ties are broken by lowest `tie_break`
    value, then lowest outcome. The result is null unless all `num_strata` strata contain both arms.
    """
    agg_exprs = {}
    for arm in ARMS:
        arm_filter = f"FILTER (WHERE {design.arm} = {arm})"
        sort_key = f"struct({quoted(tie_break)}, {design.y})"
        agg_exprs[f"n{arm}"] = f"count(*) {arm_filter}"
        agg_exprs[f"total{arm}"] = f"sum({design.y}) {arm_filter}"
        agg_exprs[f"neighbor{arm}"] = f"min_by({design.y}, {sort_key}) {arm_filter}"
    sample_size = (
        f"if(count_if({_HAS_BOTH_ARMS_SQL}) = {num_strata:d}, sum(n0 + n1), NULL)"
    )
    mean_exprs = named_columns(
        mean_control=f"sum(total0 + n1 * neighbor0) / {sample_size}",
        mean_treated=f"sum(total1 + n0 * neighbor1) / {sample_size}",
    )
    return (
        design.complete_cases(df)
        .dropna(subset=stratum)
        .groupBy(stratum)
        .agg(*named_columns(**agg_exprs))
        .agg(*mean_exprs)
        .selectExpr("*", "mean_treated - mean_control AS ate")
    )


def _poisson_count_sql(random_bits: str) -> str:
    """Return SQL that draws a Poisson(1) count from 64 random bits by inverse transform sampling."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(17)))
    uniform = f"shiftrightunsigned({random_bits}, 11)"
    when_clauses = [
        f"WHEN {uniform} < {int(p * 2**53)}L THEN {k}" for k, p in enumerate(cdf)
    ]
    return f"CASE {' '.join(when_clauses)} ELSE {len(cdf)} END"


def bootstrap_effect(
    df: DataFrame,
    design: Design,
    stratum: str,
    num_strata: int,
    identity: Sequence[str],
    *,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return one row with `n`, the stratified `ate`, and its Poisson bootstrap standard error.

    Each unit gets a Poisson(1) weight in each resample, derived from a hash of its `identity`
    columns, so all resamples are aggregated in one pass and reruns are deterministic.
    Resamples with an empty cell are skipped.
    """
    columns = dict.fromkeys([*identity, stratum, design.treatment, design.outcome])
    units_df = design.complete_cases(df).dropna(subset=stratum).select(*columns)
    # Resample 0 includes every unit once and provides the point estimate.
    resampled_df = (
        with_random_key(units_df, identity, "_key", seed)
        .selectExpr("*", f"explode(sequence(0, {resamples:d})) AS _resample")
        .selectExpr("*", "xxhash64(_key, _resample) AS _bits")
        .selectExpr(
            "*", f"if(_resample = 0, 1, {_poisson_count_sql('_bits')}) AS _times"
        )
    )
    control, treated = (
        weighted_mean(design.y, "_times", f"{design.arm} = {arm}") for arm in ARMS
    )
    effect = (
        f"if(count(delta) = {num_strata:d}, {weighted_mean('delta', 'size')}, NULL)"
    )
    return (
        resampled_df.groupBy("_resample", stratum)
        .agg(*named_columns(size="sum(_times)", delta=f"{treated} - {control}"))
        .groupBy("_resample")
        .agg(*named_columns(n="sum(size)", ate=effect))
        .agg(
            *named_columns(
                n="coalesce(max(n) FILTER (WHERE _resample = 0), 0)",
                ate="max(ate) FILTER (WHERE _resample = 0)",
                spread="stddev_samp(ate) FILTER (WHERE _resample > 0)",
            )
        )
        .selectExpr("n", "ate", "if(ate IS NULL, NULL, spread) AS se_bootstrap")
    )
