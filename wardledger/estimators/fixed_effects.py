"""Two-way fixed effects regression, which estimates a treatment effect from within-unit variation.

Units can have high cardinality, so their fixed effects are absorbed by demeaning within each unit.
Periods have low cardinality, so their fixed effects are solved exactly from one aggregated row per
period. No iteration is needed, even for an unbalanced panel. Rows are pre-aggregated by unit, period
and arm, which bounds a task's memory use per unit regardless of the unit's row count.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.estimators.design import Design
from wardledger.functions.sql import double_literal, named_columns, quoted
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import materialize

MAX_PERIODS = 500

_RESULT_SCHEMA = "n BIGINT, n_units BIGINT, n_switchers BIGINT, ate DOUBLE, se DOUBLE"


def two_way_fixed_effects(
    df: DataFrame,
    outcome: str,
    treatment: str,
    unit: str,
    period: str,
    *,
    max_periods: int = MAX_PERIODS,
) -> DataFrame:
    """Fit a two-way fixed effects model and return one row: `n`, `n_units`, `n_switchers`, `ate`, `se`.

    `n_switchers` counts the units observed in both arms. `ate` is the OLS coefficient on the 0/1
    treatment, controlling for unit and period fixed effects. `se` is clustered by unit, without a
    small-sample correction. Both are null if the treatment is collinear with the fixed effects.

    Duplicate rows are kept and rows with nulls are dropped. `df` is scanned twice. Raises
    `ValueError`, rather than truncating, if there are more than `max_periods` periods.
    """
    design = Design(outcome, treatment)
    key_cols = named_columns(unit=quoted(unit), label=f"string({quoted(period)})")
    cases_df = (
        design.complete_cases(df)
        .select(*key_cols, *named_columns(arm=design.arm, y=design.y))
        .dropna()
    )
    period_labels = sorted(
        row.label for row in cases_df.select("label").distinct().take(max_periods + 1)
    )
    if len(period_labels) > max_periods:
        raise ValueError(f"{period} has more than {max_periods} values")
    if not period_labels:
        return create_inline_table(
            df.sparkSession, [(0, 0, 0, None, None)], _RESULT_SCHEMA
        )

    histories_df = materialize(_aggregate_unit_histories(cases_df, period_labels))
    residuals_df = _with_residual_sums(
        histories_df, *_solve_period_effects(histories_df, len(period_labels))
    )
    *counts, is_identified, sum_squares, sum_cross_products = residuals_df.selectExpr(
        "sum(size)",
        "count(*)",
        "count_if(switches)",
        "bool_or(deviates)",
        "sum(spread)",
        "sum(covariation)",
    ).first()
    ate = se = None
    if is_identified:
        ate = sum_cross_products / sum_squares
        score_sql = f"covariation - {double_literal(ate)} * spread"
        se = (
            math.sqrt(residuals_df.selectExpr(f"sum(pow({score_sql}, 2))").first()[0])
            / sum_squares
        )
    return create_inline_table(df.sparkSession, [(*counts, ate, se)], _RESULT_SCHEMA)


def _aggregate_unit_histories(
    cases_df: DataFrame, period_labels: list[str]
) -> DataFrame:
    """Aggregate to one row per unit, with its (period, arm) `cells`, means and row `shares` by period."""
    period_index = (
        (F.array_position(F.lit(period_labels), F.col("label")) - 1)
        .cast("int")
        .alias("period")
    )
    cells_df = cases_df.groupBy("unit", period_index, "arm").agg(
        *named_columns(n="count(*)", y="avg(y)")
    )
    shares_sql = ", ".join(
        f"sum(if(period = {i}, n, 0)) / sum(n)" for i in range(len(period_labels))
    )
    return cells_df.groupBy("unit").agg(
        *named_columns(
            cells="collect_list(struct(period, arm, n, y))",
            size="sum(n)",
            switches="min(arm) < max(arm)",
            mean_arm="sum(n * arm) / sum(n)",
            mean_y="sum(n * y) / sum(n)",
            shares=f"array({shares_sql})",
        )
    )


def _solve_period_effects(
    histories_df: DataFrame, num_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the period coefficients from regressing the treatment and the outcome on the fixed effects.

    In each connected component of periods linked by shared units, the first period is the
    reference level and has an effect of 0.
    """
    overlap_sql = ", ".join(f"sum(n * shares[{i}])" for i in range(num_periods))
    agg_cols = named_columns(
        overlap=f"array({overlap_sql})",
        centered="array(sum(n * (arm - mean_arm)), sum(n * (y - mean_y)))",
    )
    cells_df = histories_df.selectExpr("mean_arm", "mean_y", "shares", "inline(cells)")
    period_rows = sorted(cells_df.groupBy("period").agg(*agg_cols).collect())
    _, overlap, demeaned_sums = map(np.array, zip(*period_rows))

    connected = overlap > 0
    for _ in range(num_periods.bit_length()):
        connected = connected @ connected
    non_reference = connected.argmax(axis=1) != np.arange(num_periods)
    np.fill_diagonal(overlap, 0)
    gram = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.zeros((num_periods, 2))
    effects[non_reference] = np.linalg.solve(
        gram[np.ix_(non_reference, non_reference)], demeaned_sums[non_reference]
    )
    return effects[:, 0], effects[:, 1]


def _with_residual_sums(
    histories_df: DataFrame, arm_effects: np.ndarray, y_effects: np.ndarray
) -> DataFrame:
    """Compute per-unit sums of squared treatment residuals and treatment-outcome residual products.

    If a 0/1 treatment is collinear with the fixed effects, its period effects are integers. Checking
    whether any unit `deviates` from the rounded effects is therefore an exact test for collinearity,
    unlike comparing a near-zero sum against a tolerance.
    """

    def subtract_period_effect(field: str, effects: np.ndarray) -> str:
        return f"(cell.{field} - array({', '.join(map(double_literal, effects))})[cell.period])"

    def weighted_sum(term: str) -> str:
        return f"aggregate(cells, 0D, (total, cell) -> total + cell.n * {term})"

    adjusted_arm = subtract_period_effect("arm", arm_effects)
    adjusted_y = subtract_period_effect("y", y_effects)
    unit_effect_cols = named_columns(
        arm_level=f"{weighted_sum(adjusted_arm)} / size",
        y_level=f"{weighted_sum(adjusted_y)} / size",
    )
    integer_offsets = f"transform(cells, cell -> int({subtract_period_effect('arm', arm_effects.round())}))"
    residual_cols = named_columns(
        spread=weighted_sum(f"pow({adjusted_arm} - arm_level, 2)"),
        covariation=weighted_sum(
            f"({adjusted_arm} - arm_level) * ({adjusted_y} - y_level)"
        ),
        deviates=f"array_size(array_distinct({integer_offsets})) > 1",
    )
    return histories_df.select("*", *unit_effect_cols).select(
        "size", "switches", *residual_cols
    )
