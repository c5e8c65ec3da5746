"""Exact per-group percentiles and percentile-based outlier trimming.

Rows are filtered by strict comparison with a percentile, so an approximation would change the
study's sample. Percentile p interpolates linearly at position p * (n - 1) of the sorted values
(definition 7 of Hyndman and Fan, 1996).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.sql import double_literal, named_columns, quoted
from wardledger.operators.joins import join_group_stats
from wardledger.operators.ordering import with_global_index

# Spark's built-in `percentile` buffers all distinct values of a group in a single task.
MAX_DISTINCT_PER_TASK = 200_000


def group_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    max_distinct_per_task: int = MAX_DISTINCT_PER_TASK,
) -> DataFrame:
    """Return the count `n` and one column per named fraction for each group with a non-null value.

    Nulls are ignored and duplicates are counted. Fractions 0 and 1 give the min and max. `df` is read
    more than once, so materialize it first if it is expensive to compute. `max_distinct_per_task` is
    the cardinality above which a distributed sort replaces the aggregate; the results are identical.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(
            f"Percentile fractions must lie from 0 to 1: {dict(fractions)}"
        )
    values = df.select(*by, F.col(column).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    cardinality = values.groupBy(*by).agg(
        F.approx_count_distinct("_value", 0.1).alias("_distinct")
    )
    if cardinality.filter(F.col("_distinct") > max_distinct_per_task).isEmpty():
        return _percentiles_by_aggregate(values, fractions, by)
    return _percentiles_by_distributed_sort(values, fractions, by)


def _percentiles_by_aggregate(
    values: DataFrame, fractions: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    percentiles_sql = f"percentile(_value, array({', '.join(map(double_literal, fractions.values()))}))"
    columns = {
        name: f"{percentiles_sql}[{index}]" for index, name in enumerate(fractions)
    }
    return values.groupBy(*by).agg(*named_columns(n="count(*)", **columns))


def _percentiles_by_distributed_sort(
    values: DataFrame, fractions: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Sort globally, then interpolate between the two values adjacent to each target position."""
    indexed, _ = with_global_index(values, [*by, "_value"], "_position")
    group_stats = indexed.groupBy(*by).agg(
        *named_columns(_start="min(_position)", _n="count(*)")
    )
    ranked = join_group_stats(indexed, group_stats, by).withColumn(
        "_rank", F.col("_position") - F.col("_start")
    )
    target_positions = {
        name: f"({double_literal(p)} * (_n - 1))" for name, p in fractions.items()
    }

    def interpolate_sql(position: str) -> str:
        lower = f"max(if(_rank = floor({position}), _value, NULL))"
        upper = f"max(if(_rank = ceil({position}), _value, NULL))"
        # Use the same formula as Spark's `percentile` so that both methods are bit-for-bit identical.
        pos = f"max({position})"
        interpolated = (
            f"(ceil({pos}) - {pos}) * {lower} + ({pos} - floor({pos})) * {upper}"
        )
        return f"if({lower} = {upper}, {lower}, {interpolated})"

    neighbors = ranked.filter(
        " OR ".join(f"abs(_rank - {pos}) < 1" for pos in target_positions.values())
    )
    columns = {
        name: interpolate_sql(position) for name, position in target_positions.items()
    }
    return neighbors.groupBy(*by).agg(*named_columns(n="max(_n)", **columns))


def with_group_percentiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's named percentiles as columns on its rows."""
    return join_group_stats(
        df, group_percentiles(df, column, fractions, by).drop("n"), by
    )


def trim_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    low: float = 0.01,
    high: float = 0.99,
) -> DataFrame:
    """Keep the rows strictly between two percentiles of their group.

    The bounds are added as `<column>_low` and `<column>_high`. Rows with a null value are dropped,
    as are groups whose values are all equal.
    """
    lower_column = f"{column}_low"
    upper_column = f"{column}_high"
    with_bounds = with_group_percentiles(
        df, column, {lower_column: low, upper_column: high}, by
    )
    value_sql = quoted(column)
    return with_bounds.filter(
        f"{value_sql} > {quoted(lower_column)} AND {value_sql} < {quoted(upper_column)}"
    )
