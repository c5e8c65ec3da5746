"""Summary statistics, densities and samples for the study's violin and swarm plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.sql import double_literal, named_columns, quoted
from wardledger.operators.joins import join_group_stats
from wardledger.operators.ordering import with_row_number
from wardledger.operators.percentiles import group_percentiles, trim_outliers

NEGLIGIBLE_DENSITY = 1e-30
_SAMPLING_BUCKETS_PER_GROUP = 256


def trim_charges(
    panel: DataFrame, lower_quantile: float = 0.01, upper_quantile: float = 0.99
) -> DataFrame:
    """Drop each year's total-charge outliers and add the logarithm of the charges.

    Some filings overstate charges a thousandfold. `log_charge` is null for non-positive charges.
    """
    trimmed = trim_outliers(
        panel, "tot_charges", ["year"], lower_quantile, upper_quantile
    )
    return trimmed.withColumn("log_charge", F.log("tot_charges"))


def summarize(
    df: DataFrame, column: str, group_cols: Sequence[str] = ("year",)
) -> DataFrame:
    """Compute the non-null count `n` and the `min_`, `median_` and `max_` of a column per group."""
    quantiles = {f"min_{column}": 0.0, f"median_{column}": 0.5, f"max_{column}": 1.0}
    return group_percentiles(df, column, quantiles, group_cols)


def kernel_density(
    df: DataFrame, column: str, group_cols: Sequence[str] = ("year",), points: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid from min to max.

    The bandwidth follows Scott's rule. Every value contributes to every grid point, but the terms
    are summed map-side, so only `points` rows per group and task are shuffled. Groups with fewer
    than two distinct values are omitted.
    """
    if points < 2:
        raise ValueError("A density grid needs at least two points")
    values = df.select(
        *group_cols, F.col(column).cast("double").alias("_value")
    ).dropna(subset="_value")
    group_stats = values.groupBy(*group_cols).agg(
        *named_columns(
            _low="min(_value)",
            _high="max(_value)",
            _bandwidth="stddev_samp(_value) * pow(count(*), -0.2D)",
        )
    )
    sqrt_2pi = double_literal(math.sqrt(2 * math.pi))
    z_sql = "((grid_value - _value) / _bandwidth)"
    density_sql = (
        f"avg(exp(-0.5D * {z_sql} * {z_sql})) / (max(_bandwidth) * {sqrt_2pi})"
    )
    return (
        join_group_stats(values, group_stats, group_cols)
        .filter("_high > _low AND _bandwidth > 0")
        .withColumn("point", F.expr(f"explode(sequence(0, {points - 1}))"))
        .withColumn(
            "grid_value", F.expr(f"_low + point * (_high - _low) / {points - 1}")
        )
        .groupBy(*group_cols, "point", "grid_value")
        .agg(
            *named_columns(
                density=f"if({density_sql} < {double_literal(NEGLIGIBLE_DENSITY)}, 0D, {density_sql})"
            )
        )
    )


def with_random_key(
    df: DataFrame, id_cols: Sequence[str], output_col: str, seed: int = 0
) -> DataFrame:
    """Add a pseudo-random 64-bit key per row that is deterministic across runs and task retries.

    The key hashes `id_cols` and the row number among rows with the same `id_cols`, so duplicate
    rows get independent keys. Exclude computed doubles from `id_cols`: their low-order bits
    depend on the order of summation.
    """
    other_cols = [column for column in df.columns if column not in id_cols]
    numbered = with_row_number(df, id_cols, other_cols, output_col)
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [f"isnull({quoted(column)}), {quoted(column)}" for column in id_cols]
    return numbered.withColumn(
        output_col,
        F.expr(
            f"xxhash64({int(seed)}L, {', '.join(hash_inputs)}, {quoted(output_col)})"
        ),
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible uniform sample of up to `size` rows per group, without replacement.

    Keeps the rows with the smallest random keys. These are selected within buckets first, so a
    group's final task processes a bounded number of rows regardless of the group's size.
    """
    candidates = with_random_key(df, [*group_cols, *id_cols], "_draw", seed)
    candidates = candidates.withColumn(
        "_bucket", F.pmod("_draw", F.lit(_SAMPLING_BUCKETS_PER_GROUP))
    )
    for partition_cols in ([*group_cols, "_bucket"], group_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_draw")
        )
        candidates = candidates.withColumn("_place", row_number).filter(
            F.col("_place") <= size
        )
    return candidates.drop("_draw", "_bucket", "_place")
