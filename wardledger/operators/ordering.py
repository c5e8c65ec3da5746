"""Distributed sorting and row numbering for groups that may be too large for a window function."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize


def sort_rows(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last.

    Ties are broken by input partition ID. This lets the sort split a skewed key across several
    range partitions and, unlike a random salt, is deterministic across task retries.
    """
    sort_exprs = [F.asc_nulls_last(column) for column in order_cols]
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*sort_exprs, "_origin").drop("_origin")


def with_global_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based index in sort order, and also return the total row count.

    Each range partition of a distributed sort numbers its own rows, and is then offset by the
    sizes of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sorted_df = materialize(
        sort_rows(df, order_cols).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    first_ids = {pid: first_id for pid, first_id, _ in partition_stats}
    sizes = {pid: size for pid, _, size in partition_stats}
    partition_ids = range(max(sizes, default=0) + 1)
    starts = list(accumulate((sizes.get(pid, 0) for pid in partition_ids), initial=0))
    offsets_sql = ", ".join(
        f"{starts[pid] - first_ids.get(pid, 0)}L" for pid in partition_ids
    )
    global_index = F.col(output_col) + F.expr(f"get(array({offsets_sql}), _range)")
    return sorted_df.withColumn(output_col, global_index).drop("_range"), starts[-1]


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows 1, 2, ... with nulls last; tied rows get consecutive numbers."""
    indexed, _ = with_global_index(df, [*group_cols, *order_cols], output_col)
    group_starts = indexed.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    numbered = lookup_join(indexed, group_starts, group_cols).withColumn(
        output_col, F.col(output_col) - F.col("_start") + 1
    )
    return numbered.drop("_start")
