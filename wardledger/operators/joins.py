"""Skew-tolerant joins that add per-group values to rows without sending a group to one task.

A window would send all rows of a group to one task, and a single hospital chain can file a third of
all reports. The library instead uses aggregations, which combine map-side, and joins the result back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.sql import quoted
from wardledger.sources.scratch import materialize

# Broadcast thresholds for narrow numeric rows and for key-only tables; each is about 100 MB at most.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000


def order_keys_ids_first(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Reorder keys so that 64-bit ID columns come first.

    Spark sorts are fast only if the leading key has high cardinality, which form and year do not.
    """
    dtypes = dict(df.dtypes)
    return sorted(keys, key=lambda key: dtypes[key] != "bigint")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join
    come directly from a shuffle, which a plain join to an aggregate on the same key prevents. The
    null-safe condition hashes differently from the aggregate, so skew handling does apply here.
    """
    aliases = {
        key: f"_lookup_key{index}"
        for index, key in enumerate(order_keys_ids_first(lookup_df, keys))
    }
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(
    keys_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize a table of keys and add a broadcast hint if it has at most `max_keys` rows.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    keys_df = materialize(keys_df)
    return F.broadcast(keys_df) if keys_df.count() <= max_keys else keys_df


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `keys_df`. Small key sets are broadcast to avoid a shuffle."""
    return lookup_join(
        df, broadcast_if_small(keys_df.select(*keys).distinct()), keys, "semi"
    )


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each group's statistics to its rows; `stats_df` has one row per group.

    With few groups, such as years, `stats_df` is computed once and broadcast, so `df` is not
    shuffled. Otherwise a shuffle join is used. Without `group_cols`, `stats_df` is the single row
    of a global aggregate, and its values are added as literals.
    """
    if not group_cols:
        stats_row = stats_df.first()
        return df.withColumns(
            {
                field.name: F.lit(stats_row[field.name]).cast(field.dataType)
                for field in stats_df.schema
            }
        )
    head = stats_df.limit(max_broadcast_rows + 1).toArrow()
    if head.num_rows <= max_broadcast_rows:
        stats_df = F.broadcast(df.sparkSession.createDataFrame(head, stats_df.schema))
    return lookup_join(df, stats_df, group_cols)
