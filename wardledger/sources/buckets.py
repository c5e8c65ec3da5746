"""Hash bucketing by key, so that selective key lookups can avoid a full table scan.

Each Parquet file is sorted by bucket. Bloom filters and statistics on small pages let a scan skip
data with no requested bucket. Unlike partitioning by bucket, this avoids creating small files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from wardledger.sources.scratch import new_scratch_path

BUCKET_COLUMN = "key_bucket"
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    f"parquet.bloom.filter.enabled#{BUCKET_COLUMN}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# Above this many buckets the IN list gets too long, so pruning falls back to a full table scan.
MAX_LISTED_BUCKETS = 2000


def bucket_id(key_columns: Sequence[str]) -> Column:
    """Return the bucket ID column, a hash of the key columns."""
    return F.hash(*key_columns).alias(BUCKET_COLUMN)


def create_bucket_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that sorts each partition by the existing bucket column, without a shuffle."""
    return df.sortWithinPartitions(BUCKET_COLUMN).write.options(**_PARQUET_OPTIONS)


def materialize_bucketed(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Materialize `df` in the shared scratch directory, bucketed for `prune_buckets`."""
    df, path = df.select("*", bucket_id(key_columns)), new_scratch_path(
        df.sparkSession, "by-bucket"
    )
    create_bucket_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Prune a bucketed table to a superset of the rows whose key is in `keys_df`."""
    bucket_rows = (
        keys_df.select(bucket_id(key_columns)).distinct().take(MAX_LISTED_BUCKETS + 1)
    )
    if len(bucket_rows) <= MAX_LISTED_BUCKETS:
        bucketed_df = bucketed_df.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(str(n) for (n,) in bucket_rows) or 'NULL'})"
        )
    return bucketed_df.drop(BUCKET_COLUMN)
