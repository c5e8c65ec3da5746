"""Helpers for running NumPy code in Spark tasks and materializing tables to scratch storage."""

import io
import itertools
import posixpath
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.llm import arrays
from wardledger.llm.texts import Texts
from wardledger.operators.joins import lookup_join
from wardledger.sources.filesystem import Directory
from wardledger.sources.scratch import get_scratch_root

# Bytes of text a task processes at a time, which bounds the size of its intermediate arrays.
CHUNK_BYTES = 2**21

# Sentinel for a null doc_id inside operators, chosen so that such rows sort last.
NULL_ID = 2**63 - 1

Columns = Mapping[str, object]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields arrays by column name. Missing columns are null."""
    _distribute_package(df.sparkSession)
    schema = _parse_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Run `applyInArrow` with a function that returns arrays by column name.

    The caller must bound the group size. Groups are expensive to process relative to their size in
    bytes, so the partition count is set explicitly to stop AQE from coalescing partitions.
    """
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(_parse_schema(schema))

    def process_group(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(process_group, schema)


def pack_buckets(bucket_ids: np.ndarray, **records: np.ndarray) -> Columns:
    """Pack records as raw bytes into one row per bucket, avoiding Spark's per-row overhead."""
    order = arrays.stable_argsort(bucket_ids.view(np.uint64) << 24)
    bounds = arrays.run_offsets(bucket_ids[order])
    packed = {
        name: arrays.to_binary(rows.take(order), bounds)
        for name, rows in records.items()
    }
    return {"bucket": bucket_ids[order[bounds[:-1]]]} | packed


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Distribute buckets evenly across partitions and apply `func` to one bucket at a time."""

    def process_partition(batches):
        def split_by_bucket():
            for batch in batches:
                bounds = arrays.run_offsets(batch["bucket"].to_numpy()).tolist()
                yield from (
                    batch[start:end] for start, end in itertools.pairwise(bounds)
                )

        for _, bucket_batches in itertools.groupby(
            split_by_bucket(), lambda rows: rows["bucket"][0].as_py()
        ):
            yield from func(pa.Table.from_batches(bucket_batches))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned = df.repartitionById(n_partitions, F.col("bucket") % n_partitions)
    return map_batches(
        repartitioned.sortWithinPartitions("bucket"), process_partition, schema
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `budget` bytes in `column`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in arrays.slice_by_weight(sizes + 64, budget):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    keep: Sequence[str] | None = None,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `added_schema` columns computed from `input_col`.

    An added column replaces any input column with the same name.
    """
    added_fields = _parse_schema(added_schema)
    passthrough_cols = get_passthrough_columns(df, keep, added_fields.names)
    # Spark cannot pass every column name to Python, so use positional aliases.
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(dict.fromkeys([*passthrough_cols, input_col]))
    }

    def process_partition(batches):
        for batch in rechunk_batches(batches, aliases[input_col], budget):
            yield dict(
                zip(batch.column_names, batch.columns),
                **func(batch[aliases[input_col]]),
            )

    projected = df.select(
        *(named(name).alias(alias) for name, alias in aliases.items())
    )
    schema = StructType([*projected.schema[: len(passthrough_cols)], *added_fields])
    return map_batches(projected, process_partition, schema).toDF(
        *passthrough_cols, *added_fields.names
    )


class PassthroughRows:
    """Holds document rows while only `texts` is processed, then joins the results back to them.

    `texts` has the columns `id, digest, text`. The digest distinguishes texts that share an ID and,
    unlike a generated row number, is deterministic across reads of the input.
    """

    def __init__(self, docs: DataFrame, keep: Sequence[str] | None, added_schema: str):
        self._added = _parse_schema(added_schema)
        self._kept = get_passthrough_columns(docs, keep, self._added.names)
        self._rows = docs.select(
            *(named(name).alias(f"_{i}") for i, name in enumerate(self._kept)),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
            F.xxhash64("text").alias("digest"),
            F.col("text").alias("text"),
        )
        self.texts = self._rows.select("id", "digest", "text")

    def finish(
        self, results: DataFrame, func: Callable[[Texts, pa.Array], Columns]
    ) -> DataFrame:
        """Join `results` (`id, digest, found`) to the rows and compute the added columns from both."""

        def process_partition(batches):
            for batch in rechunk_batches(batches):
                added_columns = func(Texts.of(batch["text"]), batch["found"])
                yield dict(zip(batch.column_names, batch.columns), **added_columns)

        schema = StructType([*self._rows.schema[: len(self._kept)], *self._added])
        output = map_batches(
            lookup_join(self._rows, results, ["id", "digest"]),
            process_partition,
            schema,
        )
        return output.toDF(*self._kept, *self._added.names)


def get_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, added_cols: Iterable[str]
) -> list[str]:
    """Return the `keep` columns (default: all), excluding any that `added_cols` replaces."""
    replaced = {name.lower() for name in added_cols}
    names = df.columns if keep is None else keep
    return [name for name in names if name.lower() not in replaced]


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def save_scratch(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage, so that it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning in later scans.
    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = posixpath.join(_create_scratch_dir(spark, label).path, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(
            path
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Return unused memory to the OS, so that a long-lived process does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_bucket_count(docs: DataFrame, bytes_per_bucket: int) -> int:
    """Return one bucket per shuffle partition, or more if needed to stay within `bytes_per_bucket`."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        get_shuffle_partitions(docs.sparkSession), -(-total_bytes // bytes_per_bucket)
    )


def _parse_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))

    def to_arrow_array(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if values is None:
            return pa.array([None] * n_rows, field.type)
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(field) for field in arrow_schema], schema=arrow_schema
    )


def _create_scratch_dir(spark: SparkSession, label: str) -> Directory:
    """Create a directory under the scratch root that is deleted when the application ends."""
    return Directory.temporary(spark, get_scratch_root(spark), label)


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive Spark already distributes.
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module_path in sorted(package_dir.rglob("*.py")):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        scratch_dir = _create_scratch_dir(spark, "library")
        name = f"{package_dir.name}-tasks.zip"
        scratch_dir.write_bytes(name, archive.getvalue())
        context.addPyFile(posixpath.join(scratch_dir.path, name))
    _contexts_with_package.add(context)
