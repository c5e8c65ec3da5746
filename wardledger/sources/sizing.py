"""Partition sizing that keeps the data per task fixed as the input grows.

Cells compress so well that Spark's default input split of a Parquet table or of compressed CSV
parts contains many millions of them, and with a fixed shuffle partition count every task grows
with the input. In both cases, aggregations and sorts exceed their memory and spill to disk.
"""

import math
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardledger.forms import FORMS, Form
from wardledger.session import clone_session
from wardledger.sources.inputs import has_compressed_parts, get_input_bytes

# Target compressed bytes per task, for both file scans and shuffle reads.
TASK_BYTES = 2**24
# Estimated shuffle bytes per input byte when all rows are shuffled, by input format.
_SHUFFLE_BYTES_PER_PARQUET_BYTE = 4
_SHUFFLE_BYTES_PER_CSV_BYTE = 0.5
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def create_sized_session(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> SparkSession:
    """Return a session whose task count, rather than task size, scales with the input at `path`.

    `spark` is not modified, and any of its settings that already give smaller partitions are
    preserved. If the input fits in a single task, `spark` itself is returned.
    """
    parquet_bytes, csv_bytes = get_input_bytes(spark, path, forms)
    shuffle_bytes = (
        parquet_bytes * _SHUFFLE_BYTES_PER_PARQUET_BYTE
        + csv_bytes * _SHUFFLE_BYTES_PER_CSV_BYTE
    )
    if shuffle_bytes <= TASK_BYTES * _SHUFFLE_BYTES_PER_PARQUET_BYTE:
        return spark
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
    }
    if parquet_bytes or has_compressed_parts(spark, path, forms):
        limits["spark.sql.files.maxPartitionBytes"] = TASK_BYTES
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        math.ceil(shuffle_bytes / TASK_BYTES),
    )
    return clone_session(spark, settings)
