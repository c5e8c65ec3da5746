"""Helpers for streaming queries that write their tables and checkpoints to the same store.

Without an `interval`, a query processes all available data and then stops. When restarted on the
same store, it resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardledger.sources.store import Store


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query with its own checkpoint and an optional trigger interval, e.g. '5 minutes'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = store.path("stream_checkpoints", name)
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )


def start_upsert_stream(
    updates: DataFrame,
    key_cols: Sequence[str],
    store: Store,
    name: str,
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Keep a stored table in sync with a streaming aggregate, upserting only the changed keys.

    Writes are idempotent: a micro-batch replayed after a restart upserts the same rows again.
    """
    table = store.table(name)
    table.create(updates.schema)
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(prepare(batch_df), key_cols)
    )
    return start(writer, store, name, interval)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise its exception if it failed."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
