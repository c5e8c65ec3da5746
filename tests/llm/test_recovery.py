"""Test that multi-shuffle operators return the same rows when map outputs are lost mid-query."""

import threading

import pytest

from tests.llm.corpora import collect_sorted_tuples
from wardledger.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.repeated_passages,
        queries.near_duplicate_documents,
        queries.repeated_bytes,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, small_tables, tmp_path, query
):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    docs.repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_sorted_tuples(query(spark, str(tmp_path)))
    spark_env = spark._jsc.sc().env()
    finished = threading.Event()

    def simulate_executor_losses() -> None:
        for _ in range(3):
            finished.wait(0.7)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=simulate_executor_losses)
    fault_injector.start()
    try:
        assert collect_sorted_tuples(query(spark, str(tmp_path))) == expected
    finally:
        finished.set()
        fault_injector.join()
