"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory, from which the two filter stages read `labels`. Every stage except the last returns the
`documents` columns and drops any others. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import (
    jaccard_join,
    near_passages,
    packing,
    quality,
    queries,
    toxicity,
)
from wardledger.llm.tasks import save_scratch
from wardledger.llm.training import get_training_labels
from wardledger.llm.vocabulary import get_tokenizer_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic text window. Null and empty texts are non-toxic."""
    labels_df = get_training_labels(
        queries.read_corpus_table(spark, sf_dir, "labels"), "toxic"
    )
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels_df), DOCUMENT_COLUMNS
    )
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).drop("score")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    labels_df = get_training_labels(
        queries.read_corpus_table(spark, sf_dir, "labels"), "quality"
    )
    scored_df = quality.score_quality(
        docs, quality.fit_quality(docs, labels_df), DOCUMENT_COLUMNS
    )
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`.

    Rows with a null `doc_id` are dropped. Texts with no words are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs, keep=DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage from all but the first document that contains it.

    Documents that lose all their words are dropped. Null text becomes an empty string, and
    `n_chars` is recomputed for documents that had a passage removed.
    """
    deduped_df = near_passages.remove_near_passages(docs, keep=DOCUMENT_COLUMNS)
    deduped_df = deduped_df.filter("n_spans = 0 OR n_removed_words < n_words")
    n_chars = F.when(F.col("n_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences with the same source mix. Null text is treated as empty."""
    config = queries.TRAINING_PACKING
    segments_df = packing.pack_documents(
        docs, get_tokenizer_path(queries.TRAINING_VOCABULARY), config
    )
    return packing.assemble_sequences(segments_df, config.sequence_length)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each to Parquet, and return the sequences."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_scratch(stage(spark, docs, sf_dir), name)
    return docs
