import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    collect_sorted_tuples,
    make_documents_df,
    replace_random_words,
    sort_rows,
    random_text,
)
from wardledger.llm import queries
from wardledger.llm.tasks import save_scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir: str) -> list:
    """Return each stage's output, adding extra input columns that every stage must ignore."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = docs.selectExpr("*", "1 AS score", "2 AS n_spans", "3 AS row")
        outputs.append(docs := save_scratch(stage(spark, docs, data_dir), name))
    return outputs


def test_every_stage_takes_effect_and_clean_documents_are_packed(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    edge_case_rows = [
        (None,) * 5,
        (-1, "", None, None, 0),
        *[(-2, docs.first().text, "en", None, None)] * 2,
    ]
    outputs = run_stages(
        spark,
        docs.union(make_documents_df(spark, edge_case_rows, SCHEMA)),
        small_tables,
    )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    non_toxic, high_quality, deduplicated, trimmed = (
        {row.doc_id: row for row in out.collect()} for out in outputs[:-1]
    )

    labels = queries.read_corpus_table(spark, small_tables, "labels").collect()
    label_counts = Counter((label.quality, label.toxic) for label in labels)
    passed_counts = Counter(
        (label.quality, label.toxic) for label in labels if label.doc_id in high_quality
    )
    assert (
        sum(label.toxic for label in labels if label.doc_id in non_toxic)
        <= 0.15 * label_counts[1, 1]
    )
    assert (
        passed_counts[0, 0] <= 0.1 * label_counts[0, 0]
        and passed_counts[1, 0] >= 0.97 * label_counts[1, 0]
    )
    assert (
        len({row.text for row in deduplicated.values()})
        == outputs[2].count()
        < len(high_quality)
    )
    shortened = [
        row for row in trimmed.values() if row.text != deduplicated[row.doc_id].text
    ]
    assert shortened and all(row.n_chars == len(row.text) for row in shortened)
    sequences = outputs[-1].orderBy("sequence_id").collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        trimmed
    )
    assert all(len(row.input_ids) == sum(row.lengths) == 2048 for row in sequences[:-1])


def test_removes_injected_duplicate_documents_and_passages(spark):
    rng = random.Random(24)
    original = random_text(rng, 300)
    unrelated = random_text(rng, 100)
    passage = " ".join(original.split()[100:160])
    texts = [
        original,
        original,
        replace_random_words(rng, original, 3),
        f"{unrelated} {passage}",
        passage,
        None,
    ]
    docs = make_documents_df(
        spark, [(n, text, "en", "a", 0) for n, text in enumerate(texts)], SCHEMA
    )
    docs = save_scratch(
        corpus_pipeline.drop_near_duplicates(spark, docs, ""), "distinct"
    )
    trimmed = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert collect_sorted_tuples(trimmed, "doc_id", "text") == sort_rows(
        [(0, original), (3, f"{unrelated} "), (5, "")]
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = make_documents_df(spark, [], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
