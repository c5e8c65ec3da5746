import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    words,
)
from wardledger.llm import gru, quality, queries, toxicity
from wardledger.llm.random_indexing import hash_words_to_slots, train_word_vectors
from wardledger.llm.training import sigmoid, get_training_labels

LABEL_SCHEMA = "doc_id long, label int"
VOCABULARY = words(random.Random(18), 800)
# Made-up stem shared by all toxic words in these tests.
TOXIC_WORD = "zwarx"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "fit, score, default",
    [
        (quality.fit_quality, quality.score_quality, 1),
        (toxicity.fit_toxicity, toxicity.score_toxicity, 0),
    ],
    ids=["quality", "toxicity"],
)


def text(
    rng: random.Random, n_words: int, toxic_word: str = "", position: int = 0
) -> str:
    tokens = rng.choices(VOCABULARY, k=n_words)
    return " ".join([*tokens[:position], toxic_word, *tokens[position:]])


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(19)
    texts = [
        text(rng, 90, TOXIC_WORD + rng.choice("abcdefgh"), rng.randrange(90))
        for _ in range(60)
    ]
    texts += [text(rng, 90) for _ in range(200)]
    return toxicity.train(
        pa.array(texts), np.repeat([1, 0], [60, 200]), toxic_share=60 / 260
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(20)
    weights = {
        n: rng.normal(0, 0.7, w.shape) for n, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    weight_grads, input_grads = gru.ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, analytic_grads in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    gru.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert analytic_grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_unseen_toxic_inflection_at_any_position_and_text_length(
    toxicity_model,
):
    rng = random.Random(21)
    toxic_texts = [
        text(rng, 70, TOXIC_WORD.upper() + "ing!", position) for position in range(71)
    ]
    toxic_texts += [TOXIC_WORD + "s", text(rng, 200_000, TOXIC_WORD + "y", 200_000)]
    clean_texts = [text(rng, n_words) for n_words in (1, 5, 70, 200_000)]
    assert toxicity_model.score(pa.array(toxic_texts)).min() > 0.5
    assert toxicity_model.score(pa.array(clean_texts)).max() < 0.1
    assert toxicity_model.score(pa.array([None, "", "?!"])).tolist() == [0, 0, 0]


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, enumerate(["the cat sat", "the dog sat", "seven is prime", None] * 5)
    )
    vectors = train_word_vectors(docs)
    cat, dog, unrelated = vectors[hash_words_to_slots(pa.array(["cat dog is"]))[0], :-1]
    assert cat @ dog == pytest.approx(1) and cat @ unrelated < 0.5
    assert (train_word_vectors(docs.repartition(3)) == vectors).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(22)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_training_labels_exclude_held_out_null_and_conflicting_rows(spark):
    rows = [(n, n % 2) for n in range(40)] + [(0, 1), (1, 1), (50, None), (None, 1)]
    expected = [
        (n, n % 2) for n in range(1, 40) if zlib.crc32(str(n).encode()) % 4 != 2
    ]
    labels_df = get_training_labels(
        make_documents_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert collect_sorted_tuples(labels_df) == sort_rows(expected)


@PARAMETRIZE_CLASSIFIERS
def test_edge_case_scores_are_probabilities_and_depend_only_on_text(
    spark, fit, score, default
):
    rng = random.Random(23)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (20, "same"), (20, "same")]
    rows.append((21, text(rng, 400_000)))
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'old' AS score", "7 AS label"
    )
    labels_df = make_documents_df(spark, [(n, n % 2) for n in range(30)], LABEL_SCHEMA)
    result = score(docs, fit(docs, labels_df)).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows((*row, 7) for row in rows)
    score_by_text = {row.text or "": row.score for row in result}
    for row in result:
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            score_by_text[row.text or ""], abs=1e-6
        )


@PARAMETRIZE_CLASSIFIERS
def test_empty_input_returns_default_score_or_no_rows(spark, fit, score, default):
    empty_df = make_documents_df(spark, [])
    model = fit(empty_df, make_documents_df(spark, [], LABEL_SCHEMA))
    assert score(empty_df, model).count() == 0
    scored_df = score(make_documents_df(spark, [(1, "some text")]), model)
    assert scored_df.first().score == pytest.approx(default, abs=1e-3)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, small_tables, query, label):
    labels_df = queries.read_corpus_table(spark, small_tables, "labels")
    held_out_pdf = (
        query(spark, small_tables)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    is_correct = held_out_pdf.predicted == held_out_pdf[label]
    assert len(held_out_pdf) > 80 and is_correct.mean() >= 0.93
    assert is_correct.groupby(held_out_pdf[label]).mean().min() >= 0.7
