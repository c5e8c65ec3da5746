import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_sorted_tuples,
    make_documents_df,
    replace_random_words,
    random_text,
    words,
)
from wardledger.llm import near_passages, passage_blocks
from wardledger.llm.near_passages import (
    PassageConfig,
    remove_near_passages,
    find_similar_spans,
)
from wardledger.llm.passage_blocks import Block
from wardledger.llm.passage_partners import may_repeat
from wardledger.llm.texts import Texts


def make_block(texts: list[list[str]]) -> Block:
    return Block(*Texts.of(pa.array(map(" ".join, texts))).words().shingles(5), 46, 0.8)


def collect_removed_spans(
    block: Block, target_shingles: np.ndarray, keep_mask: np.ndarray, members
) -> list[tuple]:
    spans = []
    for member in members:
        source_shingles = block.shingles_of(member)
        for start, end in find_similar_spans(
            target_shingles.tolist(), source_shingles.tolist(), PassageConfig()
        ):
            if keep_mask[start : end + 4].any():
                keep_mask[start : end + 4] = False
                spans.append((member, start, end))
    return spans


@pytest.mark.parametrize("edit_lengths", [(1,), (0, 1, 1, 1, 1, 2, 9)])
def test_template_pruning_finds_same_spans_as_brute_force(edit_lengths):
    rng, texts = random.Random(16), []
    base, replacements = words(rng, 90), words(rng, 6)
    for _ in range(150):
        texts.append(edited := list(base))
        for pos in rng.sample(range(len(base)), rng.randint(2, 5)):
            n_removed, n_added = rng.choices(edit_lengths, k=2)
            edited[pos : pos + n_removed] = [rng.choice(replacements)] * n_added
    block, total_spans = make_block(texts), 0
    for n, text in enumerate(texts):
        target_shingles = block.shingles_of(n)
        keep_mask = np.ones(len(text), bool)
        expected = collect_removed_spans(
            block, target_shingles, keep_mask.copy(), range(n)
        )
        assert (
            collect_removed_spans(
                block,
                target_shingles,
                keep_mask,
                block.sources(target_shingles, keep_mask, np.arange(n)),
            )
            == expected
        )
        total_spans += len(expected)
    assert total_spans >= 20


def test_non_matching_group_is_pruned_with_few_template_comparisons(monkeypatch):
    rng, comparison_counts = random.Random(17), []
    base = words(rng, 70)
    variants = [
        replace_random_words(rng, " ".join(base), 1).split() for _ in range(2000)
    ]
    block = make_block(
        [*variants, [*base[:25], "one", *base[26:45], "two", *base[46:]]]
    )

    def spy_may_repeat(target_shingles, keep_mask, source_shingles, offsets, *args):
        comparison_counts.append(len(offsets) - 1)
        return may_repeat(target_shingles, keep_mask, source_shingles, offsets, *args)

    monkeypatch.setattr(passage_blocks, "may_repeat", spy_may_repeat)
    assert not list(
        block.sources(block.shingles_of(2000), np.ones(70, bool), np.arange(2000))
    )
    assert 0 < sum(comparison_counts) <= 10


def test_splitting_group_across_blocks_and_passes_preserves_result(spark, monkeypatch):
    rng = random.Random(18)
    base = random_text(rng, 150)
    docs = make_documents_df(
        spark, [(n, replace_random_words(rng, base, 4)) for n in range(120)]
    )
    expected = collect_sorted_tuples(remove_near_passages(docs), "doc_id", "text")
    for module in (near_passages, passage_blocks):
        monkeypatch.setattr(module, "BLOCK_REGIONS", 20)
    monkeypatch.setattr(passage_blocks, "_VISITS_PER_SHARE", 10)
    assert (
        collect_sorted_tuples(remove_near_passages(docs), "doc_id", "text") == expected
    )
