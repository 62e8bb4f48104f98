"""Test min-max hash signatures, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    random_text,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillbook.llm import near_dedup
from tillbook.llm.minmax import Banding, compute_minmax_signatures
from tillbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillbook.llm.words import Ragged


def brute_force_duplicate_groups(texts, threshold_pct):
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))}
        for words in (words_of(ascii_lower(text)) for text in texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, label == i, labels.count(label))
        for i, label in enumerate(labels)
    ]


def generate_near_duplicate_corpus():
    """Generate large groups near the threshold, a long transitive chain and texts sharing a passage."""
    rng = random.Random(0)
    base_a, base_b, passage, long_text = (
        random_text(rng, size) for size in (120, 90, 80, 60_000)
    )
    chain_words = random_words(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        "two\nWORDS",
        "Ü",
        "ü",
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts += [base_a] * 40 + [
        apply_random_edits(rng, base_a, rng.randint(1, 4)) for _ in range(80)
    ]
    texts += [apply_random_edits(rng, base_b, rng.randint(1, 2)) for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    shared_passage_texts = [
        f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    texts += shared_passage_texts + [
        f"{text} end" for text in shared_passage_texts[:10]
    ]
    rng.shuffle(texts)
    return texts


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    values = np.random.default_rng(0).integers(0, 2**63, (4_000, 4)).astype(np.uint64)
    offsets = np.arange(0, 3 * len(values) + 1, 3)
    left, right = (
        compute_minmax_signatures(Ragged(part.ravel(), offsets), 16)
        for part in (values[:, :3], values[:, 1:])
    )
    minmax_estimates = (left == right)[:, :8].mean(axis=(0, 1))
    minhash_estimates = (left == right)[0].mean(axis=0)
    assert minmax_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert minmax_estimates.var() < 0.8 * minhash_estimates.var()


def test_banding_meets_target_false_negative_rate_at_threshold():
    values = np.random.default_rng(1).integers(0, 2**63, (5_000, 100)).astype(np.uint64)
    banding = Banding.for_threshold(0.8, 6, 0.01)
    offsets = np.arange(0, 90 * len(values) + 1, 90)
    left, right = (
        banding.buckets(Ragged(part.ravel(), offsets))
        for part in (values[:, :90], values[:, 10:])
    )
    assert (left.holding(left.values == right.values).sums() == 0).mean() < 0.012


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(0.85),
        SimilarityConfig(0.8, block_documents=16),
        SimilarityConfig(0.85, block_documents=8, block_shingles=1_000, stray_blocks=1),
    ],
    ids=["one block", "many blocks", "pruned strays"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicate_corpus()
    expected = brute_force_duplicate_groups(texts, round(100 * similarity.threshold))
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, texts), similarity), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(0), 24)
    other_words = random_words(random.Random(1), 25)
    texts = [
        " ".join(part) for part in (words, words[:21], other_words, other_words[:21])
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(0.85)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_texts_sharing_only_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_compare = near_dedup._compare
    row_counts = []
    passage = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, 20)}" for _ in range(200)]

    def compare_spy(df, *args):
        row_counts.append(df.count())
        return original_compare(df, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(block_documents=8)
    )
    assert groups_df.where("kept").count() == 200
    assert row_counts[0] <= 4 * 200
    assert sum(row_counts[1:]) == 0


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, f"{text_a} more"),
        (5, "unrelated"),
        (None, text_a),
    ]
    rows += [
        (7, text_a),
        (None, text_b),
        (None, text_b),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(5,), (5,), (None,), (None,), (8,), (9,)]
    )
    assert_conflicting_columns_preserved(deduped_df)
