"""Test exact deduplication: Golomb coding, the fingerprint exchange and survivor selection."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm import golomb
from tillbook.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_candidate_ids,
)


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20)))
def test_golomb_coding_round_trips(values):
    sorted_values = np.array(sorted(values), np.int64)
    assert (
        golomb.decode(golomb.encode(sorted_values)).tolist() == sorted_values.tolist()
    )


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 16 + 1.7


def test_only_rows_with_shared_fingerprints_are_candidates(spark):
    rng = random.Random(0)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(3_000)] + [
        0,
        -1,
        2**63 - 1,
        -(2**63),
    ]
    hashes += rng.choices(hashes, k=200) + [-1] * 1_500
    hashes_df = create_df(
        spark, list(enumerate(hashes)), {"doc_id": "bigint", "hash": "bigint"}
    )
    counts = Counter(hashes)
    expected = [(doc_id,) for doc_id, value in enumerate(hashes) if counts[value] > 1]
    assert_same_rows(
        find_candidate_ids(hashes_df.repartition(5), spare_bits=40), expected
    )


@pytest.mark.parametrize("spare_bits", [10, -6])
def test_groups_match_brute_force_even_if_fingerprints_collide(spark, spare_bits):
    rng = random.Random(1)
    long_text = random_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "\n",
        long_text + ".",
        "a\xa0b",
        *["hot"] * 150,
    ]
    texts += [
        "".join(rng.choices("ab😀 \t\n\x0b\x0c\r", k=rng.randint(0, 12)))
        for _ in range(300)
    ]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault("".join(words_of(text)), []).append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, texts), spare_bits=spare_bits
    )
    assert_same_rows(marked_df.drop("text"), expected)


def test_keeps_one_row_per_group_and_orders_null_ids_last(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "other"), (None, "b"), (None, "b")]
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, rows).selectExpr("*", "'stale' AS Kept")
    )
    assert marked_df.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    assert_same_rows(
        marked_df,
        [
            *[(1, "a", 1, 3, True), (1, "a", 1, 3, False), (None, "a", 1, 3, False)],
            *[
                (1, "other", 1, 1, True),
                (None, "b", None, 2, True),
                (None, "b", None, 2, False),
            ],
        ],
    )


def test_dedup_preserves_columns_and_accepts_custom_normalisation(spark):
    docs = with_conflicting_columns(create_documents_df(spark, ["a b", "ab", "a b"]))
    deduped_df = drop_exact_duplicates(docs, normalise=lambda text: text)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        [(0,), (1,)],
    )
    assert_conflicting_columns_preserved(deduped_df)
