"""Test the shuffle size of the passage search and the correctness of its optimizations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_words
from tests.llm.test_passages import run_passage_removal
from tillbook.llm import further_sources, passage_search
from tillbook.llm.compact_windows import compact_windows
from tillbook.llm.parcels import BucketedRecords
from tillbook.llm.words import Ragged, lengths_to_offsets

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.integers(0, 3), st.integers(1, 6)), min_size=1, max_size=8
).map(
    lambda runs: np.array(
        [n << 40 | n for n, run_length in runs for _ in range(run_length)], np.uint64
    )
)


def test_bucketed_records_omit_constant_bytes():
    rng = np.random.default_rng(0)
    records = {
        "key": rng.integers(-(2**63), 2**63, 5_000),
        "doc_id": rng.integers(-(2**40), 200 - 2**40, 5_000),
        "text_hash": np.full(5_000, -7),
        "at": rng.integers(0, 900, 5_000),
    }
    codec = BucketedRecords(dict.fromkeys(records, np.int64), 4)
    encoded = codec.deal(records, records["key"])
    assert encoded.nbytes < 12 * 5_000
    single_record = {name: np.array([2**62]) for name in records}
    decoded = codec.unwrap(
        pa.Table.from_batches(
            [encoded, codec.deal(single_record, single_record["key"])]
        )
    )
    expected = [*zip(*records.values(), strict=True), (2**62,) * 4]
    assert sorted(zip(*decoded.values(), strict=True)) == sorted(expected)


def test_only_context_around_unresolved_spans_is_sent_to_tiles(spark, monkeypatch):
    rng = random.Random(1)
    original_in_teams = further_sources.in_teams
    word_counts = []

    def in_teams_spy(*args):
        grouped_df = original_in_teams(*args)
        word_counts.extend(len(row.text.split()) for row in grouped_df.collect())
        return grouped_df

    monkeypatch.setattr(further_sources, "in_teams", in_teams_spy)
    template = random_words(rng, 60)
    variants = [
        [*template[:10], f"ä{n}", *template[11:49], f"ö{n}", *template[50:]]
        for n in range(40)
    ]
    variants.append([*variants[30][:30], "changed", *variants[30][31:]])
    texts = [
        ["é", *random_words(rng, 999), *variant, *random_words(rng, 1_000)]
        for variant in variants
    ]
    rows = run_passage_removal(spark, [" \n".join(words) for words in texts])
    assert {doc_id: row.passages for doc_id, row in rows.items() if row.passages} == {
        40: [(1000, 1060, 30)]
    }
    assert word_counts and max(word_counts) < 200


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 9)
)
def test_clipped_windows_stay_within_width_of_centre(rows, width):
    values = np.array(sum(rows, []), np.uint64) << 40
    tokens = Ragged(
        values, lengths_to_offsets(np.array(list(map(len, rows)), np.int64))
    )
    first, centre, last = compact_windows(values, tokens, width)
    expected = (
        np.maximum(first, centre - width + 1),
        centre,
        np.minimum(last, centre + width - 1),
    )
    assert np.array_equal(
        compact_windows(values, tokens, width, clipped=True), expected
    )


@given(
    REPETITIVE_SEQUENCES, REPETITIVE_SEQUENCES, st.integers(-9, 9), st.integers(0, 9)
)
def test_repeated_shingles_match_nearest_occurrence(target, source, shift, start):
    start = min(start, len(source))
    expected_positions = np.arange(len(target)) + shift
    bounds = np.full_like(expected_positions, start), np.full_like(
        expected_positions, len(source)
    )
    matches = passage_search._find_nearest_matches(
        target, source, expected_positions, *bounds
    )
    for shingle, expected_pos, nearest in zip(
        target, expected_positions, matches, strict=True
    ):
        positions = start + np.flatnonzero(source[start:] == shingle)
        assert nearest == (
            positions[np.abs(positions - expected_pos).argmin()]
            if len(positions)
            else -1
        )


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES, REPETITIVE_SEQUENCES, st.randoms(use_true_random=False))
def test_common_shingle_count_matches_multiset_intersection(target, source, rng):
    spans = [
        [
            bound
            for shingles in (target, source)
            for bound in sorted(rng.sample(range(len(shingles) + 1), 2))
        ]
        for _ in range(3)
    ]
    expected = [
        (Counter(target[a:b]) & Counter(source[c:d])).total() for a, b, c, d in spans
    ]
    assert (
        passage_search._count_common_shingles(
            target, source, *np.array(spans).T
        ).tolist()
        == expected
    )
