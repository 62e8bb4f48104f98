"""Test that pruning in the passage search drops no match that an exhaustive search would find."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_words
from tests.llm.test_passages import (
    run_passage_removal,
    get_removed_positions,
    brute_force_repeated_positions,
)
from tillbook.llm import near_misses, tiles
from tillbook.llm.alignment import merge_spans, find_repeated_spans
from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.words import hash_shingles

SEARCH = PassageSearch()


def shingle_texts(texts):
    return hash_shingles(
        pa.array([" ".join(words) for words in texts]), SEARCH.shingle_words
    )


def generate_variants_and_repeats(rng):
    template = random_words(rng, 110)
    texts = [[], ["short"]]
    for variant_id in range(20):
        words = list(template)
        for pos in rng.sample(range(100), rng.randint(0, 6)):
            words[pos : pos + rng.randint(0, 3)] = [f"edit{variant_id}"] * rng.randint(
                0, 3
            )
        rotation = rng.choice([0, 0, rng.randrange(100)])
        texts.append(words[rotation:] + words[:rotation])
        patterns = rng.choices(
            [["a"], ["b"], ["a", "b"], template[:9]], k=rng.randint(1, 4)
        )
        texts.append(
            [
                word
                for pattern in patterns
                for word in (pattern * 60)[: rng.randint(8, 60)]
            ]
        )
    return shingle_texts(texts)


def collect_candidate_pairs(texts, has_word):
    batches = near_misses.find_candidate_pairs(
        texts, has_word, texts, np.arange(len(texts)), SEARCH
    )
    return {
        pair for rows, sources in batches for pair in zip(sources, rows, strict=True)
    }


@pytest.mark.parametrize("seed", range(6))
def test_candidate_pruning_has_no_false_negatives(seed, monkeypatch):
    rng = random.Random(seed)
    texts = generate_variants_and_repeats(rng)
    required_pairs = set()
    has_word = np.array([rng.random() < 0.03 for _ in texts.values])
    for source, row in combinations(range(len(texts)), 2):
        bounds = [
            [0, texts.lengths[row], 0, texts.lengths[source], shift]
            for shift in (-20, 0, 7, 40)
        ]
        _, starts, stops = SEARCH.similar_runs(
            texts[row], texts[source], *np.array(bounds).T
        )
        row_has_word = texts.holding(has_word)[row]
        if any(
            row_has_word[start : stop - 4].any()
            for start, stop in zip(starts, stops, strict=True)
        ):
            required_pairs.add((source, row))
    candidate_pairs = collect_candidate_pairs(texts, has_word)
    assert len(required_pairs) > 20 and required_pairs <= candidate_pairs
    monkeypatch.setattr(near_misses, "_STREAKS_OF_ONE_TEXT", 100)
    monkeypatch.setattr(near_misses, "_STREAKS_AT_ONCE", 100)
    assert collect_candidate_pairs(texts, has_word) == candidate_pairs


def test_prunes_all_variants_just_below_threshold():
    template = random_words(random.Random(0), 60)
    texts = shingle_texts(
        [*template[:10], f"a{n}", *template[11:49], f"b{n}", *template[50:]]
        for n in range(300)
    )
    assert not collect_candidate_pairs(texts, np.ones(len(texts.values), bool))


@pytest.mark.parametrize("seed", range(4))
def test_skipping_ranges_does_not_change_repeated_spans(seed):
    texts = generate_variants_and_repeats(random.Random(seed))
    rng = np.random.default_rng(seed)
    sources, rows = np.array([*combinations(range(len(texts)), 2)]).T
    pair_ids = np.repeat(np.arange(len(rows)), 5)
    (target_starts, source_starts), n_words = rng.integers(
        -30, 40, (2, len(pair_ids))
    ), rng.integers(60, 150, len(pair_ids))
    actual = find_repeated_spans(
        texts,
        rows,
        texts,
        sources,
        (pair_ids, target_starts, source_starts, n_words),
        SEARCH,
    )

    target_bounds, source_bounds = (
        texts.offsets[text_ids]
        + np.clip([starts, starts + n_words - 4], 0, texts.lengths[text_ids])
        for text_ids, starts in (
            (rows[pair_ids], target_starts),
            (sources[pair_ids], source_starts),
        )
    )
    shifts = (
        texts.offsets[sources[pair_ids]]
        + source_starts
        - texts.offsets[rows[pair_ids]]
        - target_starts
    )
    range_ids, run_starts, run_stops = SEARCH.similar_runs(
        texts.values, texts.values, *target_bounds, *source_bounds, shifts
    )
    range_starts = np.maximum(target_starts, 0)[range_ids]
    assert np.array_equal(
        actual,
        merge_spans(
            pair_ids[range_ids], range_starts + run_starts, range_starts + run_stops
        ),
    )


def test_templated_texts_match_brute_force_across_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_TEXT_BYTES_PER_TEAM", 4_000)
    monkeypatch.setattr(tiles, "_SHINGLES_PER_TILE", 1_000)
    rng = random.Random(1)
    template, texts = random_words(rng, 60), []
    for _ in range(60):
        variant = [
            word + rng.choice("xy") * (pos % 6 == 5)
            for pos, word in enumerate(template)
        ]
        texts.append(
            random_words(rng, rng.randint(0, 200)) + variant + random_words(rng, 150)
        )
    rows = run_passage_removal(spark, [" ".join(words) for words in texts])
    expected = [
        set().union(
            *(
                brute_force_repeated_positions(words, source)
                for source in texts[:doc_id]
            )
        )
        for doc_id, words in enumerate(texts)
    ]
    assert [get_removed_positions(rows[doc_id]) for doc_id in range(60)] == expected
    assert 10 < sum(map(bool, expected)) < 55
