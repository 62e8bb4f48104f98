"""Task-local pruning of sources that cannot cause any more words to be removed from a text.

Variants of a template share most shingles yet fall just below the similarity threshold. The
endpoints of their streaks (runs of shared shingles) are enough to bound the similarity of any two
of their spans, and can be found without scanning the shingles in between.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.passage_search import PassageSearch, find_furthest_streaks
from tillbook.llm.tasks import iter_slices_by_size
from tillbook.llm.words import (
    Ragged,
    find_candidate_indices,
    lengths_to_offsets,
    ragged_arange,
)

_STREAKS_AT_ONCE = 2**16
_STREAKS_OF_ONE_TEXT = 2**19


class _SourceShingleIndex(NamedTuple):
    """Distinct shingles per source, with counts, first and last positions and neighbour codes."""

    code: np.ndarray
    source: np.ndarray
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray
    before: np.ndarray
    after: np.ndarray


def find_candidate_pairs(
    text_shingles: Ragged,
    has_word: np.ndarray,
    source_shingles: Ragged,
    source_limits: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text and source row indices of candidate pairs.

    The result includes every pair with a matching passage that covers a shingle flagged in
    ``has_word``. Text ``i`` is compared only with the first ``source_limits[i]`` sources.
    """
    encoded = pa.array(text_shingles.values).dictionary_encode()
    index = _held(source_shingles, encoded.dictionary)
    # Collapse consecutive repeats of a shingle into one run, which is not linked to its neighbours.
    code = encoded.indices.to_numpy().astype(np.int64)
    run_starts, run_stops = _find_run_bounds((text_shingles.rows << 32) + code)
    code, run_rows = code[run_starts], text_shingles.rows[run_starts]
    neighbours = _encode_neighbours(
        code, (run_stops - run_starts == 1), np.diff(run_rows) == 0, absent=1
    )
    head_ranges, tail_ranges = (
        _StreakEndRanges.of(code, text_neighbour, index.code, source_neighbour)
        for text_neighbour, source_neighbour in zip(
            neighbours, (index.before, index.after), strict=True
        )
    )
    row_offsets = np.searchsorted(run_rows, np.arange(len(text_shingles) + 1))
    streak_counts = Ragged(
        (head_ranges.stops - head_ranges.starts).sum(axis=1), row_offsets
    ).sums()
    if streak_counts.max(initial=0) > _STREAKS_OF_ONE_TEXT and len(source_shingles) > 1:
        for low, high in (
            (0, len(source_shingles) // 2),
            (len(source_shingles) // 2, len(source_shingles)),
        ):
            offsets = source_shingles.offsets[low : high + 1]
            half = Ragged(
                source_shingles.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            for rows, sources in find_candidate_pairs(
                text_shingles, has_word, half, source_limits - low, search
            ):
                yield rows, sources + low
        return

    word_offsets = lengths_to_offsets(has_word)
    for row_slice in iter_slices_by_size(streak_counts, _STREAKS_AT_ONCE):
        run_slice = slice(row_offsets[row_slice.start], row_offsets[row_slice.stop])
        (first, head_entries), (last, tail_entries) = (
            ranges.listed(run_slice, index.source, source_limits[run_rows[run_slice]])
            for ranges in (head_ranges, tail_ranges)
        )
        starts, stops = run_starts[first], run_stops[last]
        lengths = stops - starts
        match_counts = np.where(
            first < last, lengths, np.minimum(lengths, index.count[head_entries])
        )
        pair_keys = (index.source[head_entries] << 32) + run_rows[first]
        candidates = _filter_passage_candidates(
            pair_keys,
            starts,
            stops,
            match_counts,
            head_entries,
            tail_entries,
            index,
            word_offsets,
            search,
        )
        if len(candidates):
            yield candidates % 2**32, candidates >> 32


def _find_run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    return boundaries[:-1], boundaries[1:]


def _encode_neighbours(
    code: np.ndarray, is_single: np.ndarray, is_adjacent: np.ndarray, absent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next codes plus 2, or ``absent`` unless adjacent and both single."""
    prev_code, next_code = np.full((2, len(code)), absent)
    linked = np.flatnonzero(is_adjacent & is_single[:-1] & is_single[1:])
    prev_code[linked + 1], next_code[linked] = code[linked] + 2, code[linked + 1] + 2
    return prev_code, next_code


def _held(source_shingles: Ragged, vocabulary: pa.Array) -> _SourceShingleIndex:
    positions = find_candidate_indices(source_shingles.values, vocabulary.to_numpy())
    code = pc.fill_null(
        pc.index_in(source_shingles.values[positions], vocabulary), -1
    ).to_numpy()
    positions, code = positions[code >= 0], code[code >= 0].astype(np.int64)
    source = source_shingles.rows[positions]
    order = np.sort((code << 32) + np.arange(len(positions))) % 2**32
    start, stop = _find_run_bounds(((code << 32) + source)[order])
    first = order[start]
    last = order[stop - 1]
    is_single = np.zeros(len(positions), bool)
    is_single[first] = first == last
    is_adjacent = (np.diff(positions) == 1) & (np.diff(source) == 0)
    neighbours = (
        neighbour[first]
        for neighbour in _encode_neighbours(code, is_single, is_adjacent, absent=0)
    )
    return _SourceShingleIndex(
        code[first],
        source[first],
        stop - start,
        positions[first],
        positions[last],
        *neighbours
    )


class _StreakEndRanges(NamedTuple):
    """For each run, the two ranges of ``order`` with the same shingle but a different neighbour."""

    order: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(
        cls,
        code: np.ndarray,
        neighbour: np.ndarray,
        source_code: np.ndarray,
        source_neighbour: np.ndarray,
    ):
        keys = (source_code << 32) + source_neighbour
        order = np.argsort(keys)
        offsets = lengths_to_offsets(
            np.bincount(source_code, minlength=code.max(initial=0) + 1)
        )
        starts = np.tile(offsets[code], (2, 1))
        stops = np.tile(offsets[code + 1], (2, 1))
        matched_runs = np.flatnonzero(starts[0] < stops[0])
        lookup_keys, inverse = np.unique_inverse(
            (code[matched_runs] << 32) + neighbour[matched_runs]
        )
        low, high = keys[order].searchsorted([lookup_keys, lookup_keys + 1])
        stops[0, matched_runs], starts[1, matched_runs] = low[inverse], high[inverse]
        return cls(order, starts.T, stops.T)

    def listed(
        self, run_slice: slice, sources: np.ndarray, source_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run and index entry at this end of each streak, sorted by source, then run."""
        positions = ragged_arange(
            self.starts[run_slice].ravel(), self.stops[run_slice].ravel()
        )
        runs = positions.rows >> 1
        entries = self.order[positions.values]
        source = sources[entries]
        selected = np.flatnonzero(source < source_limits[runs])
        selected = np.sort((source[selected] << 32) + selected) & (2**32 - 1)
        return runs[selected] + run_slice.start, entries[selected]


def _filter_passage_candidates(
    pair_keys: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    match_counts: np.ndarray,
    head_entries: np.ndarray,
    tail_entries: np.ndarray,
    index: _SourceShingleIndex,
    word_offsets: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return pairs with a span of streaks that contains a word and may meet the threshold.

    A span's overlap is at most the sum of its streaks' ``match_counts``. The source span is at
    least that long, and at least as long as the distance between the two endpoint shingles in the
    source.
    """
    numerator, denominator = search.ratio
    is_new_pair = np.diff(pair_keys, prepend=-1) != 0
    is_boundary = is_new_pair | (starts - np.roll(stops, 1) > search.max_gap)
    inclusive_sum = np.cumsum(match_counts)
    exclusive_sum = inclusive_sum - match_counts
    latest_start = stops - match_counts
    earliest_stop = starts + match_counts
    scores = (
        denominator * exclusive_sum - numerator * latest_start,
        denominator * inclusive_sum - numerator * earliest_stop,
    )
    last = find_furthest_streaks(*scores, is_boundary)
    first = np.arange(len(pair_keys))
    pair_ids = np.cumsum(is_new_pair) - 1
    is_candidate = np.zeros(np.count_nonzero(is_new_pair), bool)
    while len(first):
        is_active = (
            denominator * (inclusive_sum[last] - exclusive_sum[first])
            >= numerator * search.width
        )
        first, last = first[is_active], last[is_active]
        is_active = (first <= last) & (stops[last] - starts[first] >= search.width)
        is_active &= (
            word_offsets[stops[last]] > word_offsets[starts[first]]
        ) & ~is_candidate[pair_ids[first]]
        first, last = first[is_active], last[is_active]
        overlap = inclusive_sum[last] - exclusive_sum[first]
        head = head_entries[first]
        tail = tail_entries[last]
        span_length = np.maximum(
            earliest_stop[last] - latest_start[first], np.maximum(overlap, search.width)
        )
        min_distance = np.maximum(
            index.low[tail] - index.high[head], index.low[head] - index.high[tail]
        )
        is_candidate[
            pair_ids[
                first[
                    search.alike(
                        overlap, span_length, np.maximum(overlap, min_distance + 1)
                    )
                ]
            ]
        ] = True
        last = last - 1
    return pair_keys[is_new_pair][is_candidate]
