"""Configuration and similarity checks for detecting repeated passages."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbook.llm.tasks import iter_slices_by_size
from tillbook.llm.words import (
    GOLDEN_GAMMA,
    find_candidate_indices,
    lengths_to_offsets,
    ragged_arange,
)

_SPANS_PER_BATCH = 2**15
_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class PassageSearch:
    """Settings and matching logic for near-duplicate passages of at least ``min_words`` words.

    Two passages match if the multiset Jaccard similarity of their shingles reaches ``threshold``
    and at most ``max_gap`` consecutive shingles are unmatched. A-Z are lower-cased. Two sequences
    of ``min_words`` words are candidates if they collide under ``min_hashes`` of the ``hashes``
    hash functions. The defaults miss 1 in 600 pairs at the threshold, and no exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    min_hashes: int = 2
    max_gap: int = 15

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a shingle has from one to min_words words")
        if not 1 <= self.min_hashes <= self.hashes <= 256:
            raise ValueError("min_hashes must be from one to all of at most 256 hashes")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Words of context on each side of a candidate, covering a gap and a sub-minimum match."""
        return self.max_gap + self.min_words

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``."""
        return Fraction(self.threshold).limit_denominator(1000).as_integer_ratio()

    def similar_runs(
        self,
        doc_shingles: np.ndarray,
        source_shingles: np.ndarray,
        doc_starts: np.ndarray,
        doc_stops: np.ndarray,
        source_starts: np.ndarray,
        source_stops: np.ndarray,
        shifts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compare pairs of shingle ranges and return each passage's pair index, start and stop.

        Start and stop are word offsets within the document range. A shingle may match anywhere in
        the source range; the shift only breaks ties between equal shingles. Passages begin and
        end on matching shingles and may overlap.
        """
        sizes = doc_stops - doc_starts
        offsets = lengths_to_offsets(sizes)
        positions = ragged_arange(doc_starts, doc_stops).values
        shingles = doc_shingles[positions]
        expected_pos = positions + shifts.repeat(sizes)
        bounds = source_starts.repeat(sizes), source_stops.repeat(sizes)
        source_pos = _find_nearest_matches(
            shingles, source_shingles, expected_pos, *bounds
        )
        match_pos = np.flatnonzero(source_pos >= 0)
        pair_ids = np.arange(len(sizes)).repeat(
            np.diff(match_pos.searchsorted(offsets))
        )
        source_pos, is_continuation = source_pos[match_pos], _equals_previous_row(
            match_pos - np.arange(len(match_pos)), pair_ids
        )
        heads = np.flatnonzero(~is_continuation)
        tails = np.flatnonzero(~np.roll(is_continuation, -1))
        first, last = self.dense_runs(
            match_pos[heads], match_pos[tails] + 1, pair_ids[heads]
        )

        # Passages begin and end only on whole streaks (consecutive matches along a diagonal). If
        # many shingles match the same source shingle, as in repetitive text, all count as matches
        # but only the nearest belongs to a streak.
        source_offsets = lengths_to_offsets(source_stops - source_starts)
        source_idx = source_pos + (source_offsets[:-1] - source_starts)[pair_ids]
        distance = source_pos - expected_pos[match_pos]
        min_distance = np.full(source_offsets[-1], np.iinfo(np.int64).max)
        np.minimum.at(min_distance, source_idx, np.abs(distance))
        is_nearest = np.abs(distance) == min_distance[source_idx]
        is_continuation &= (
            is_nearest & np.roll(is_nearest, 1) & _equals_previous_row(distance)
        )
        streak_heads, streak_tails = (
            np.flatnonzero(is_nearest & ~np.roll(is_continuation, step))
            for step in (0, -1)
        )
        streaks = np.stack(
            [
                streak_heads,
                match_pos[streak_heads],
                source_pos[streak_heads],
                streak_tails,
                match_pos[streak_tails],
                source_pos[streak_tails],
            ]
        )
        streaks[3:] += 1
        runs = ragged_arange(
            *np.searchsorted(streak_heads, [heads[first], tails[last] + 1])
        )
        first_streaks, stops = self._passages_of_runs(
            shingles, source_shingles, streaks[:, runs.values], runs.rows
        )
        pair_ids, starts = (
            column[streak_heads[runs.values[first_streaks]]]
            for column in (pair_ids, match_pos)
        )
        return (
            pair_ids,
            starts - offsets[pair_ids],
            stops - offsets[pair_ids] + self.shingle_words - 1,
        )

    def possible_runs(
        self,
        doc_shingles: np.ndarray,
        source_shingles: np.ndarray,
        doc_starts: np.ndarray,
        doc_stops: np.ndarray,
        source_starts: np.ndarray,
        source_stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair index and the start and stop shingle offsets of each candidate run.

        The runs cover every passage that could be found in any subranges of the inputs.
        """
        positions = ragged_arange(doc_starts, doc_stops)
        low = source_starts[positions.rows]
        high = source_stops[positions.rows]
        match_pos = np.flatnonzero(
            _find_nearest_matches(
                doc_shingles[positions.values], source_shingles, low, low, high
            )
            >= 0
        )
        pair_ids = positions.rows[match_pos]
        is_head = (np.diff(match_pos, prepend=-2) != 1) | (
            np.diff(pair_ids, prepend=-1) != 0
        )
        starts = match_pos[is_head]
        stops = match_pos[np.roll(is_head, -1)] + 1
        pair_ids = pair_ids[is_head]
        first, last = self.dense_runs(starts, stops, pair_ids)
        pair_offsets = positions.offsets[pair_ids[first]]
        return pair_ids[first], starts[first] - pair_offsets, stops[last] - pair_offsets

    def dense_runs(
        self, starts: np.ndarray, stops: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last streak of each disjoint run dense enough to contain a passage.

        The fraction of matching shingles is an upper bound on a passage's similarity to any source.
        """
        numerator, denominator = self.ratio
        cumulative_matches = lengths_to_offsets(stops - starts)
        is_boundary = (starts - np.roll(stops, 1) > self.max_gap) | (
            group_ids != np.roll(group_ids, 1)
        )
        # The score is the running excess of matches over the threshold. A run ends at the last
        # streak whose stop score is at least the run's start score.
        penalties = np.cumsum(is_boundary) * (denominator * int(stops.max(initial=0)))
        start_scores = (
            denominator * cumulative_matches[:-1] - numerator * starts - penalties
        )
        stop_scores = (
            denominator * cumulative_matches[1:] - numerator * stops - penalties
        )
        suffix_max = np.maximum.accumulate(stop_scores[::-1])[::-1]
        last = np.searchsorted(-suffix_max, -start_scores, side="right") - 1
        first = np.flatnonzero(stops[last] - starts >= self.width)
        last = np.maximum.accumulate(last[first])
        is_new_run = first > np.append(-1, last)[:-1]
        return first[is_new_run], last[np.roll(is_new_run, -1)]

    def _passages_of_runs(
        self,
        doc_shingles: np.ndarray,
        source_shingles: np.ndarray,
        streaks: np.ndarray,
        run_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first streak and stop offset of each passage not contained in another."""
        (matches_before, starts, source_starts, matches_through, stops, source_stops), (
            numerator,
            denominator,
        ) = (streaks, self.ratio)
        # Bound each passage's end by assuming that all its matches are in the intersection.
        limits = find_furthest_streaks(
            (denominator + numerator) * matches_before
            - numerator * (starts + source_starts),
            (denominator + numerator) * matches_through
            - numerator * (stops + source_stops),
            np.diff(run_ids, prepend=-1) != 0,
        )
        # Streaks in source order are always in the intersection, which resolves most passages.
        reorder_counts = np.cumsum(source_starts < np.roll(source_stops, 1))
        cumulative_lengths = lengths_to_offsets(stops - starts)
        n_common = cumulative_lengths[limits + 1] - cumulative_lengths[:-1]
        max_stops = stops[limits]
        is_confirmed = (reorder_counts[limits] == reorder_counts) & self.alike(
            n_common, max_stops - starts, source_stops[limits] - source_starts
        )
        max_stops = max_stops * (max_stops - starts >= self.width)
        best_stops = max_stops * is_confirmed
        pending = np.flatnonzero(~is_confirmed)
        while len(
            pending := pending[
                max_stops[pending] > np.maximum.accumulate(best_stops)[pending]
            ]
        ):
            chunk = next(
                iter_slices_by_size(limits[pending] - pending + 1, _SPANS_PER_BATCH)
            )
            last, spans = self._possible_spans(
                streaks, pending[chunk], limits[pending[chunk]]
            )
            first, start, stop, source_start, source_stop = spans
            is_similar = self.alike(
                cumulative_lengths[last + 1] - cumulative_lengths[first],
                stop - start,
                source_stop - source_start,
            )
            np.maximum.at(
                best_stops,
                first,
                stop * (is_similar & (reorder_counts[last] == reorder_counts[first])),
            )
            best_stops = self._longest(
                doc_shingles, source_shingles, spans, run_ids, best_stops
            )
            pending = pending[chunk.stop :]
        selected = np.flatnonzero(np.diff(np.maximum.accumulate(best_stops), prepend=0))
        return selected, best_stops[selected]

    def _possible_spans(
        self, streaks: np.ndarray, first_streaks: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List the spans that could reach the threshold, ordered by first streak, longest first.

        Returns each span's last streak, and an array with one column per span holding its first
        streak and its bounds in both texts.
        """
        matches_before, starts, source_starts, matches_through, stops, source_stops = (
            streaks
        )
        candidates = ragged_arange(first_streaks, limits + 1)
        first = first_streaks[candidates.rows]
        last = candidates.values
        group_offsets = candidates.rows << 32
        # The source span is bounded by the two outer streaks or, if text was reordered, covers all.
        low = np.array(
            [
                source_starts[first],
                np.minimum.accumulate(source_starts[last] - group_offsets)
                + group_offsets,
            ]
        )
        high = np.array(
            [
                source_stops[last],
                np.maximum.accumulate(source_stops[last] + group_offsets)
                - group_offsets,
            ]
        )
        max_common = np.minimum(
            matches_through[last] - matches_before[first], high - low
        )
        size = stops[last] - starts[first]
        is_feasible = (
            self.alike(max_common, size, high - low)
            & (size >= self.width)
            & (low < high)
        )
        is_feasible[1] &= (low[0] != low[1]) | (high[0] != high[1])
        variant, span_idx = np.nonzero(is_feasible)
        first, last = first[span_idx], last[span_idx]
        spans = np.array(
            [
                first,
                starts[first],
                stops[last],
                low[variant, span_idx],
                high[variant, span_idx],
            ]
        )
        order = np.argsort((first << 32) - last)
        return last[order], spans[:, order]

    def _longest(
        self,
        doc_shingles: np.ndarray,
        source_shingles: np.ndarray,
        spans: np.ndarray,
        run_ids: np.ndarray,
        best_stops: np.ndarray,
    ) -> np.ndarray:
        """Return a copy of ``best_stops``, extended wherever a longer span reaches the threshold.

        Each run's spans are checked in batches of doubling size, since a verified passage prunes
        all the spans it contains.
        """
        best_stops, batch_size = best_stops.copy(), 1
        while (
            spans := spans[:, spans[2] > np.maximum.accumulate(best_stops)[spans[0]]]
        ).size:
            span_run_ids = run_ids[spans[0]]
            in_batch = (
                np.arange(len(span_run_ids)) - span_run_ids.searchsorted(span_run_ids)
                < batch_size
            )
            batch = spans[:, in_batch]
            spans = spans[:, ~in_batch]
            batch_size = 2 * batch_size
            for chunk in iter_slices_by_size(batch[2] - batch[1], _SHINGLES_PER_BATCH):
                first, start, stop, source_start, source_stop = batch[:, chunk]
                n_common = _count_common_shingles(
                    doc_shingles,
                    source_shingles,
                    start,
                    stop,
                    source_start,
                    source_stop,
                )
                np.maximum.at(
                    best_stops,
                    first,
                    stop
                    * self.alike(n_common, stop - start, source_stop - source_start),
                )
        return best_stops

    def alike(self, n_common, size, other_size):
        """Check whether two spans sharing ``n_common`` shingles reach the Jaccard threshold."""
        numerator, denominator = self.ratio
        return denominator * n_common >= numerator * (size + other_size - n_common)


def find_furthest_streaks(
    start_scores: np.ndarray, stop_scores: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """For each streak, find the last one in its run whose stop score reaches its start score.

    Falls back to the streak's own index if no later streak qualifies.
    """
    indices = np.arange(len(is_run_start))
    if not len(indices):
        return indices
    # Shift each run's scores entirely below the previous run's, so one pass handles all runs.
    run_starts = np.flatnonzero(is_run_start)
    run_max = np.maximum.reduceat(np.maximum(start_scores, stop_scores), run_starts)
    run_min = np.minimum.reduceat(start_scores, run_starts)
    score_offsets = (run_min + np.cumsum(run_max - run_min + 1))[
        np.cumsum(is_run_start) - 1
    ]
    suffix_min = np.minimum.accumulate((score_offsets - stop_scores)[::-1])[::-1]
    return np.maximum(
        np.searchsorted(suffix_min, score_offsets - start_scores, side="right") - 1,
        indices,
    )


def _find_nearest_matches(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    expected_pos: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return each shingle's source position in ``[low, high)`` nearest ``expected_pos``, or -1."""
    if not len(source_shingles) or not len(doc_shingles):
        return np.full(len(doc_shingles), -1)
    expected_pos = np.minimum(np.maximum(expected_pos, low), high - 1).clip(
        0, len(source_shingles) - 1
    )
    is_hit = (source_shingles[expected_pos] == doc_shingles) & (low < high)
    # Consecutive misses of one shingle lie between the same two occurrences, so search only once.
    is_continuation = _equals_previous_row(doc_shingles, low, high, is_hit)
    is_continuation[1:] &= np.abs(np.diff(expected_pos)) <= 1
    miss_starts = np.flatnonzero(~is_hit & ~is_continuation)
    candidate_pos = low.min() + find_candidate_indices(
        source_shingles[low.min() : high.max()], doc_shingles[miss_starts]
    )
    if not len(candidate_pos):
        return np.where(is_hit, expected_pos, -1)
    selected = find_candidate_indices(
        doc_shingles[miss_starts], source_shingles[candidate_pos]
    )
    queries, query_pos, low, high = (
        column[miss_starts[selected]]
        for column in (doc_shingles, expected_pos, low, high)
    )

    # Pack the position into the low bits so a shingle sorts between its two nearest occurrences.
    position_bits = len(source_shingles).bit_length()
    index = np.sort(
        (source_shingles[candidate_pos] >> position_bits << position_bits)
        | candidate_pos.astype(np.uint64)
    )
    insert_idx = np.searchsorted(
        index, (queries >> position_bits << position_bits) | query_pos.astype(np.uint64)
    )
    neighbours = (
        index.take([insert_idx - 1, insert_idx], mode="clip") & (2**position_bits - 1)
    ).astype(np.int64)
    neighbours[
        (source_shingles[neighbours] != queries)
        | (neighbours < low)
        | (high <= neighbours)
    ] = -1
    run_neighbours = np.full((2, len(miss_starts) + 1), -1)
    run_neighbours[:, selected + 1] = np.where(
        neighbours < 0, neighbours[::-1], neighbours
    )
    run_lengths = np.diff(miss_starts, prepend=0, append=len(doc_shingles))
    left, right = (side.repeat(run_lengths) for side in run_neighbours)
    return np.where(
        is_hit, expected_pos, np.where(2 * expected_pos <= left + right, left, right)
    )


def _equals_previous_row(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that equal the previous row in every column."""
    is_repeat = np.zeros(len(columns[0]), bool)
    is_repeat[1:] = np.all([column[1:] == column[:-1] for column in columns], axis=0)
    return is_repeat


def _count_common_shingles(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    doc_starts: np.ndarray,
    doc_stops: np.ndarray,
    source_starts: np.ndarray,
    source_stops: np.ndarray,
) -> np.ndarray:
    """Return the size of the multiset intersection of shingles for each pair of spans."""
    doc_runs = _run_length_encode(doc_shingles, doc_starts, doc_stops)
    source_runs = _run_length_encode(source_shingles, source_starts, source_stops)
    encoded = pa.array(np.append(doc_runs[0], source_runs[0])).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(doc_runs[0])])
    n_keys = len(encoded.dictionary)
    common_counts = np.minimum(
        np.bincount(codes[0], doc_runs[1], n_keys),
        np.bincount(codes[1], source_runs[1], n_keys),
    )
    span_ids = np.zeros(n_keys, np.int64)
    span_ids[codes[0]] = doc_runs[2]
    return np.bincount(span_ids, common_counts, len(doc_starts)).astype(np.int64)


def _run_length_encode(
    shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, length and span index of each run of equal shingles, salting keys by span."""
    min_start, max_stop = starts.min(), stops.max()
    boundaries = np.append(
        min_start + np.flatnonzero(~_equals_previous_row(shingles[min_start:max_stop])),
        max_stop,
    )
    runs = ragged_arange(
        boundaries.searchsorted(starts, "right") - 1, boundaries.searchsorted(stops)
    )
    run_starts = boundaries[runs.values]
    run_stops = boundaries[runs.values + 1]
    run_starts[runs.offsets[:-1]], run_stops[runs.offsets[1:] - 1] = starts, stops
    return (
        shingles[run_starts] + runs.rows.view(np.uint64) * GOLDEN_GAMMA,
        run_stops - run_starts,
        runs.rows,
    )
