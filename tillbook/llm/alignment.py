"""Task-level helpers that verify texts against source excerpts and remove passages."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.tasks import iter_slices, iter_slices_by_size, make_struct_array
from tillbook.llm.words import (
    Ragged,
    coverage_mask,
    rolling_hashes,
    hash_shingles,
    word_bounds,
)

SPANS_SCHEMA = "array<struct<start: int, stop: int, source_id: long>>"
FINDINGS_SCHEMA = f"struct<spans: {SPANS_SCHEMA}, open: array<struct<start: int, print: long, intact: boolean>>>"
CLEANED_TEXT_SCHEMA = "struct<text: string, removed: long>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "source_id": pa.int64()})
)
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "print": pa.int64(), "intact": pa.bool_()})
)
_COMPARISON_BATCH_SIZE = 2**17


def verify(
    texts: pa.Array, excerpts: pa.Array, borders: pa.Array, search: PassageSearch
) -> pa.Array:
    """Return spans that repeat an excerpt and open-segment fingerprints, as ``FINDINGS_SCHEMA``."""
    target_shingles = hash_shingles(texts, search.shingle_words)
    spans = [[] for _ in texts]
    flat_excerpts = excerpts.flatten()
    target_rows = pc.list_parent_indices(excerpts).to_numpy()
    for batch in iter_slices(flat_excerpts.field("text")):
        for target_row, *span in _iter_repeated_spans(
            target_shingles, target_rows[batch], flat_excerpts[batch], search
        ):
            spans[target_row].append(tuple(span))
    rows = zip(target_shingles, Ragged.of_lists(borders), spans, strict=True)
    open_segments = [_find_open_segments(*row, search) for row in rows]
    return make_struct_array(
        spans=pa.array(spans, _SPANS_ARROW_TYPE),
        open=pa.array(open_segments, _SEGMENTS_ARROW_TYPE),
    )


def cut_out(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove passages and return each text and its removed word count (``CLEANED_TEXT_SCHEMA``)."""
    text_bytes = Ragged.of_bytes(texts)
    word_starts, _ = word_bounds(text_bytes)
    spans = passages.flatten()
    first_word = word_starts.offsets[pc.list_parent_indices(passages).to_numpy()]
    start, stop = (
        first_word + spans.field(name).to_numpy() for name in ("start", "stop")
    )
    is_removed = coverage_mask(len(word_starts.values), start, stop)
    ends = np.minimum(
        np.append(word_starts.values, len(text_bytes.values))[1:],
        text_bytes.offsets[word_starts.rows + 1],
    )
    cut_offsets = np.stack(
        [word_starts.values[is_removed], ends[is_removed]], axis=1
    ).ravel()
    sizes = np.diff(cut_offsets, prepend=0, append=len(text_bytes.values))
    remaining = text_bytes.where(np.repeat(np.arange(len(sizes)) % 2 == 0, sizes))
    text = pc.if_else(
        texts.is_valid(), remaining.to_binary().view(pa.large_string()), None
    )
    return make_struct_array(
        text=text.cast(texts.type), removed=word_starts.where(is_removed).lengths
    )


def _iter_repeated_spans(
    target_shingles: Ragged,
    target_rows: np.ndarray,
    excerpts: pa.StructArray,
    search: PassageSearch,
) -> Iterator[tuple[int, int, int, int]]:
    """Iterate over (row, start, stop, source id) for each word span that repeats an excerpt."""
    source_shingles = hash_shingles(excerpts.field("text"), search.shingle_words)
    ranges = excerpts.field("ranges")
    fields = pc.list_parent_indices(ranges), *ranges.flatten().flatten()
    candidate_ranges = [field.to_numpy() for field in fields]
    source_rows = np.arange(len(source_shingles))
    excerpt_idx, starts, stops = find_repeated_spans(
        target_shingles,
        target_rows,
        source_shingles,
        source_rows,
        candidate_ranges,
        search,
    )
    columns = (
        target_rows[excerpt_idx],
        starts,
        stops,
        excerpts.field("source_id").to_numpy()[excerpt_idx],
    )
    return zip(*(column.tolist() for column in columns), strict=True)


def find_repeated_spans(
    target_shingles: Ragged,
    target_rows: np.ndarray,
    source_shingles: Ragged,
    source_rows: np.ndarray,
    candidate_ranges: Sequence[np.ndarray],
    search: PassageSearch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index, start and stop of each word span where a target repeats its source.

    Each of the ``candidate_ranges`` has a pair index, a start in each text and a word count.
    Repetitive texts produce many ranges, so each pair's longest range is compared first, which
    usually allows the rest to be skipped.
    """
    pair_idx, target_start, source_start, word_counts = candidate_ranges
    target_idx = target_rows[pair_idx]
    source_idx = source_rows[pair_idx]
    relative_bounds = np.outer([0, 1], word_counts - search.shingle_words + 1)
    target_range = np.clip(
        target_start + relative_bounds, 0, target_shingles.lengths[target_idx]
    )
    source_range = np.clip(
        source_start + relative_bounds, 0, source_shingles.lengths[source_idx]
    )
    target_offset = target_shingles.offsets[target_idx]
    source_offset = source_shingles.offsets[source_idx]
    shift = source_offset + source_start - target_offset - target_start
    bounds = np.vstack(
        [target_offset + target_range, source_offset + source_range, shift]
    )
    sizes = target_range[1] - target_range[0]
    matches = [np.empty((3, 0), np.int64)]

    def accumulate_spans(
        range_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        for batch in (
            range_indices[batch]
            for batch in iter_slices_by_size(
                sizes[range_indices], _COMPARISON_BATCH_SIZE
            )
        ):
            local_idx, low, high = search.similar_runs(
                target_shingles.values, source_shingles.values, *bounds[:, batch]
            )
            range_start = target_range[0, batch[local_idx]]
            matches.append(
                merge_spans(
                    pair_idx[batch[local_idx]], range_start + low, range_start + high
                )
            )
        return merge_spans(*np.hstack(matches))

    order = np.argsort((pair_idx << 32) - word_counts)
    is_longest = np.diff(pair_idx[order], prepend=-1) != 0
    spans = accumulate_spans(order[is_longest])
    remaining = order[~is_longest]
    merged_pair_idx, low, high = merge_spans(
        pair_idx[remaining], *target_range[:, remaining]
    )
    row_offsets = target_shingles.offsets[target_rows[merged_pair_idx]]
    runs = [np.empty((2, 0), np.int64)]
    merged_bounds = np.vstack(
        [
            row_offsets + [low, high],
            source_shingles.offsets[source_rows[merged_pair_idx] + [[0], [1]]],
        ]
    )
    for batch in iter_slices_by_size(high - low, _COMPARISON_BATCH_SIZE):
        local_idx, *run = search.possible_runs(
            target_shingles.values, source_shingles.values, *merged_bounds[:, batch]
        )
        runs.append(((merged_pair_idx << 32) + low)[batch][local_idx] + run)
    starts, stops = _find_uncovered_runs(np.hstack(runs), spans, search)
    low, high = (pair_idx[remaining] << 32) + target_range[:, remaining]
    first_run = stops.searchsorted(low + search.width)
    return accumulate_spans(
        remaining[first_run < starts.searchsorted(high - search.width, "right")]
    )


def _find_uncovered_runs(
    runs: np.ndarray, spans: Sequence[np.ndarray], search: PassageSearch
) -> np.ndarray:
    """Return the shingle runs (pair index in the high bits) not covered by a span of their pair."""
    pair_idx, start, stop = spans
    covered_stops = np.append(-1, (pair_idx << 32) + stop - search.shingle_words + 1)
    return runs[
        :,
        covered_stops[np.searchsorted((pair_idx << 32) + start, runs[0], "right")]
        < runs[1],
    ]


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group."""
    order = np.argsort((groups << 32) + starts)
    groups = groups[order]
    starts = starts[order]
    stops = stops[order]
    max_stops = np.maximum.accumulate((groups << 32) + stops)
    first_indices = np.flatnonzero(
        (groups << 32) + starts > np.append(-1, max_stops)[:-1]
    )
    return (
        groups[first_indices],
        starts[first_indices],
        np.maximum.reduceat(stops, first_indices),
    )


def _find_open_segments(
    shingles: np.ndarray,
    borders: np.ndarray,
    spans: Sequence[tuple],
    search: PassageSearch,
) -> list[tuple[int, int, bool]]:
    """Return (start, fingerprint, is intact) for each open segment within ``borders``.

    A segment is open if it retains at least one word, and intact if it retains all of them. A
    partially removed segment can still be the source of a later text.
    """
    if not len(borders):
        return []
    is_open = np.zeros(max(len(shingles) - search.width + 1, 0), bool)
    for low, high in borders.reshape(-1, 2):
        is_open[low:high] = True
    is_intact = is_open.copy()
    for start, stop, _ in spans:
        is_intact[max(start - search.min_words + 1, 0) : stop] = False
        is_open[start : stop - search.min_words + 1] = False
    if not is_open.any():
        return []
    fingerprints = rolling_hashes(
        Ragged(shingles, np.array([0, len(shingles)])), search.width
    ).values.view(np.int64)
    columns = np.flatnonzero(is_open), fingerprints[is_open], is_intact[is_open]
    return list(zip(*(column.tolist() for column in columns), strict=True))
