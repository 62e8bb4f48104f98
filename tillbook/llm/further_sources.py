"""Find additional duplicate sources masked by earlier documents with the same min-hashes.

A segment is open if it collides with earlier texts and still has words that were not removed.
Comparing it with every document that has its min-hashes would pair all documents that share a
line, so the search prunes the candidates first:

1. Count the shingles around all occurrences of those min-hashes. A text's shingles that also occur
   in earlier documents are grouped into fragments (``pieces``): shingles with the same occurrences
   (``holders``) at the same relative offsets form one fragment.
2. A duplicate passage can only occur where such shingles are dense. A fragment stays unresolved
   while it lies in a dense run that has remaining words.
3. Verify each unresolved fragment against growing blocks of its occurrences. A fragment checked
   against all of them can match no other source, so it no longer counts towards the density.
   A candidate is skipped if it cannot remove a remaining word, i.e. if it shares no shingle near
   one, or too few around it.

The search ends when all fragments are resolved. No source that could still remove a word is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    explode,
    inline,
    struct,
)

from tillbook.llm.alignment import SPANS_SCHEMA, merge_spans
from tillbook.llm.interval_join import COLLIDING_DTYPE, unpack_intervals
from tillbook.llm.parcels import BucketedRecords, Records, SharedKeyFinder
from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.tables import materialize_for_join, split_by_id
from tillbook.llm.tasks import apply_in_slices, iter_slices, make_struct_array
from tillbook.llm.tiles import ANCHOR, HELD, find_new_duplicate_spans, in_teams
from tillbook.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    bytes_before,
    coverage_mask,
    mix64,
    lengths_to_offsets,
    ragged_arange,
    hash_shingles,
    stable_argsort,
)
from tillbook.operators.frames import bloom_semi_join
from tillbook.session import materialize

# Approximate number of occurrences in the first block, and the size multiplier for later blocks.
_GROWTH_FACTOR = 16

_ROW_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_LAYOUT = {
    "key": np.int64,
    "doc_id": np.int64,
    "text_hash": np.int64,
    "at": np.int32,
    "is_anchor": np.bool_,
}
_SHARED_OCCURRENCE_LAYOUT = _OCCURRENCE_LAYOUT | dict.fromkeys(
    ["holders", "earliest", "id_sum", "at_sum"], np.int64
)
_ANCHORS_SCHEMA = (
    "shingle long, holders long, earliest long, doc_id array<long>, at array<int>"
)
_FRAGMENT_FIELDS = (
    "shingle: long, at: int, holders: long, earliest: long, places: array<int>"
)
_DOC_FRAGMENTS_SCHEMA = (
    f"doc_id long, text_hash long, pieces array<struct<{_FRAGMENT_FIELDS}>>"
)
_FRAGMENTS_SCHEMA = (
    f"array<struct<{_FRAGMENT_FIELDS}, low: int, high: int, is_near_word: boolean>>"
)


def with_further_sources(
    spans: DataFrame,
    regions: DataFrame,
    texts: DataFrame,
    buckets: int,
    search: PassageSearch,
) -> DataFrame:
    """Return ``spans`` plus the spans from additional sources that remove more words."""
    state, anchors = _find_initial_candidates(
        _collect_spans_by_text(spans), regions, texts, buckets, search
    )
    add_marks = partial(
        _with_shingle_marks, texts=texts, regions=regions, search=search
    )
    block, all_spans, groups = range(0), spans, None
    while not (unresolved := state.where("size(pieces) > 0").drop("fresh")).isEmpty():
        groups = in_teams(unresolved, texts, search) if groups is None else groups
        block = range(block.stop, max(block.stop, 1) * _GROWTH_FACTOR)
        new_spans = _collect_spans_by_text(
            find_new_duplicate_spans(
                unresolved, groups, anchors, add_marks, block, search
            )
        )
        joined = unresolved.join(
            new_spans.withColumnRenamed("spans", "fresh"), _ROW_KEY, "left"
        )
        state = materialize(_apply_new_spans(joined, block.stop, search))
        all_spans = all_spans.unionByName(state.select(*_ROW_KEY, inline("fresh")))
    return all_spans


def find_open_regions(
    windows: DataFrame,
    spans: DataFrame,
    texts: DataFrame,
    buckets: int,
    search: PassageSearch,
) -> DataFrame:
    """Return each document's intervals of segments that share a min-hash with an open segment."""
    doc_spans = (
        texts.select(*_ROW_KEY)
        .join(_collect_spans_by_text(spans), _ROW_KEY, "left")
        .select("doc_id", "spans")
    )
    intervals = BucketedRecords(
        {"doc_id": np.int64, "at": np.int32, "high": np.int32}, buckets
    )
    layout = {"key": np.int64, **intervals.layout, "is_open": np.bool_}
    sums = {"seekers": lambda records: records["is_open"]}
    finder = SharedKeyFinder(
        layout, [], sums, _select_search_intervals, intervals, keeps_unshared=True
    )
    with finder.among(
        windows.join(doc_spans, "doc_id"), partial(_flag_open_windows, search=search)
    ) as packed:
        schema = "doc_id long, low array<int>, high array<int>"
        return materialize_for_join(
            intervals.per_bucket(packed, _merge_intervals, schema)
        )


def _flag_open_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[Records]:
    """Yield colliding windows, flagged open if they match an earlier text and no span covers them."""
    for batch in batches:
        windows = unpack_intervals(batch["colliding"], COLLIDING_DTYPE)
        low, high = (
            (windows.rows << 32) + windows.values[bound] for bound in ("low", "high")
        )
        row_offsets = batch["spans"].value_parent_indices().to_numpy() << 32
        start, stop = (
            row_offsets + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()[:2]
        )
        order = np.argsort(start)
        max_stop = np.maximum.accumulate(np.append(-1, stop[order]))
        is_covered = (
            high - 1 + search.min_words
            <= max_stop[start[order].searchsorted(low, "right")]
        )
        yield {
            "key": windows.values["min_hash"],
            "doc_id": batch["doc_id"].to_numpy()[windows.rows],
            "at": windows.values["low"],
            "high": windows.values["high"],
            "is_open": windows.values["is_later"] & ~is_covered,
        }


def _select_search_intervals(windows: Records) -> Records:
    rows = np.flatnonzero(windows["seekers"])
    return {name: windows[name][rows] for name in ("doc_id", "at", "high")}


def _merge_intervals(intervals: Records) -> pa.Table:
    """Merge overlapping or adjacent intervals within each document."""
    doc_ids, doc_idx = np.unique_inverse(intervals["doc_id"])
    rows, *bounds = merge_spans(doc_idx, intervals["at"], intervals["high"])
    low, high = (
        Ragged(bound, lengths_to_offsets(np.bincount(rows))).to_lists()
        for bound in bounds
    )
    return pa.table({"doc_id": doc_ids, "low": low, "high": high})


def _collect_spans_by_text(spans: DataFrame) -> DataFrame:
    span = struct("start", "stop", "source_id")
    return spans.groupBy(*_ROW_KEY).agg(collect_list(span).alias("spans"))


def _find_initial_candidates(
    spans_by_text: DataFrame,
    regions: DataFrame,
    texts: DataFrame,
    buckets: int,
    search: PassageSearch,
) -> tuple[DataFrame, DataFrame]:
    """Return each text's unresolved fragments and the anchors of their representative shingles."""
    region_texts, _ = split_by_id(texts, regions)
    sums = {
        "holders": lambda places: places["is_anchor"],
        "id_sum": lambda places: mix64(~places["doc_id"].view(np.uint64)).astype(
            np.uint32
        ),
        "at_sum": lambda places: places["at"] * places["is_anchor"],
    }
    occurrences = BucketedRecords(_SHARED_OCCURRENCE_LAYOUT, buckets)
    finder = SharedKeyFinder(
        _OCCURRENCE_LAYOUT, ["doc_id"], sums, _with_earliest, occurrences
    )
    extract_shingles, build_fragments = (
        partial(func, search=search) for func in (_extract_nearby_shingles, _pieces)
    )
    with finder.among(region_texts.join(regions, "doc_id"), extract_shingles) as packed:
        fragments = occurrences.per_bucket(
            packed, build_fragments, _DOC_FRAGMENTS_SCHEMA
        ).join(spans_by_text, _ROW_KEY, "left")
        state = materialize(
            _apply_new_spans(
                fragments.withColumn("fresh", array().cast(SPANS_SCHEMA)), 0, search
            )
        )
        unresolved_shingles = state.select(explode("pieces.shingle").alias("shingle"))
        anchors = (
            bloom_semi_join(
                occurrences.per_batch(
                    packed, _group_anchors_by_shingle, _ANCHORS_SCHEMA
                ),
                unresolved_shingles,
            )
            .select(
                "shingle", "holders", "earliest", inline(arrays_zip("doc_id", "at"))
            )
            .selectExpr(
                "shingle", "doc_id", "at", "holders", "earliest < doc_id AS is_later"
            )
        )
        return state, materialize(anchors)


def _group_anchors_by_shingle(occurrences: Records) -> pa.RecordBatch:
    rows = np.flatnonzero(occurrences["is_anchor"])
    rows = rows[stable_argsort(occurrences["key"][rows].view(np.uint64))]
    keys = occurrences["key"][rows]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    offsets = np.append(group_starts, len(rows))
    return pa.record_batch(
        {"shingle": keys[group_starts]}
        | {
            name: occurrences[name][rows[group_starts]]
            for name in ("holders", "earliest")
        }
        | {
            name: Ragged(occurrences[name][rows], offsets).to_lists()
            for name in ("doc_id", "at")
        }
    )


def _with_shingle_marks(
    holders: DataFrame, texts: DataFrame, regions: DataFrame, search: PassageSearch
) -> DataFrame:
    """Add each candidate source's ``text``, shingle ``marks`` and excerpt byte ranges."""
    source_texts = texts.select("doc_id", "text").join(
        materialize_for_join(holders.join(regions, "doc_id")), "doc_id"
    )
    return_type = (
        "struct<marks: binary, first_byte: array<long>, end_byte: array<long>>"
    )
    input_cols = "text", "low", "high", "start", "length"
    packed = apply_in_slices(
        partial(_compute_shingle_marks, search=search), return_type, *input_cols
    )
    return source_texts.withColumn("packed", packed).select(
        *holders.columns, "text", "packed.*"
    )


def _compute_shingle_marks(
    texts: pa.Array,
    low: pa.Array,
    high: pa.Array,
    start: pa.Array,
    length: pa.Array,
    search: PassageSearch,
) -> pa.Array:
    tokens = hash_shingles(texts, search.shingle_words)
    nearby, positions = _select_nearby_tokens(tokens, low, high, search)
    marks = np.zeros(len(tokens.values), np.uint8)
    marks[tokens.offsets[nearby.rows] + positions] = np.where(
        _anchors(nearby, positions, search.width), ANCHOR, HELD
    )
    starts = Ragged.of_lists(start)
    stops = starts.values + Ragged.of_lists(length).values + search.shingle_words - 1
    first_byte, end_byte = bytes_before(
        texts, starts.rows, np.array([starts.values, stops])
    )
    return make_struct_array(
        marks=tokens.holding(marks).to_binary().cast(pa.binary()),
        first_byte=starts.holding(first_byte).to_lists(),
        end_byte=starts.holding(end_byte).to_lists(),
    )


def _with_earliest(places: Records) -> Records:
    return places | {"earliest": places["source_doc_id"]}


def _hash_fragments(places: Records) -> np.ndarray:
    """Compute a hash shared by shingles with the same occurrences at the same relative offsets."""
    shifts = places["at_sum"] - places["holders"] * places["at"]
    hashes = places["is_anchor"].astype(np.uint64)
    for column in (places["holders"], places["id_sum"], shifts * places["is_anchor"]):
        hashes = mix64(hashes * GOLDEN_GAMMA + column.view(np.uint64))
    return hashes


def _pieces(occurrences: Records, search: PassageSearch) -> pa.Table:
    """Group each text's shingle positions into fragments, each represented by its first shingle."""
    rows = np.flatnonzero(occurrences["earliest"] < occurrences["doc_id"])
    doc_ids, text_hashes = (
        occurrences[name][rows].view(np.uint64) for name in _ROW_KEY
    )
    text_idx = np.unique_inverse(mix64(doc_ids) + text_hashes)[1]
    has_enough_shingles = np.bincount(text_idx)[text_idx] >= int(
        search.threshold * search.width
    )
    rows, text_idx = rows[has_enough_shingles], text_idx[has_enough_shingles]
    hash_idx = np.unique_inverse(_hash_fragments(occurrences)[rows])[1]
    fragment_keys, fragment_idx = np.unique_inverse((text_idx << 32) + hash_idx)
    rows = rows[np.argsort((fragment_idx << 32) + occurrences["at"][rows])]
    positions = Ragged(
        occurrences["at"][rows], lengths_to_offsets(np.bincount(fragment_idx))
    )
    first_rows = rows[positions.offsets[:-1]]
    fragments = make_struct_array(
        shingle=occurrences["key"][first_rows],
        at=pa.array(
            occurrences["at"][first_rows], mask=~occurrences["is_anchor"][first_rows]
        ),
        holders=occurrences["holders"][first_rows],
        earliest=occurrences["earliest"][first_rows],
        places=positions.to_lists(),
    )
    fragments_by_text = Ragged(
        fragments, lengths_to_offsets(np.bincount(fragment_keys >> 32))
    )
    key_columns = {
        name: occurrences[name][first_rows[fragments_by_text.offsets[:-1]]]
        for name in _ROW_KEY
    }
    return pa.table(key_columns | {"pieces": fragments_by_text.to_lists()})


def _apply_new_spans(
    rows: DataFrame, num_checked: int, search: PassageSearch
) -> DataFrame:
    """Append the non-redundant ``fresh`` spans and keep only the unresolved fragments."""
    empty_spans = array().cast(SPANS_SCHEMA)
    rows = rows.withColumns(
        {name: coalesce(name, empty_spans) for name in ("spans", "fresh")}
    )
    pending_fragments = F.filter(
        "pieces", lambda fragment: fragment.holders > num_checked
    )
    step = apply_in_slices(
        partial(_step, search=search),
        f"struct<fresh: {SPANS_SCHEMA}, pieces: {_FRAGMENTS_SCHEMA}>",
        pending_fragments,
        "spans",
        "fresh",
    )
    return rows.withColumn("step", step).selectExpr(
        *_ROW_KEY, "concat(spans, step.fresh) AS spans", "step.*"
    )


def _extract_nearby_shingles(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[Records]:
    """Yield the shingles within ``search.reach`` of the segments in each ``[low, high)`` range."""
    for texts in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        tokens = hash_shingles(texts["text"], search.shingle_words)
        nearby, positions = _select_nearby_tokens(
            tokens, texts["low"], texts["high"], search
        )
        yield {
            "key": nearby.values.view(np.int64),
            **{name: texts[name].to_numpy()[nearby.rows] for name in _ROW_KEY},
            "at": positions,
            "is_anchor": _anchors(nearby, positions, search.width),
        }


def _select_nearby_tokens(
    tokens: Ragged, low: pa.Array, high: pa.Array, search: PassageSearch
) -> tuple[Ragged, np.ndarray]:
    rows = low.value_parent_indices().to_numpy()
    low, high = (bound.flatten().to_numpy() for bound in (low, high))
    bounds = [low - search.reach, high + search.width + search.reach]
    rows, start, stop = merge_spans(rows, *np.clip(bounds, 0, tokens.lengths[rows]))
    positions = ragged_arange(start, stop).joined(
        np.searchsorted(rows, np.arange(len(tokens) + 1))
    )
    return (
        positions.holding(
            tokens.values[tokens.offsets[positions.rows] + positions.values]
        ),
        positions.values,
    )


def _anchors(tokens: Ragged, at: np.ndarray, max_period: int) -> np.ndarray:
    """Flag all shingles as anchors except inside a periodic repeat, which is aligned by its ends."""
    order = stable_argsort(tokens.values)
    gaps = np.diff(((tokens.rows << 32) + at)[order])
    is_repeat = (np.diff(tokens.values[order]) == 0) & (gaps <= max_period)
    is_anchor = np.ones(len(order), bool)
    is_anchor[order[1:-1]] = ~(is_repeat[:-1] & is_repeat[1:] & (gaps[:-1] == gaps[1:]))
    return is_anchor


def _step(
    pieces: pa.Array, spans: pa.Array, fresh: pa.Array, search: PassageSearch
) -> pa.Array:
    all_spans = pa.concat_arrays(
        [spans.flatten(), fresh.flatten().cast(spans.type.value_type)]
    )
    rows = np.concatenate(
        [span_lists.value_parent_indices().to_numpy() for span_lists in (spans, fresh)]
    )
    removed = merge_spans(
        rows, all_spans.field("start").to_numpy(), all_spans.field("stop").to_numpy()
    )
    non_redundant = [
        _select_non_redundant_spans(*row) for row in zip(spans, fresh, strict=True)
    ]
    return make_struct_array(
        fresh=pa.array(non_redundant, fresh.type),
        pieces=_find_unresolved_fragments(pieces, removed, search),
    )


def _select_non_redundant_spans(
    spans: pa.ListScalar, fresh: pa.ListScalar
) -> list[dict]:
    """Greedily select new spans that remove more words, longest first, then by earliest source."""
    if not len(fresh):
        return []
    candidates = fresh.as_py()
    candidates.sort(key=lambda s: (s["start"] - s["stop"], s["source_id"], s["start"]))
    is_removed = np.zeros(max(span["stop"] for span in candidates), bool)
    selected = []
    for span in spans.as_py():
        is_removed[span["start"] : span["stop"]] = True
    for span in candidates:
        if not is_removed[span["start"] : span["stop"]].all():
            is_removed[span["start"] : span["stop"]] = True
            selected.append(span)
    return selected


def _find_unresolved_fragments(
    pieces: pa.Array, removed: tuple[np.ndarray, ...], search: PassageSearch
) -> pa.Array:
    """Return fragments in dense runs with remaining words, and those runs' segment start ranges."""
    fragments = pieces.flatten()
    rows = pieces.value_parent_indices().to_numpy()
    positions = Ragged.of_lists(fragments.field("places"))
    span_rows, span_starts, span_stops = removed
    # Concatenate the texts into one position space, truncating each after its fragments and spans.
    lengths = np.zeros(len(pieces), np.int64)
    np.maximum.at(
        lengths, rows[positions.rows], positions.values + search.shingle_words + 1
    )
    np.maximum.at(lengths, span_rows, span_stops)
    text_offsets = lengths_to_offsets(lengths)
    size = text_offsets[-1]
    global_pos = text_offsets[rows[positions.rows]] + positions.values
    is_kept = ~coverage_mask(
        size, *(text_offsets[span_rows] + [span_starts, span_stops])
    )
    kept_prefix_sum = lengths_to_offsets(is_kept)

    starts, stops = (
        np.flatnonzero(
            np.diff(coverage_mask(size, global_pos, global_pos + 1), prepend=0)
        )
        .reshape(-1, 2)
        .T
    )
    first, last = search.dense_runs(
        starts, stops, np.searchsorted(text_offsets, starts, side="right")
    )
    starts, stops = starts[first], stops[last]
    has_kept_word = (
        kept_prefix_sum[stops + search.shingle_words - 1] > kept_prefix_sum[starts]
    )
    starts = starts[has_kept_word]
    stops = stops[has_kept_word]

    in_run = coverage_mask(size, starts, stops)[global_pos]
    is_near_word = _find_shingles_near_kept_words(is_kept, starts, stops, search)[
        global_pos[in_run]
    ]
    positions = positions.where(in_run)
    run_idx = np.searchsorted(stops, global_pos[in_run], side="right")
    selected = np.flatnonzero(positions.lengths)
    rows = rows[selected]
    group_starts = positions.offsets[selected]
    low = np.minimum.reduceat(starts[run_idx], group_starts) - text_offsets[rows]
    high = (
        np.maximum.reduceat(stops[run_idx], group_starts)
        - text_offsets[rows]
        - search.width
        + 1
    )
    passthrough_fields = "shingle", "at", "holders", "earliest"
    unresolved = make_struct_array(
        **{name: fragments.field(name).take(selected) for name in passthrough_fields},
        places=positions.to_lists().take(selected),
        low=low.astype(np.int32),
        high=high.astype(np.int32),
        is_near_word=np.logical_or.reduceat(is_near_word, group_starts),
    )
    return Ragged(
        unresolved, lengths_to_offsets(np.bincount(rows, minlength=len(pieces)))
    ).to_lists()


def _find_shingles_near_kept_words(
    is_kept: np.ndarray, starts: np.ndarray, stops: np.ndarray, search: PassageSearch
) -> np.ndarray:
    """Flag the shingles a passage must match at least one of to remove a kept word in these runs.

    A passage has a match within the maximum gap on both sides of the word, so it is enough to
    check the side facing the nearer end of the run.
    """
    size = len(is_kept)
    overlap = search.shingle_words - 1
    word_pos = np.flatnonzero(is_kept & coverage_mask(size, starts, stops + overlap))
    run_idx = np.searchsorted(starts, word_pos, side="right") - 1
    gap = max(search.max_gap, overlap)
    first = word_pos - np.where(
        word_pos - starts[run_idx] < stops[run_idx] - word_pos, gap, overlap
    )
    return coverage_mask(size, *np.clip([first, first + gap + 1], 0, size))
