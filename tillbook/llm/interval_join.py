"""Task-local interval join of each document's matched windows across hash functions.

A window represents the segments that start in the interval ``[low, high)``. The output contains
four kinds of intervals. Two are so numerous that they are packed into one value per document.

* Matching (``source_id`` is set): the segments agree under enough hashes with the segments of that
  source at an offset of ``shift`` words.
* ``scattered``: the segments have a ``pair`` of min-hashes whose earliest windows are not close
  together. ``centre`` is the position of the one with the lower hash index.
* ``colliding``: the segments have a ``min_hash`` and collide with any texts under enough hashes.
  ``is_later`` indicates whether an earlier document has the same min-hash.
* Unexplained (none of these is set): the segments collide under all hashes and are the earliest
  occurrence under too few.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.words import GOLDEN_GAMMA, Ragged, mix64

INTERVALS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "low": pa.int32(),
        "high": pa.int32(),
        "source_id": pa.int64(),
        "shift": pa.int32(),
        "scattered": pa.binary(),
        "colliding": pa.binary(),
    }
)
_BOUND_FIELDS = [("low", np.int32), ("high", np.int32)]
SCATTERED_DTYPE = np.dtype([*_BOUND_FIELDS, ("centre", np.int32), ("pair", np.int64)])
COLLIDING_DTYPE = np.dtype(
    [*_BOUND_FIELDS, ("is_later", np.bool_), ("min_hash", np.int64)]
)


class _Matches(NamedTuple):
    """Windows, each paired with the earliest window that has the same min-hash."""

    doc_id: np.ndarray
    hash: np.ndarray
    centre: np.ndarray
    before: np.ndarray
    after: np.ndarray
    source_doc_id: np.ndarray
    source_centre: np.ndarray
    source_before: np.ndarray
    source_after: np.ndarray

    def take(self, rows: np.ndarray) -> "_Matches":
        return _Matches(*(column[rows] for column in self))

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's interval of start positions for segments of ``width`` tokens."""
        low = self.centre - np.minimum(self.before, width - 1)
        return low, self.centre - np.maximum(width - 1 - self.after, 0) + 1


def join_intervals(
    windows: Mapping[str, np.ndarray], search: PassageSearch
) -> pa.Table:
    """Deduplicate and join all matched windows of some documents into ``INTERVALS_SCHEMA`` rows."""
    columns = [windows[name] for name in _Matches._fields]
    matches = _Matches(
        *(column.astype(np.promote_types(column.dtype, np.int32)) for column in columns)
    )
    row_hashes = _hash_columns(matches)
    doc_idx = np.unique_inverse(matches.doc_id)[1]
    order = np.argsort(row_hashes)
    order = order[_is_run_end([row_hashes[order]])]
    starts = (doc_idx << 32) + matches.starts(search.width)[0]
    matches = matches.take(order[np.argsort(starts[order], kind="stable")])
    finders = (
        _find_matching_intervals,
        _find_scattered_pairs,
        _find_colliding_windows,
        _find_unexplained_intervals,
    )
    return pa.Table.from_batches([finder(matches, search) for finder in finders])


def unpack_intervals(packed: pa.Array, layout: np.dtype) -> Ragged:
    """Unpack each document's intervals from its ``scattered`` or ``colliding`` value."""
    return Ragged.of_bytes(packed).view(layout)


def _find_matching_intervals(
    matches: _Matches, search: PassageSearch
) -> pa.RecordBatch:
    low, high = matches._replace(
        before=np.minimum(matches.before, matches.source_before),
        after=np.minimum(matches.after, matches.source_after),
    ).starts(search.width)
    mask = (low < high) & (matches.source_doc_id != matches.doc_id)
    group_keys = {
        "doc_id": matches.doc_id[mask],
        "source_id": matches.source_doc_id[mask],
        "shift": (matches.source_centre - matches.centre)[mask],
    }
    return _sweep(
        group_keys,
        low[mask],
        high[mask],
        [],
        lambda num_hashes: num_hashes >= search.min_hashes,
    )


def _find_colliding_windows(matches: _Matches, search: PassageSearch) -> pa.RecordBatch:
    """Trim each window to its first and last segments that collide under enough hashes."""
    (low, high), doc_idx = (
        matches.starts(search.width),
        np.unique_inverse(matches.doc_id)[1],
    )
    runs = _sweep(
        {"doc_id": doc_idx},
        low,
        high,
        [],
        lambda num_hashes: num_hashes >= search.min_hashes,
    )
    run_docs, run_lows, run_highs = (
        runs[name].to_numpy() for name in ("doc_id", "low", "high")
    )
    first = np.searchsorted(
        (run_docs << 32) + run_highs, (doc_idx << 32) + low, side="right"
    )
    last = np.searchsorted((run_docs << 32) + run_lows, (doc_idx << 32) + high) - 1
    mask = first <= last
    matches = matches.take(mask)
    return _pack_intervals(
        "colliding",
        COLLIDING_DTYPE,
        matches.doc_id,
        low=np.maximum(low[mask], run_lows[first[mask]]),
        high=np.minimum(high[mask], run_highs[last[mask]]),
        min_hash=_hash_columns(
            [matches.hash, matches.source_doc_id, matches.source_centre]
        ),
        is_later=matches.source_doc_id < matches.doc_id,
    )


def _find_unexplained_intervals(
    matches: _Matches, search: PassageSearch
) -> pa.RecordBatch:
    def is_unexplained(num_hashes: np.ndarray, num_earliest: np.ndarray) -> np.ndarray:
        return (num_hashes >= search.hashes) & (num_earliest < search.min_hashes)

    is_self_match = (matches.doc_id == matches.source_doc_id) & (
        matches.centre == matches.source_centre
    )
    return _sweep(
        {"doc_id": matches.doc_id},
        *matches.starts(search.width),
        [is_self_match],
        is_unexplained
    )


def _sweep(
    group_keys: dict[str, np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    flags: Sequence[np.ndarray],
    predicate: Callable[..., np.ndarray],
) -> pa.RecordBatch:
    """Find each group's ranges where the total and per-flag overlap counts satisfy ``predicate``."""
    group_order = np.lexsort([*group_keys.values()][::-1])
    group_ids = np.empty(len(low), np.int64)
    is_group_end = _is_run_end([key[group_order] for key in group_keys.values()])
    group_ids[group_order] = np.cumsum(is_group_end) - is_group_end
    positions = np.concatenate([low, high])
    events = (np.tile(group_ids, 2) << 32) + positions
    order = np.argsort(events)
    signs = np.repeat([1, -1], len(low))[order]
    last_events = np.flatnonzero(_is_run_end([events[order]]))
    deltas = [signs, *(signs * np.tile(flag, 2)[order] for flag in flags)]
    is_satisfied = predicate(*(np.cumsum(delta)[last_events] for delta in deltas))
    start_events, end_events = (
        order[last_events[np.diff(is_satisfied, prepend=False)]].reshape(-1, 2).T
    )
    key_columns = {
        name: key.take(start_events, mode="wrap") for name, key in group_keys.items()
    }
    return _build_interval_batch(
        low=positions[start_events], high=positions[end_events], **key_columns
    )


def _find_scattered_pairs(matches: _Matches, search: PassageSearch) -> pa.RecordBatch:
    """Find pairs of overlapping windows whose sources are far apart or in different documents.

    A segment has one window per hash, so each window only needs to be compared with the most
    recent window of each hash at its start.
    """
    (low, high), rows, pair_chunks = (
        matches.starts(search.width),
        np.arange(len(matches.hash)),
        [],
    )
    for hash_idx in range(search.hashes):
        latest = np.maximum.accumulate(np.where(matches.hash == hash_idx, rows, -1))
        overlaps = (
            (latest >= 0)
            & (matches.doc_id[latest] == matches.doc_id)
            & (low < high[latest])
        )
        is_scattered = matches.source_doc_id[latest] != matches.source_doc_id
        is_scattered |= (
            np.abs(matches.source_centre[latest] - matches.source_centre)
            >= search.width
        )
        pair_chunks.append(np.stack([rows, latest])[:, overlaps & is_scattered])
    current, previous = pairs = np.hstack(pair_chunks)
    lower_hash_rows, higher_hash_rows = np.where(
        matches.hash[current] < matches.hash[previous], pairs, pairs[::-1]
    )
    min_hashes = _hash_columns(
        [matches.hash, matches.source_doc_id, matches.source_centre]
    )
    return _pack_intervals(
        "scattered",
        SCATTERED_DTYPE,
        matches.doc_id[current],
        low=low[current],
        high=np.minimum(high[current], high[previous]),
        pair=_hash_columns([min_hashes[lower_hash_rows], min_hashes[higher_hash_rows]]),
        centre=matches.centre[lower_hash_rows],
    )


def _is_run_end(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Flag the last row of each run of equal rows."""
    is_end = np.ones(len(columns[0]), bool)
    is_end[:-1] = np.any([column[:-1] != column[1:] for column in columns], axis=0)
    return is_end


def _hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes * GOLDEN_GAMMA + column.astype(np.uint64))
    return hashes.view(np.int64)


def _pack_intervals(
    column_name: str, layout: np.dtype, doc_ids: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(doc_ids, kind="stable")
    values = np.empty(len(doc_ids), layout)
    for field, column in fields.items():
        values[field] = column[order]
    last_rows = np.flatnonzero(_is_run_end([doc_ids[order]]))
    packed = (
        Ragged(values, np.append(0, last_rows + 1))
        .view(np.uint8)
        .to_binary()
        .cast(pa.binary())
    )
    return _build_interval_batch(
        doc_id=doc_ids[order[last_rows]], **{column_name: packed}
    )


def _build_interval_batch(**columns: np.ndarray) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type)
        for field in INTERVALS_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=INTERVALS_SCHEMA)
