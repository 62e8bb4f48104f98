"""Compare target texts against many sources without creating a Spark row for each pair.

Targets with the same unresolved seed shingles (``pieces``) form a group (``team``), which receives
one excerpt per source. A tile is a group plus one partition of those excerpts. More input produces
more tiles, not larger ones. Both sides shuffle only the words around the unresolved regions, which
take less space than their shingle hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    floor,
    inline,
    octet_length,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.alignment import find_repeated_spans
from tillbook.llm.near_misses import find_candidate_pairs
from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.tables import join_on, materialize_for_join, split_by_id, with_offset
from tillbook.llm.tasks import (
    apply_in_slices,
    iter_slices,
    iter_slices_by_size,
    make_struct_array,
)
from tillbook.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    bytes_before,
    coverage_mask,
    find_candidate_indices,
    lengths_to_offsets,
    ragged_arange,
    hash_shingles,
)
from tillbook.session import materialize

# Source shingle flags: HELD was counted in ``holders``; ANCHOR can also seed an alignment.
HELD, ANCHOR = 1, 2

_TEXT_BYTES_PER_TEAM = 2**20
_SHINGLES_PER_TILE = 2**19
_PIECES_PER_BATCH = 2**16

_ROW_KEY = ["doc_id", "text_hash"]
_PIECE_COLUMNS = ["shingle", "at", "holders", "earliest", "low", "high", "is_near_word"]
_MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_ROW_KEY, pa.int64()),
        **dict.fromkeys(["start", "stop"], pa.int32()),
        "source_id": pa.int64(),
    }
)


def in_teams(
    unresolved: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Assign each distinct unresolved text to a group (``team``) by its most frequent seed.

    ``text`` is trimmed to the words an alignment can cover, starting at word offset ``origin``.
    """
    word_ranges = unresolved.groupBy("doc_id").agg(
        expr(
            "max(array_max(transform(pieces, p -> struct(p.holders, p.shingle)))) AS widest"
        ),
        expr(f"greatest(min(array_min(pieces.low)) - {search.reach}, 0) AS origin"),
        expr(
            f"max(array_max(pieces.high)) + {search.min_words + search.reach} AS stop"
        ),
    )
    target_texts, _ = split_by_id(texts, unresolved)
    byte_range = apply_in_slices(
        _byte_offsets,
        "struct<first_byte: long, end_byte: long>",
        "text",
        "origin",
        "stop",
    )
    excerpts = materialize(
        target_texts.join(word_ranges, "doc_id")
        .distinct()
        .withColumn("ends", byte_range)
        .select(*_ROW_KEY, "widest", "origin", "ends.*", col("text").cast("binary"))
        .select(*_ROW_KEY, "widest", "origin", _extract_excerpt().alias("text"))
        .withColumn("size", octet_length("text"))
    )
    sizes = excerpts.groupBy("doc_id", "widest").agg(F.sum("size").alias("size"))
    groups = with_offset(sizes, struct("widest", "doc_id"), col("size")).selectExpr(
        "doc_id", f"offset DIV {_TEXT_BYTES_PER_TEAM} AS team"
    )
    return excerpts.drop("widest").join(materialize_for_join(groups), "doc_id")


def _byte_offsets(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    word_offsets = np.array([starts.to_numpy(), stops.to_numpy()])
    first_byte, end_byte = bytes_before(texts, np.arange(len(texts)), word_offsets)
    return make_struct_array(first_byte=first_byte, end_byte=end_byte)


def _extract_excerpt() -> Column:
    return expr("string(substr(text, first_byte + 1, end_byte - first_byte))")


def find_new_duplicate_spans(
    unresolved: DataFrame,
    groups: DataFrame,
    anchors: DataFrame,
    annotate_sources: Callable[[DataFrame], DataFrame],
    rank_range: range,
    search: PassageSearch,
) -> DataFrame:
    """Find spans duplicated from sources in ``rank_range`` that include a word not yet removed.

    The sources containing a seed get pseudo-random ranks below their total count, which avoids
    sorting them in a single task. The earliest source always has rank 0.
    ``annotate_sources`` adds to each source row its ``text``, ``marks`` (one flag byte per
    shingle), and the ``first_byte`` and ``end_byte`` of each excerpt.
    """
    seeds = unresolved.select(
        *_ROW_KEY, "spans", *[f"pieces.{name}" for name in _PIECE_COLUMNS]
    )
    targets = seeds.join(groups.select(*_ROW_KEY, "team", "origin", "text"), _ROW_KEY)
    hash_fraction = expr("pmod(xxhash64(doc_id), 1e9) / 1e9")
    rank = when(col("is_later"), floor(col("holders") * hash_fraction)).otherwise(0)
    ranges = materialize(
        _required_shingle_ranges(
            targets, anchors.where(rank.between(rank_range[0], rank_range[-1])), search
        )
    )
    n_tiles = expr(f"sum(length) DIV {_SHINGLES_PER_TILE} + 1 AS parts")
    tile_counts = ranges.groupBy("team").agg(n_tiles)
    tile_ranges = join_on(ranges, tile_counts, ["team"]).withColumn(
        "part", pmod(F.hash("doc_id"), "parts")
    )
    fields = "team", "part", "start", "length"
    requests = tile_ranges.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("requests")
    )
    excerpts = inline(arrays_zip(*fields, "first_byte", "end_byte"))
    flags = expr("substr(marks, start + 1, length) AS marks")
    sources = (
        annotate_sources(
            requests.select("doc_id", *[f"requests.{name}" for name in fields])
        )
        .withColumn("text", col("text").cast("binary"))
        .select("doc_id", "text", "marks", excerpts)
        .select(
            "doc_id",
            "team",
            "part",
            hash_fraction.alias("draw"),
            _extract_excerpt().alias("text"),
            flags,
        )
    )
    tile_indices = expr("explode(sequence(0L, parts - 1)) AS part")
    targets = targets.join(tile_counts, "team").select(*targets.columns, tile_indices)

    def process_tile(tile: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(
            _find_tile_matches(tile, rank_range, search), _MATCH_SCHEMA
        )

    tiles = targets.unionByName(sources, True).groupBy("team", "part")
    return tiles.applyInArrow(process_tile, from_arrow_schema(_MATCH_SCHEMA))


def _required_shingle_ranges(
    targets: DataFrame, anchors: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the ``start`` and ``length`` of the shingles to align, per group and source."""
    seeds = (
        targets.select(
            "team", "doc_id", inline(arrays_zip("shingle", "at", "low", "high"))
        )
        .where("at IS NOT NULL")
        .groupBy("team", "shingle")
        .agg(
            F.max("doc_id").alias("last_id"),
            expr(f"max(at - low) + {search.reach} AS back"),
            expr(f"max(high - at) + {search.width + search.reach} AS ahead"),
        )
    )
    return (
        join_on(anchors, materialize_for_join(seeds), ["shingle"])
        .where("doc_id < last_id")
        .groupBy("team", "doc_id")
        .agg(
            expr("greatest(min(at - back), 0) AS start"),
            expr("max(at + ahead) AS stop"),
        )
        .selectExpr("team", "doc_id", "start", "stop - start AS length")
    )


def _find_tile_matches(
    tile: pa.Table, rank_range: range, search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    targets = tile.filter(tile["marks"].is_null())
    sources = tile.filter(tile["marks"].is_valid()).sort_by("doc_id")
    target_shingles, source_shingles = (
        _compute_shingles(side["text"].combine_chunks(), search)
        for side in (targets, sources)
    )
    target_ids, text_hashes, origins = (
        targets[name].to_numpy() for name in (*_ROW_KEY, "origin")
    )
    source_ids = sources["doc_id"].to_numpy()
    has_uncovered = _has_uncovered_word(
        target_shingles, origins, targets["spans"].combine_chunks(), search
    )
    uncovered_cumsum = lengths_to_offsets(has_uncovered)
    aligner = _SeedAligner(targets, sources, source_shingles, rank_range)
    for pairs in find_candidate_pairs(
        target_shingles,
        has_uncovered,
        source_shingles,
        source_ids.searchsorted(target_ids),
        search,
    ):
        for chunk in iter_slices_by_size(
            aligner.count_pieces(pairs[0]), _PIECES_PER_BATCH
        ):
            target_rows, source_rows = (side[chunk] for side in pairs)
            pair_idx, shift, low, high = aligner.of(target_rows, source_rows)
            if not len(pair_idx):
                continue
            start = low - search.reach
            length = high + search.min_words + search.reach - start
            windows = (
                pair_idx,
                start - origins[target_rows[pair_idx]],
                start + shift,
                length,
            )
            pair_idx, start, stop = find_repeated_spans(
                target_shingles,
                target_rows,
                *_select_source_shingles(source_shingles, source_rows),
                windows,
                search,
            )
            row_offsets = target_shingles.offsets[target_rows[pair_idx]]
            is_new = (
                uncovered_cumsum[row_offsets + stop - search.shingle_words + 1]
                > uncovered_cumsum[row_offsets + start]
            )
            start, stop = origins[target_rows[pair_idx]] + [start, stop]
            match_columns = [
                target_ids[target_rows[pair_idx]],
                text_hashes[target_rows[pair_idx]],
                start,
                stop,
                source_ids[source_rows[pair_idx]],
            ]
            yield pa.record_batch(
                [column[is_new] for column in match_columns], schema=_MATCH_SCHEMA
            )


def _compute_shingles(texts: pa.Array, search: PassageSearch) -> Ragged:
    batches = [
        hash_shingles(texts[chunk], search.shingle_words)
        for chunk in iter_slices(texts)
    ]
    return Ragged.stacked(batches, np.uint64)


def _select_source_shingles(
    source_shingles: Ragged, source_rows: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the shingles of the distinct ``source_rows`` and each input's index into them."""
    unique_rows, inverse = np.unique_inverse(source_rows)
    indices = ragged_arange(
        source_shingles.offsets[unique_rows], source_shingles.offsets[unique_rows + 1]
    )
    return indices.holding(source_shingles.values[indices.values]), inverse


def _has_uncovered_word(
    target_shingles: Ragged, origins: np.ndarray, spans: pa.Array, search: PassageSearch
) -> np.ndarray:
    """Return a mask of the excerpt shingles that contain a word outside their text's ``spans``."""
    lengths = target_shingles.lengths + search.shingle_words - 1
    offsets = lengths_to_offsets(lengths)
    rows = pc.list_parent_indices(spans).to_numpy()
    bounds = [
        spans.flatten().field(name).to_numpy() - origins[rows]
        for name in ("start", "stop")
    ]
    is_covered = coverage_mask(
        offsets[-1], *(offsets[rows] + np.clip(bounds, 0, lengths[rows]))
    )
    uncovered_cumsum = lengths_to_offsets(~is_covered)
    starts = ragged_arange(offsets[:-1], offsets[:-1] + target_shingles.lengths).values
    return uncovered_cumsum[starts + search.shingle_words] > uncovered_cumsum[starts]


class _SeedAligner:
    """Aligns targets with sources on seed shingles. Targets with the same id share their seeds."""

    def __init__(
        self,
        targets: pa.Table,
        sources: pa.Table,
        source_shingles: Ragged,
        rank_range: range,
    ):
        target_ids = targets["doc_id"].to_numpy()
        seed_doc_ids = target_ids[
            pc.list_parent_indices(targets["shingle"].combine_chunks()).to_numpy()
        ]
        order = np.argsort(seed_doc_ids, kind="stable")
        fields = (
            pc.list_flatten(targets[name]).cast(pa.int64()).fill_null(-1)
            for name in _PIECE_COLUMNS
        )
        self._pieces = [field.to_numpy()[order] for field in fields]
        self._own = [
            seed_doc_ids[order].searchsorted(target_ids, side)
            for side in ("left", "right")
        ]
        self._ids, self._draws = (
            sources[name].to_numpy() for name in ("doc_id", "draw")
        )
        self._lots = rank_range

        candidate_idx = find_candidate_indices(
            source_shingles.values, self._pieces[0].view(np.uint64)
        )
        flags = Ragged.of_bytes(sources["marks"].combine_chunks()).values[candidate_idx]
        keys = self._keys(
            source_shingles.rows[candidate_idx], source_shingles.values[candidate_idx]
        )
        anchors = np.flatnonzero(flags == ANCHOR)
        anchors = anchors[np.argsort(keys[anchors])]
        self._held = np.sort(keys[flags >= HELD])
        self._anchors = keys[anchors]
        self._places = (
            candidate_idx[anchors]
            - source_shingles.offsets[source_shingles.rows[candidate_idx[anchors]]]
        )

    @staticmethod
    def _keys(source_rows: np.ndarray, shingle: np.ndarray) -> np.ndarray:
        return source_rows.astype(np.uint64) * GOLDEN_GAMMA + shingle.view(np.uint64)

    def count_pieces(self, rows: np.ndarray) -> np.ndarray:
        return self._own[1][rows] - self._own[0][rows]

    def of(self, rows: np.ndarray, source_rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pair index, shift, and lower and upper bounds of each candidate alignment.

        A pair is aligned only if its source contains a seed flagged ``is_near_word``.
        """
        pair_seeds = ragged_arange(*(bound[rows] for bound in self._own))
        shingle, position, source_count, earliest_id, low, high, is_near_word = (
            column[pair_seeds.values] for column in self._pieces
        )
        seed_sources = source_rows[pair_seeds.rows]
        keys = self._keys(seed_sources, shingle)
        near_idx = np.flatnonzero(is_near_word)
        is_in_source = (
            self._held.take(self._held.searchsorted(keys[near_idx]), mode="clip")
            == keys[near_idx]
        )
        needs_alignment = (
            np.bincount(
                pair_seeds.rows[near_idx[is_in_source]], minlength=len(pair_seeds)
            )
            > 0
        )
        rank = np.where(
            earliest_id < self._ids[seed_sources],
            np.floor(source_count * self._draws[seed_sources]),
            0,
        )
        is_sampled = (self._lots.start <= rank) & (rank < self._lots.stop)
        seed_idx = np.flatnonzero(
            is_sampled & needs_alignment[pair_seeds.rows] & (position >= 0)
        )
        anchor_matches = ragged_arange(
            *(
                self._anchors.searchsorted(keys[seed_idx], side)
                for side in ("left", "right")
            )
        )
        seed_idx = seed_idx[anchor_matches.rows]
        pair_idx = pair_seeds.rows[seed_idx]
        shift = self._places[anchor_matches.values] - position[seed_idx]
        order = np.argsort(diagonal_keys := (pair_idx << 32) + shift + 2**31)
        run_starts = np.flatnonzero(np.diff(diagonal_keys[order], prepend=-1))
        low = np.minimum.reduceat(low[seed_idx[order]], run_starts)
        high = np.maximum.reduceat(high[seed_idx[order]], run_starts)
        return pair_idx[order[run_starts]], shift[order[run_starts]], low, high
