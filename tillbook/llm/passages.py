"""Remove passages that are near duplicates of a passage in a document with a smaller id.

A segment is a sequence of ``min_words`` consecutive words, and its tokens are its word shingles.

1. For each hash function, compact windows group a document's segments by min-hash. Each window is
   matched to the earliest window with the same min-hash.
2. An interval join finds the segments that match the same source position under enough hashes.
3. The earliest window may share only a phrase and mask the true source, so each pair of a
   segment's min-hashes is also matched to the earliest segment that has both.
4. The candidates are verified against the words of both texts.
5. Segments that collide under every hash but were neither removed nor used as a source go through
   an exact-match second pass, in which partly removed segments can also be sources.
6. Colliding segments with words remaining are checked against additional sources, until one is
   verified or no viable source is left.

As a result, no segment remains intact in two documents, and no earlier text masks the source of a
near duplicate. Pairs are enumerated only among texts that all narrowly fail to match each other.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.alignment import (
    FINDINGS_SCHEMA,
    CLEANED_TEXT_SCHEMA,
    SPANS_SCHEMA,
    cut_out,
    verify,
)
from tillbook.llm.compact_windows import compact_windows
from tillbook.llm.further_sources import find_open_regions, with_further_sources
from tillbook.llm.interval_join import (
    INTERVALS_SCHEMA,
    SCATTERED_DTYPE,
    join_intervals,
    unpack_intervals,
)
from tillbook.llm.parcels import (
    BucketedRecords,
    Records,
    SharedKeyFinder,
    estimate_bucket_count,
)
from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.tables import join_on, pack, split_by_id, unpack
from tillbook.llm.tasks import apply_in_slices, prepare_session, iter_slices
from tillbook.llm.words import GOLDEN_GAMMA, mix64, hash_shingles
from tillbook.operators.frames import evaluate_once
from tillbook.session import (
    materialize,
    materialized,
    overridden,
    eager_shuffle_cleanup,
)

# Words per page. Source excerpts are assembled from whole pages.
_PAGE_SIZE = 64
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_ALIGNMENT_KEY_LAYOUT = {"doc_id": np.int64, "source_id": np.int64, "shift": np.int32}
_BOUNDS_LAYOUT = {"low": np.int32, "high": np.int32}


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Add ``passages``, ``n_removed_words``, ``is_source`` and ``clean_text`` to every row.

    Each passage spans at least ``min_words`` words and has zero-based ``start`` and ``stop`` word
    offsets and the ``source_id`` of the earlier document. Passages from different sources may
    overlap. ``clean_text`` omits their words and each word's trailing whitespace. ``is_source``
    is true if this document is the source of a passage removed from another.

    Repeats within a document are kept, and rows with the same id count as one document. Null, empty
    and short texts pass through unchanged, as do rows with a null id, which cannot be ordered.
    """
    prepare_session(docs.sparkSession)
    id_col = col("doc_id").cast("long")
    size_col = octet_length("text")
    stats_per_id = (
        docs.where(id_col.isNotNull()).groupBy(id_col).agg(count("*"), F.sum(size_col))
    )
    max_rows_per_id, text_bytes = (
        stats_per_id.toDF("id", "n", "size").agg(F.max("n"), F.sum("size")).first()
    )
    has_duplicate_ids = max_rows_per_id != 1
    buckets = estimate_bucket_count(text_bytes or 0)
    # The hash only distinguishes texts with the same id. Otherwise a constant saves shuffle space.
    key_cols = {
        "doc_id": id_col,
        "text_hash": xxhash64("text") if has_duplicate_ids else lit(0).cast("long"),
    }
    texts = docs.select("doc_id", "text").withColumns(key_cols).dropna()
    with eager_shuffle_cleanup(docs.sparkSession), overridden(
        docs.sparkSession, _PARQUET_COMPRESSION_CONF
    ):
        with ExitStack() as stack:
            with _run_interval_join(texts, buckets, search) as intervals:
                candidates = stack.enter_context(
                    _find_candidate_alignments(intervals, buckets)
                )
                collisions = intervals.select("doc_id", "colliding").dropna()
                collisions = stack.enter_context(materialized(collisions))
            with materialized(
                _verify_candidates(candidates, texts, has_duplicate_ids, search)
            ) as findings:
                spans = materialize(_resolve_spans(findings, search))
            regions = find_open_regions(collisions, spans, texts, buckets, search)
        spans = with_further_sources(spans, regions, texts, buckets, search)
        spans = materialize(_merge_spans_by_source(spans))

    sources = spans.selectExpr("source_id AS doc_id", "true AS is_source").distinct()
    passage = struct("start", "stop", "source_id")
    passages_per_doc = spans.groupBy(*key_cols).agg(
        array_sort(collect_set(passage)).alias("passages")
    )
    affected_docs, unaffected_docs = split_by_id(
        pack(docs, **key_cols),
        spans.select(explode(array("doc_id", "source_id")).alias("doc_id")),
    )
    empty_spans = array().cast(SPANS_SCHEMA)
    passages = coalesce("passages", empty_spans)
    removal_result = apply_in_slices(cut_out, CLEANED_TEXT_SCHEMA, "row.text", passages)
    cleaned = unpack(
        affected_docs.join(passages_per_doc, [*key_cols], "left")
        .join(sources, "doc_id", "left")
        .withColumn("cut", removal_result),
        passages=passages,
        n_removed_words=col("cut.removed"),
        is_source=isnotnull("is_source"),
        clean_text=col("cut.text"),
    )
    unchanged = unpack(
        unaffected_docs,
        passages=empty_spans,
        n_removed_words=lit(0),
        is_source=lit(False),
        clean_text=col("row.text"),
    )
    return cleaned.union(unchanged)


def _generate_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[Records]:
    """Yield compact windows for each hash function, with its index in the low byte of ``key``.

    ``at`` is the position of the centre token. ``before`` and ``after`` count the tokens on either
    side, clipped to the extent of a segment.
    """
    multipliers = (
        mix64(np.arange(1, search.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    )
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = batch[chunk]
            tokens = hash_shingles(rows["text"], search.shingle_words)
            for hash_idx, multiplier in enumerate(multipliers):
                hashes = tokens.values * multiplier
                first, centre, last = compact_windows(
                    hashes, tokens, search.width, clipped=True
                )
                row_idx = tokens.rows[centre]
                yield {
                    "key": ((hashes[centre] << 8) | hash_idx).view(np.int64),
                    "doc_id": rows["doc_id"].to_numpy()[row_idx],
                    "at": centre - tokens.offsets[row_idx],
                    "before": centre - first,
                    "after": last - centre,
                }


def _windows_to_matches(windows: Records) -> Records:
    centres = {"centre": windows["at"], "source_centre": windows["source_at"]}
    return windows | centres | {"hash": windows["key"] & 255}


@contextmanager
def _run_interval_join(
    texts: DataFrame, buckets: int, search: PassageSearch
) -> Iterator[DataFrame]:
    """Bucket the matched windows by document and yield the materialized interval join."""
    extent_layout = dict.fromkeys(
        ["before", "after"], np.min_scalar_type(-search.width).type
    )
    window_layout = {"doc_id": np.int64, "centre": np.int32, **extent_layout}
    source_layout = {f"source_{name}": dtype for name, dtype in window_layout.items()}
    matches = BucketedRecords(
        {"hash": np.uint8, **window_layout, **source_layout}, buckets
    )
    layout = {"doc_id": np.int64, "at": np.int32, **extent_layout}
    collision_finder = SharedKeyFinder(
        {"key": np.int64, **layout}, [*layout], {}, _windows_to_matches, matches
    )
    window_fn, join_fn = (
        partial(step, search=search) for step in (_generate_windows, join_intervals)
    )
    with ExitStack() as stack:
        with collision_finder.among(
            texts.select("doc_id", "text"), window_fn
        ) as packed_matches:
            joined = matches.per_bucket(
                packed_matches, join_fn, from_arrow_schema(INTERVALS_SCHEMA)
            )
            intervals = stack.enter_context(materialized(joined))
        yield intervals


@contextmanager
def _find_candidate_alignments(
    intervals: DataFrame, buckets: int
) -> Iterator[DataFrame]:
    """Yield the outer interval bounds (``borders``) per document, ``source_id`` and ``shift``.

    Rows without a source list all interval bounds in sorted order. The source of a min-hash pair
    is the earliest document that contains the pair.
    """
    without_source = (
        intervals.where("low IS NOT NULL AND source_id IS NULL")
        .select("doc_id", explode(array("low", "high")).alias("at"))
        .groupBy("doc_id")
        .agg(array_sort(collect_set("at")).alias("borders"))
    )
    pair_alignments = BucketedRecords(_ALIGNMENT_KEY_LAYOUT | _BOUNDS_LAYOUT, buckets)
    layout = {"key": np.int64, "doc_id": np.int64, "at": np.int32, **_BOUNDS_LAYOUT}
    collision_finder = SharedKeyFinder(
        layout, ["doc_id", "at"], {}, _pairs_to_alignments, pair_alignments
    )
    direct_alignments = intervals.where("source_id IS NOT NULL").select(
        *_ALIGNMENT_KEY_LAYOUT, *_BOUNDS_LAYOUT
    )
    with ExitStack() as stack:
        with collision_finder.among(
            intervals.select("doc_id", "scattered").dropna(), _unpack_scattered_pairs
        ) as packed_alignments:
            with_source = (
                direct_alignments.unionByName(
                    pair_alignments.per_bucket(
                        packed_alignments, _aggregate_bounds, direct_alignments.schema
                    )
                )
                .groupBy(*_ALIGNMENT_KEY_LAYOUT)
                .agg(array(F.min("low"), F.max("high")).alias("borders"))
            )
            candidates = stack.enter_context(
                materialized(with_source.unionByName(without_source, True))
            )
        yield candidates


def _unpack_scattered_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for batch in batches:
        pairs = unpack_intervals(batch["scattered"], SCATTERED_DTYPE)
        yield {
            "key": pairs.values["pair"],
            "doc_id": batch["doc_id"].to_numpy()[pairs.rows],
            "at": pairs.values["centre"],
            **{bound: pairs.values[bound] for bound in _BOUNDS_LAYOUT},
        }


def _pairs_to_alignments(pairs: Records) -> Records:
    pairs = pairs | {
        "source_id": pairs["source_doc_id"],
        "shift": pairs["source_at"] - pairs["at"],
    }
    with_earlier_source = np.flatnonzero(pairs["source_id"] < pairs["doc_id"])
    return {
        name: pairs[name][with_earlier_source]
        for name in _ALIGNMENT_KEY_LAYOUT | _BOUNDS_LAYOUT
    }


def _aggregate_bounds(intervals: Records) -> pa.Table:
    grouped = pa.table(intervals).group_by([*_ALIGNMENT_KEY_LAYOUT], use_threads=False)
    bounds = grouped.aggregate([("low", "min"), ("high", "max")])
    return bounds.rename_columns({"low_min": "low", "high_max": "high"})


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    has_duplicate_ids: bool,
    search: PassageSearch,
) -> DataFrame:
    """Join each document to excerpts of its candidate sources and compare their words."""
    sources, _ = split_by_id(texts, candidates.select(col("source_id").alias("doc_id")))
    verification_inputs = (
        _extract_source_excerpts(
            candidates.dropna(),
            sources.distinct() if has_duplicate_ids else sources,
            search,
        )
        .unionByName(
            candidates.where("source_id IS NULL").select("doc_id", "borders"), True
        )
        .groupBy("doc_id")
        .agg(
            collect_list("excerpt").alias("excerpts"), F.max("borders").alias("borders")
        )
    )
    candidate_texts, _ = split_by_id(texts, candidates)
    findings = apply_in_slices(
        partial(verify, search=search), FINDINGS_SCHEMA, "text", "excerpts", "borders"
    )
    return (
        candidate_texts.join(verification_inputs, "doc_id")
        .select("doc_id", "text_hash", findings.alias("findings"))
        .select("doc_id", "text_hash", "findings.*")
    )


def _extract_source_excerpts(
    candidates: DataFrame, sources: DataFrame, search: PassageSearch
) -> DataFrame:
    """Extract the source pages around the candidate alignments of each document and source.

    Each entry in ``ranges`` has a ``start`` in the document, an offset ``at`` in the excerpt and a
    ``length``, and may extend beyond either text. Repetitive texts match along many diagonals, but
    each page is sent only once.
    """
    start = array_min("borders") - search.reach
    length = array_max("borders") + search.min_words + search.reach - start
    source_start = start + col("shift")
    page = floor(greatest(source_start, lit(0)) / _PAGE_SIZE).alias("page")
    requested_range = struct(
        start.alias("start"), source_start.alias("at"), length.alias("length"), page
    )
    page_numbers_sql = (
        f"transform(ranges, r -> sequence(r.page, (r.at + r.length) DIV {_PAGE_SIZE}))"
    )
    requests = (
        candidates.groupBy(
            col("doc_id").alias("reader"), col("source_id").alias("doc_id")
        )
        .agg(collect_list(requested_range).alias("ranges"))
        .selectExpr(
            "*", f"array_sort(array_distinct(flatten({page_numbers_sql}))) AS numbers"
        )
    )
    pages = regexp_extract_all("text", lit(rf"(?:\S++\s*+){{1,{_PAGE_SIZE}}}+"), 0)
    source_pages = evaluate_once(sources, "pages", pages).select("doc_id", "pages")
    return join_on(requests, source_pages, ["doc_id"]).selectExpr(
        "reader AS doc_id",
        f"""struct(
            doc_id AS source_id,
            array_join(transform(numbers, n -> get(pages, int(n))), '') AS text,
            transform(ranges, r -> struct(
                r.start,
                (array_position(numbers, r.page) - 1 - r.page) * {_PAGE_SIZE} + r.at AS at,
                r.length
            )) AS ranges
        ) AS excerpt""",
    )


def _resolve_spans(findings: DataFrame, search: PassageSearch) -> DataFrame:
    """Union the verified spans with exact matches from a second pass over unresolved segments."""
    key_cols = ["doc_id", "text_hash"]
    segments = findings.select(*key_cols, inline("open"))
    earliest_sources = segments.groupBy("print").agg(F.min("doc_id").alias("source_id"))
    window_spec = Window.partitionBy(*key_cols, "source_id").orderBy("start")
    exact_matches = (
        join_on(segments.where("intact"), earliest_sources, ["print"])
        .where("source_id < doc_id")
        .withColumn("run", col("start") - dense_rank().over(window_spec))
        .groupBy(*key_cols, "source_id", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + search.min_words).alias("stop"),
        )
        .drop("run")
    )
    return findings.select(*key_cols, inline("spans")).unionByName(exact_matches)


def _merge_spans_by_source(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans that share a text and source."""
    partition_cols = ["doc_id", "text_hash", "source_id"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("start") > prev_max_stop)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )
