"""Exact deduplication by exchanging Golomb-coded fingerprints.

Based on Sanders, Schlag and Mueller, "Communication efficient algorithms for fundamental big data
problems" (2013). Most texts are unique, and proving that takes only a few bytes per text:

1. Each partition sorts and deduplicates short fingerprints of its texts, splits them by range and
   sends them to each range's owner as Golomb-coded deltas.
2. Each owner replies to each message with a bitmap of the fingerprints also seen in other messages.
3. Only the flagged rows (duplicate candidates) are grouped by text and compared byte by byte.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.llm import golomb
from tillbook.llm.tables import (
    WHITESPACE,
    join_on,
    pack,
    materialize_for_join,
    split_by_id,
    text_or_empty,
    unpack,
)
from tillbook.llm.tasks import prepare_session
from tillbook.operators.frames import get_shuffle_partitions
from tillbook.session import materialize, materialized

ROWS_PER_SENDER = 2**20
FINGERPRINTS_PER_OWNER = 2**21

# Only owner and code are shuffled to the owners. doc_ids has one id per encoded fingerprint, and
# local_copies has the ids of rows that share a fingerprint within the sender.
_MESSAGE_SCHEMA = (
    "owner long, code binary, doc_ids array<long>, local_copies array<long>"
)
_REPLY_SCHEMA = "message long, bitmap array<long>"


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    spare_bits: int = 10,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows are duplicates if their texts are identical after ``normalise``. Exactly one row per group
    is kept: the one with the most code points in its original text, with ties broken by smallest
    ``doc_id`` (nulls last). This also applies to fully identical rows, which all count towards
    ``group_size``. Null, empty and (by default) blank texts form one group.

    At most one unique text in ``2**spare_bits`` is a false positive that needs verification. The
    setting never affects results.
    """
    text = text_or_empty()
    packed = pack(docs, doc_id=col("doc_id"))
    hashes = docs.select(
        col("doc_id").cast("long"), xxhash64(normalise(text)).alias("hash")
    )
    with materialized(hashes) as materialized_hashes:
        candidates, unique = split_by_id(
            packed, find_candidate_ids(materialized_hashes, spare_bits)
        )
    marked_unique = unpack(
        unique, keep_id=col("doc_id"), group_size=lit(1).cast("long"), kept=lit(True)
    )
    return marked_unique.union(_verify_candidates(candidates, normalise))


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns."""
    marked = mark_exact_duplicates(
        pack(docs, doc_id=col("doc_id"), text=col("text")), **options
    )
    return unpack(marked.where("kept"))


def find_candidate_ids(hashes: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ``doc_id`` of each row that shares its ``hash`` prefix with another row."""
    prepare_session(hashes.sparkSession)
    num_rows = hashes.count()
    num_bits = min(max(num_rows.bit_length() + spare_bits, 1), 62)
    num_owners = max(
        get_shuffle_partitions(hashes), math.ceil(num_rows / FINGERPRINTS_PER_OWNER)
    )
    fingerprints = hashes.select(
        "doc_id", shiftrightunsigned("hash", 64 - num_bits).alias("print")
    )
    messages = materialize(
        fingerprints.mapInArrow(
            partial(_encode_fingerprint_batches, span=2**num_bits // num_owners + 1),
            _MESSAGE_SCHEMA,
        ).withColumn("message", monotonically_increasing_id())
    )
    messages_by_owner = messages.select("owner", "message", "code").groupBy("owner")
    replies = materialize_for_join(
        messages_by_owner.applyInArrow(_build_collision_bitmaps, _REPLY_SCHEMA)
    )
    colliding_ids = expr(
        "filter(doc_ids, (id, i) -> bit_get(bitmap[shiftright(i, 6)], i & 63) = 1)"
    )
    return messages.join(replies, "message").select(
        explode(array_union(colliding_ids, "local_copies")).alias("doc_id")
    )


def _encode_fingerprint_batches(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_SENDER:
            yield _build_messages(pa.concat_batches(buffer), span)
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_messages(pa.concat_batches(buffer), span)


def _build_messages(batch: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Build one message per owner in the batch. Each owns a range of ``span`` fingerprints."""
    batch = batch.sort_by("print")
    fingerprints = batch["print"].to_numpy()
    distinct, first_indices, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    duplicate_indices = np.flatnonzero(np.repeat(counts > 1, counts))
    owners = np.unique(distinct // span)
    bounds = np.append(owners, owners[-1] + 1) * span

    def group_ids_by_owner(indices: np.ndarray) -> pa.ListArray:
        offsets = np.searchsorted(fingerprints[indices], bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, batch["doc_id"].take(indices))

    buckets = np.split(distinct % span, np.searchsorted(distinct, bounds[1:-1]))
    return pa.record_batch(
        {
            "owner": owners,
            "code": [golomb.encode(bucket) for bucket in buckets],
            "doc_ids": group_ids_by_owner(first_indices),
            "local_copies": group_ids_by_owner(duplicate_indices),
        }
    )


def _build_collision_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each of an owner's messages, flagging fingerprints shared with another."""
    buckets = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(buckets), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(bucket) for bucket in buckets])[:-1]
    )
    padded_masks = [np.pad(mask, (0, -len(mask) % 64)) for mask in masks]
    bitmaps = [
        np.packbits(bits, bitorder="little").view("<i8") for bits in padded_masks
    ]
    return pa.table({"message": messages["message"], "bitmap": bitmaps})


def _verify_candidates(
    candidates: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Group candidates by normalised text, with map-side aggregation, and mark the row to keep."""
    numbered = materialize(
        candidates.withColumn("row_no", monotonically_increasing_id())
    )
    text = text_or_empty("row.text")
    keyed = numbered.withColumn("content", normalise(text))
    sort_key = struct(
        -length(text), isnull("doc_id"), "doc_id", xxhash64(text), "row_no"
    )
    groups = keyed.groupBy("content").agg(
        F.min(sort_key).alias("winner"), count("*").alias("group_size")
    )
    return unpack(
        join_on(keyed, groups, ["content"]),
        keep_id=col("winner.doc_id"),
        group_size=col("group_size"),
        kept=col("row_no") == col("winner.row_no"),
    )
