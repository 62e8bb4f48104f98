"""Group many small records extracted from texts by key, without one Spark row per record.

A packed row stores the records for one ``bucket`` as a single binary value. Spark shuffles and
groups the packed rows. The number of buckets scales with the input, so their size stays constant.

Most bytes of ids, positions and counts are constant within a batch of records. Each payload
therefore starts with a header: a mask of the bytes that vary and the values of those that do not.
The varying bytes follow in columnar order, which also compresses better.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.tables import join_on
from tillbook.llm.words import Ragged, mix64, lengths_to_offsets
from tillbook.session import materialized

Records = dict[str, np.ndarray]
Layout = dict[str, type]

_PACKED_RECORDS_SCHEMA = "bucket int, records binary"
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_RECORDS_PER_BATCH = 2**19
# A key is hot if its record count in a batch exceeds both this and the average per bucket.
_HOT_KEY_FLOOR = 4
# Sentinel bucket for records with hot keys. It is never shuffled into a single group.
_HOT_KEY_MARKER = -1


@dataclass(frozen=True)
class BucketedRecords:
    """Serializes records with the given ``layout`` and hash-partitions them into ``buckets``."""

    layout: Layout
    buckets: int

    def deal(self, records: Records, keys: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records by 64-bit key into one packed row per non-empty bucket."""
        buckets = (mix64(keys.view(np.uint64)) >> 32) * self.buckets >> 32
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        counts = np.bincount(buckets.view(np.int64))
        return self.wrap(records, order, np.flatnonzero(counts), counts[counts > 0])

    def wrap(
        self,
        records: Records,
        rows: np.ndarray,
        buckets: Sequence[int],
        counts: Sequence[int],
    ) -> pa.RecordBatch:
        """Serialize the selected ``rows`` in order, packing ``counts[i]`` into ``buckets[i]``."""
        fields = self.layout.items()
        columns = [
            records[name].astype(dtype, copy=False)[rows] for name, dtype in fields
        ]
        and_bytes, or_bytes = (
            np.concatenate(
                [op.reduce(column, keepdims=True).view(np.uint8) for column in columns]
            )
            for op in (np.bitwise_and, np.bitwise_or)
        )
        # Always store the first byte, so the record count can be derived from the payload size.
        is_varying = np.append(True, and_bytes[1:] != or_bytes[1:])
        header = is_varying.tobytes() + and_bytes.tobytes()
        body = np.array(list(compress(_byte_columns(columns), is_varying)))
        bounds = pairwise(lengths_to_offsets(counts).tolist())
        # A strided array is serialized byte by byte, which is slower than copying it first.
        payloads = [
            header + body[:, start:stop].copy().tobytes() for start, stop in bounds
        ]
        values = pa.array(payloads, pa.binary())
        return pa.record_batch(
            {"bucket": pa.array(buckets, pa.int32()), "records": values}
        )

    def unwrap(self, packed: pa.Table | pa.RecordBatch) -> Records:
        """Deserialize and concatenate the records of all packed rows."""
        record_size = sum(np.dtype(dtype).itemsize for dtype in self.layout.values())
        payloads = [
            np.frombuffer(payload, np.uint8)
            for payload in packed["records"].to_pylist()
        ]
        headers = np.array(
            [payload[: 2 * record_size] for payload in payloads], np.uint8
        ).reshape(-1, 2, record_size)
        is_used = headers.any(axis=(0, 1))
        is_varying = headers[:, 0, is_used] > 0
        constants = headers[:, 1, is_used]
        counts = (
            np.fromiter(map(len, payloads), np.int64) - 2 * record_size
        ) // is_varying.sum(axis=1)
        body = np.repeat(constants.T, counts, axis=1)
        bounds = pairwise(lengths_to_offsets(counts).tolist())
        for payload, mask, (start, stop) in zip(
            payloads, is_varying, bounds, strict=True
        ):
            body[mask, start:stop] = payload[2 * record_size :].reshape(
                -1, stop - start
            )
        records = {
            name: np.zeros(counts.sum(), dtype) for name, dtype in self.layout.items()
        }
        for byte_column, decoded in zip(
            compress(_byte_columns(records.values()), is_used), body, strict=True
        ):
            byte_column[:] = decoded
        return records

    def rows(self, packed: DataFrame) -> DataFrame:
        """Expand packed rows into one row per record."""
        schema = pa.schema(
            {name: pa.from_numpy_dtype(dtype) for name, dtype in self.layout.items()}
        )
        return self.per_batch(packed, pa.record_batch, from_arrow_schema(schema))

    def per_batch(
        self,
        packed: DataFrame,
        func: Callable[[Records], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to the records of each Arrow batch, without a shuffle."""
        return packed.select("records").mapInArrow(
            lambda batches: (func(self.unwrap(batch)) for batch in batches), schema
        )

    def per_bucket(
        self,
        packed: DataFrame,
        func: Callable[[Records], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Group by bucket and apply ``func`` to the records of each group."""

        def process_bucket(bucket: pa.Table) -> pa.Table:
            pa.default_memory_pool().release_unused()
            return func(self.unwrap(bucket))

        return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


def _byte_columns(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return a view of each byte position of each column."""
    return [
        byte
        for column in columns
        for byte in column.view(np.uint8).reshape(-1, column.itemsize).T
    ]


def estimate_bucket_count(text_bytes: int) -> int:
    """Return a bucket count that keeps buckets small, assuming about one record per word."""
    return text_bytes // _TEXT_BYTES_PER_BUCKET + 1


@dataclass(frozen=True)
class SharedKeyFinder:
    """Finds records whose ``key`` occurs in multiple documents.

    Each record must have a ``doc_id`` and a position ``at``. Matches are enriched with the
    ``firsts`` columns of their key's earliest record, as ``source_<name>``, and the per-key total
    of each of ``sums``. ``finish`` maps the enriched records to the result. With
    ``keeps_unshared``, records whose key occurs in only one document are included too.
    """

    layout: Layout
    firsts: Sequence[str]
    sums: dict[str, Callable[[Records], np.ndarray]]
    finish: Callable[[Records], Records]
    result: BucketedRecords
    keeps_unshared: bool = False

    @contextmanager
    def among(
        self,
        rows: DataFrame,
        extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    ) -> Iterator[DataFrame]:
        """Yield packed results, bucketed by document and materialized until the context exits."""
        packed = rows.mapInArrow(
            lambda batches: map(
                self._by_key, _coalesce_batches(extract_records(batches))
            ),
            _PACKED_RECORDS_SCHEMA,
        )
        summaries = self._sent.per_bucket(
            packed, self._summarised, f"{_PACKED_RECORDS_SCHEMA}, hot binary"
        )
        with materialized(summaries) as persisted:
            regular_results = persisted.where(col("bucket") != _HOT_KEY_MARKER).drop(
                "hot"
            )
            hot = persisted.where(col("bucket") == _HOT_KEY_MARKER).select(
                col("hot").alias("records")
            )
            if hot.isEmpty():
                yield regular_results
                return
            with materialized(self._joined(self._hot.rows(hot))) as hot_results:
                yield regular_results.union(hot_results)

    @property
    def _sent(self) -> BucketedRecords:
        return BucketedRecords({**self.layout, "hot": np.bool_}, self.result.buckets)

    @property
    def _hot(self) -> BucketedRecords:
        return BucketedRecords(
            self.layout | dict.fromkeys(self.sums, np.int64), self.result.buckets
        )

    def _by_key(self, records: Records) -> pa.RecordBatch:
        """Partition records by key, salting hot keys to spread them across buckets.

        One record per hot key stays unsalted to flag the key as hot in its original bucket.
        """
        keys = records["key"].copy()
        sorted_keys = np.sort(keys)
        threshold = max(_HOT_KEY_FLOOR, len(keys) // self.result.buckets)
        is_hot = np.isin(
            keys,
            np.unique(
                sorted_keys[threshold:][
                    sorted_keys[threshold:] == sorted_keys[:-threshold]
                ]
            ),
        )
        hot_rows = np.flatnonzero(is_hot)
        salted_rows = np.delete(
            hot_rows, np.unique(keys[hot_rows], return_index=True)[1]
        )
        keys[salted_rows] += salted_rows
        return self._sent.deal(records | {"hot": is_hot}, keys)

    def _summarised(self, records: Records) -> pa.Table:
        """Aggregate keys fully contained in this bucket and pass hot-key records through."""
        (group_ids, n_groups), doc_ids = (
            _factorize_keys(records["key"]),
            records["doc_id"],
        )
        records = records | {name: func(records) for name, func in self.sums.items()}
        is_later_doc = doc_ids > _min_by_group(group_ids, n_groups, doc_ids)[group_ids]
        is_hot, is_shared = (
            np.bincount(group_ids[mask], minlength=n_groups).astype(bool)[group_ids]
            for mask in (records["hot"], is_later_doc)
        )
        rows = np.flatnonzero((is_shared | self.keeps_unshared) & ~is_hot)
        # Cluster records by key so that their repeated values compress well.
        rows = np.sort((group_ids[rows] << 32) + rows) & (2**32 - 1)
        selected, group_ids = {
            name: column[rows] for name, column in records.items()
        }, group_ids[rows]
        positions = np.where(is_later_doc[rows], 2**31 - 1, selected["at"]).astype(
            np.int64
        )
        earliest = _min_by_group(
            group_ids, n_groups, (positions << 32) + np.arange(len(rows))
        )[group_ids] & (2**32 - 1)
        selected |= {f"source_{name}": selected[name][earliest] for name in self.firsts}
        for name in self.sums:
            totals = np.zeros(n_groups, np.int64)
            np.add.at(totals, group_ids, selected[name].astype(np.int64))
            selected[name] = totals[group_ids]
        hot_batch = self._hot.wrap(records, is_hot, [_HOT_KEY_MARKER], [is_hot.sum()])
        hot_batch = hot_batch.rename_columns(["bucket", "hot"])
        tables = map(
            pa.table,
            (self._by_document(selected), hot_batch if is_hot.any() else hot_batch[:0]),
        )
        return pa.concat_tables(tables, promote_options="default")

    def _joined(self, hot: DataFrame) -> DataFrame:
        """Compute hot-key results with an aggregation and a join that Spark can split up."""
        sums = [F.sum(name).alias(name) for name in self.sums]
        first_record = F.min(
            struct(*dict.fromkeys(["doc_id", "at", *self.firsts]))
        ).alias("first")
        source_exprs = [f"first.{name} AS source_{name}" for name in self.firsts]
        key_aggregates = (
            hot.groupBy("key")
            .agg(first_record, F.max("doc_id").alias("last_id"), *sums)
            .where(expr("first.doc_id < last_id") | lit(self.keeps_unshared))
            .selectExpr("key", *source_exprs, *self.sums)
        )
        return join_on(hot.drop(*self.sums), key_aggregates, ["key"]).mapInArrow(
            lambda batches: map(
                self._by_document, _coalesce_batches(map(_batch_to_records, batches))
            ),
            _PACKED_RECORDS_SCHEMA,
        )

    def _by_document(self, records: Records) -> pa.RecordBatch:
        output = self.finish(records)
        return self.result.deal(output, output["doc_id"])


def _batch_to_records(batch: pa.RecordBatch) -> Records:
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }


def _coalesce_batches(batches: Iterable[Records]) -> Iterator[Records]:
    """Merge small batches so that packed rows are large enough to amortize per-row overhead."""

    def concat_buffer() -> Records:
        return {
            name: np.concatenate([batch[name] for batch in buffer])
            for name in buffer[0]
        }

    buffer, n_records = [], 0
    for batch in batches:
        buffer.append(batch)
        n_records += len(batch["key"])
        if n_records >= _RECORDS_PER_BATCH:
            yield concat_buffer()
            buffer, n_records = [], 0
    if n_records:
        yield concat_buffer()


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a dense group id for each key, and the number of distinct keys."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _min_by_group(group_ids: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    min_values = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values
