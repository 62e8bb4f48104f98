"""Write pages to compressed WARC files and read WARC files in parallel splits."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.tables import join_on, materialize_for_join, text_or_empty
from tillbook.llm.tasks import DEFAULT_SLICE_SIZE, new_file, prepare_session
from tillbook.llm.warc_format import WarcReader, WarcRecord, gzip_member
from tillbook.operators.frames import spread
from tillbook.session import materialize
from tillbook.sources.storage import Location
from tillbook.workers import open_file

MIN_SPLIT_BYTES, MAX_SPLIT_BYTES = 2**18, 2**26
SPLITS_PER_CORE = 8

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: Location,
    *,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write a record per page (page_id, url, html) to a new folder; return ``file``, ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisit records without a payload. Rows tied on that id
    are all responses and share a record id; null ids sort lowest. Null html becomes an empty
    payload. A missing url becomes ``about:blank``, and spaces and control characters in urls are
    percent-encoded.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    prepare_session(pages_df.sparkSession)
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records_df = join_on(
        hashed_df, materialize_for_join(duplicates_df), ["content"], "left"
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=folder.qualified(), date=date, level=level
    )
    written_df = records_df.withColumn("sha1", unhex(sha1("payload"))).mapInArrow(
        write_partition, "file string, records long"
    )
    manifest_df = materialize(written_df)
    (folder / "_SUCCESS").write_marker()
    return manifest_df


def read_warc(location: Location, split_bytes: int | None = None) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at a location, splitting large files over tasks.

    Columns: file, offset, record_type, record_id, refers_to_record, date, page_id, url and payload.
    Missing fields are null. For HTTP messages, the payload is the raw body. Each record must be a
    separate gzip member, and a corrupt file fails the job. Unless ``split_bytes`` is given, splits
    are sized to keep all cores busy.
    """
    prepare_session(location.spark)
    files_df = location.spark.read.load(
        location.path,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    if split_bytes is None:
        total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
        target_bytes = total_bytes // (
            SPLITS_PER_CORE * location.spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes).cast("long"))
    splits_df = files_df.where("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    read_partition = partial(_read_splits, split_bytes=split_bytes)
    return spread(splits_df).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_payloads(records_df: DataFrame) -> DataFrame:
    """Index records, replacing each payload with ``payload_bytes`` and a SHA-1 ``payload_digest``.

    Revisit records take both values from the response they reference, and its page id as
    ``refers_to``. All three are null if that response is missing from the input.
    """
    payload_stats = {"size": length("payload"), "sha1": sha1("payload")}
    metadata_df = materialize(records_df.withColumns(payload_stats).drop("payload"))
    responses_df = (
        metadata_df.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", "size", "sha1")).alias("response"))
    )
    is_revisit = col("record_type") == "revisit"
    resolved = when(is_revisit, col("response")).otherwise(
        struct("page_id", "size", "sha1")
    )
    return join_on(metadata_df, responses_df, ["refers_to_record"], "left").select(
        "page_id",
        resolved["size"].cast("long").alias("payload_bytes"),
        resolved["sha1"].alias("payload_digest"),
        "record_type",
        when(is_revisit, resolved["page_id"]).alias("refers_to"),
        "url",
        "file",
        "offset",
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
    record_count = 0
    with new_file(f"{folder}/{filename}") as file:
        for batch in chain([first_batch], batches):
            file.write(
                b"".join(
                    _serialize_page(page, date, level) for page in batch.to_pylist()
                )
            )
            record_count += len(batch)
    yield pa.record_batch({"file": [filename], "records": [record_count]})


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{page['content'].hex()}').urn}>"

    is_revisit = page["response_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    header = _HTTP_HEADER % len(page["payload"])
    return gzip_member(
        fields, header if is_revisit else header + page["payload"], level
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["path"]) as file:
            reader = WarcReader(file, split["length"], split["path"])
            for record in reader.records(split["start"], split["start"] + split_bytes):
                rows.append(_record_to_row(record, split["path"]))
                batch_bytes += len(record.block) + record.end - record.offset
                if batch_bytes >= DEFAULT_SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord, path: str) -> dict:
    get_field = record.fields.get
    return {
        "file": path,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
        "date": get_field("warc-date"),
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "url": get_field("warc-target-uri"),
        "payload": record.payload,
    }
