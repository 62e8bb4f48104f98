"""Read Parquet files whose schemas may differ.

With a single schema for all files, Spark reads missing columns as null and fails on type
mismatches. The executors therefore read every footer first, and files are then grouped by schema.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, explode, lit, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.dates import to_utc_timestamp_ntz
from tillbook.functions.text import column
from tillbook.sources.storage import Location
from tillbook.workers import open_file, ship_library

_NOT_PARQUET = b""


def read_grouped_by_schema(
    places: Sequence[Location], **options: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Return two DataFrames per distinct schema in ``places``: the rows and each file's ``path``.

    Non-Parquet files yield no columns or rows. ``options`` are passed to the Spark reader. Only
    paths and schema metadata are collected to the driver, as when planning any scan.
    """
    spark = places[0].spark
    ship_library(spark.sparkContext)

    def list_files(paths: list[str]) -> DataFrame:
        return spark.read.load(paths, "binaryFile", **options).drop("content")

    root_paths = [location.path for location in places]
    paths_by_schema = defaultdict(list)
    files_df = list_files(root_paths).select("path")
    footers_df = files_df.mapInArrow(
        _read_footers, "path string, layout binary, awkward binary"
    )
    # Spark lists zero-byte files but skips them during the scan.
    unscanned_files = {
        _normalize_path(unquote(uri)): uri for uri in files_df.inputFiles()
    }
    for path, schema_hash, serialized_schema in sorted(footers_df.collect()):
        unscanned_files.pop(_normalize_path(path), None)
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        paths_by_schema[
            path if schema_hash is None else bytes(schema_hash),
            bytes(serialized_schema or b""),
        ].append(escaped_path)
    groups = []
    for (schema_hash, serialized_schema), group_paths in paths_by_schema.items():
        paths = root_paths if len(paths_by_schema) == 1 else group_paths
        is_parquet = schema_hash != _NOT_PARQUET
        df = (
            _read(spark, paths, serialized_schema, options)
            if is_parquet
            else spark.range(0).select()
        )
        groups.append((df, list_files(paths)))
    if unscanned_files:
        paths = explode(lit(list(unscanned_files.values()))).alias("path")
        groups.append((spark.range(0).select(), spark.range(1).select(paths)))
    return groups


def _normalize_path(path: str) -> str:
    return path.replace(":///", ":/", 1)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema_hashes, serialized_schemas = zip(
            *map(_read_footer, batch["path"].to_pylist()), strict=True
        )
        batch = batch.append_column("layout", pa.array(schema_hashes, pa.binary()))
        yield batch.append_column("awkward", pa.array(serialized_schemas, pa.binary()))


def _read_footer(path: str) -> tuple[bytes | None, bytes | None]:
    """Return the file's schema hash, plus the serialized schema if Spark cannot infer its types.

    Both are None if Arrow cannot open the file, which leaves Spark to try reading it directly.
    """
    try:
        file = open_file(path)
    except (OSError, pa.ArrowException):
        return None, None
    with file:
        try:
            footer = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
        except pa.ArrowInvalid:
            return _NOT_PARQUET, None
        schema_hash = sha256(repr(list(footer.schema)).encode()).digest()
        schema = footer.schema_arrow
    if any(map(_is_unsupported_type, schema.types)):
        return schema_hash, schema.remove_metadata().serialize().to_pybytes()
    return schema_hash, None


def _is_unsupported_type(kind: pa.DataType) -> bool:
    return pa.types.is_time(kind) or (pa.types.is_timestamp(kind) and kind.unit == "ns")


def _read(
    spark: SparkSession, paths: list[str], serialized_schema: bytes, options: dict
) -> DataFrame:
    """Read Parquet files, converting the types that Spark does not support.

    Nanosecond timestamps, as written by pandas, are truncated to microseconds. Time-of-day values
    are read as integers.
    """
    if not serialized_schema:
        return spark.read.load(paths, "parquet", **options)
    fields, timestamp_columns = [], {}
    for field in pa.ipc.read_schema(pa.py_buffer(serialized_schema)):
        if _is_unsupported_type(field.type):
            if pa.types.is_timestamp(field.type):
                timestamp = timestamp_micros(
                    call_function("div", column(field.name), lit(1000))
                )
                timestamp_columns[field.name] = (
                    timestamp if field.type.tz else to_utc_timestamp_ntz(timestamp)
                )
            field = field.with_type(
                pa.int64() if field.type.bit_width == 64 else pa.int32()
            )
        fields.append(field)
    schema = from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
    return spark.read.load(paths, "parquet", schema, **options).withColumns(
        timestamp_columns
    )
