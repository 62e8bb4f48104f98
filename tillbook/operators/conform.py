"""Conform each branch's raw records to the common all-string staging schema."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    size,
    when,
)

from tillbook.branches import BRANCHES, TEXT_BRANCHES, Branch
from tillbook.functions import csv_lines, json_lines
from tillbook.functions.dates import instant_text
from tillbook.functions.numbers import value_as_text
from tillbook.functions.repairs import repair_csv_line, repair_json_line
from tillbook.functions.reuse import built_once
from tillbook.functions.text import or_missing
from tillbook.operators.frames import evaluate_once, union_all
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.text_files import SPLIT_COLUMNS, with_line_numbers

MISSING_FIELD = "missing_field"


def _lineage_columns(raw: DataFrame) -> list[str]:
    """Return the names of the columns that identify a record's source."""
    split_cols = [name for name in SPLIT_COLUMNS if name in raw.columns]
    return ["proc_date", "file_id", "line_no", "raw_line", *split_cols]


def read_fields(
    branch: Branch, raw: DataFrame, keep_headers: bool = False
) -> DataFrame:
    """Parse each raw record into its lineage columns, four data fields and ``cause``.

    ``cause`` is null for a well-formed record. Otherwise it says why the line is malformed, and
    the fields are undefined. Header lines are dropped, or kept with the cause ``header`` if
    ``keep_headers`` is set. A Parquet file with a missing field yields one malformed line whose
    text names that field.
    """
    if branch.file_format == "csv" and not keep_headers:
        raw = raw.where(~col("line_no").eqNullSafe(1))
    return _FIELD_READERS[branch.file_format](branch, raw)


def _blank_or_cause(cause: str) -> Column:
    return when(col("raw_line").rlike(r"\A[ \t]*+\z"), "blank").otherwise(cause)


def _read_csv_fields(branch: Branch, raw: DataFrame) -> DataFrame:
    tokenized = evaluate_once(raw, "parts", csv_lines.split_fields(col("raw_line")))
    return tokenized.select(*_lineage_columns(raw), *_csv_record_columns(branch))


@built_once
def _csv_record_columns(branch: Branch) -> tuple[Column, ...]:
    """Build the field and ``cause`` expressions for a CSV line already split into ``parts``."""
    parts = col("parts")
    fields = [
        csv_lines.unquote(get(parts, i)).alias(name)
        for i, name in enumerate(branch.fields)
    ]
    cause = (
        when(col("line_no") == 1, "header")
        .when(~is_valid_utf8("raw_line"), "not_utf8")
        .when(size(parts) < len(fields), _blank_or_cause("short_row"))
    )
    return (*fields, cause.alias("cause"))


def _read_json_fields(branch: Branch, raw: DataFrame) -> DataFrame:
    """Parse JSON lines, adding ``amount_type`` because the amount may have any JSON type."""
    plain, parsed, values = _json_parse_columns(branch)
    lines = raw.withColumn("plain", plain).withColumn("parsed", parsed)
    return evaluate_once(lines, "values", values).select(
        *_lineage_columns(raw), *_json_record_columns(branch)
    )


@built_once
def _json_parse_columns(branch: Branch) -> tuple[Column, Column, Column]:
    """Build ``plain`` (regex extraction), ``parsed`` (fallback) and their coalesced ``values``."""
    _, _, amount_key, _ = keys = branch.fields
    line = col("raw_line")
    plain = col("plain")
    parsed = col("parsed")
    return (
        json_lines.extract_plain_values(line, keys, amount_key),
        when(plain.isNull(), json_lines.parse_line(line)),
        coalesce(plain, array(*[json_lines.get_value(parsed, key) for key in keys])),
    )


@built_once
def _json_record_columns(branch: Branch) -> tuple[Column, ...]:
    """Build the field, ``amount_type`` and ``cause`` expressions for a parsed JSON line."""
    id_key, city_key, amount_key, date_key = keys = branch.fields
    string_keys = (id_key, city_key, date_key)
    parsed = col("parsed")
    values = {key: get("values", i) for i, key in enumerate(keys)}
    has_all_keys = reduce(and_, [json_lines.has_key(parsed, key) for key in keys])
    has_valid_types = reduce(
        and_, [json_lines.is_string_or_null(values[key]) for key in string_keys]
    )
    cause = (
        when(~is_valid_utf8("raw_line"), "not_utf8")
        .when(col("plain").isNotNull(), None)
        .when(~json_lines.is_object(parsed), _blank_or_cause("not_object"))
        .when(~has_all_keys, "missing_key")
        .when(~has_valid_types, "wrong_type")
    )
    return (
        *[json_lines.unescape_string(values[key]).alias(key) for key in string_keys],
        json_lines.value_text(values[amount_key]).alias(amount_key),
        json_lines.value_type(values[amount_key]).alias("amount_type"),
        cause.alias("cause"),
    )


def _read_parquet_fields(branch: Branch, raw: DataFrame) -> DataFrame:
    schema_error = col("fault") if "fault" in raw.columns else lit(None).cast("string")
    cause = when(schema_error.isNotNull(), MISSING_FIELD)
    records = raw.withColumns({"raw_line": schema_error, "cause": cause})
    return records.select(*_lineage_columns(raw), *branch.fields, "cause")


_FIELD_READERS = {
    "csv": _read_csv_fields,
    "json": _read_json_fields,
    "parquet": _read_parquet_fields,
}


def conform(branch: Branch, raw: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Parse with ``read_fields``, add the feed name and map the fields to staging string columns.

    The currency comes from the feed, never the city. Values are not trimmed, recased or validated.
    """
    records = read_fields(branch, raw, keep_headers)
    staging_cols = _staging_columns(branch, dict(records.dtypes)[branch.fields[2]])
    return records.select(
        lit(branch.feed).alias("feed"), *_lineage_columns(raw), *staging_cols, "cause"
    )


@built_once
def _staging_columns(branch: Branch, amount_type: str) -> tuple[Column, ...]:
    sale_id, city, amount, sale_date = map(col, branch.fields)
    if branch.file_format == "parquet":
        sale_id, city, sale_date = map(or_missing, (sale_id, city, sale_date))
        amount = value_as_text(amount, amount_type)
    values = (sale_id, city, or_missing(amount), lit(branch.currency), sale_date)
    return tuple(
        value.alias(name) for value, name in zip(values, SALE_COLUMNS, strict=True)
    )


def conform_feeds(
    read_raw: Callable[[Branch], DataFrame],
    branches: Sequence[Branch] = BRANCHES,
    keep_headers: bool = False,
) -> DataFrame:
    """Conform and union the records of the given branches, without deduplicating."""
    feeds = [conform(branch, read_raw(branch), keep_headers) for branch in branches]
    return union_all(feeds, fill_missing=True)


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records.where(col("cause").isNull())


def filter_malformed(records: DataFrame) -> DataFrame:
    """Return the lines that failed to parse."""
    return records.where(col("cause").isNotNull())


def build_quarantine_records(records: DataFrame) -> DataFrame:
    """The malformed lines, with a replacement character for any bytes that are no text.

    For true line numbers, records from files must be placed and have their headers among them.
    """
    lines = with_line_numbers(records, col("cause") != "header")
    return lines.withColumn("raw_line", make_valid_utf8("raw_line"))


def repair_quarantined(quarantined: DataFrame) -> DataFrame:
    """Repair quarantined lines and return conformed records for those that now parse."""

    def repair_branch_lines(branch: Branch) -> DataFrame:
        line = col("raw_line")
        if branch.file_format == "csv":
            repaired = repair_csv_line(line)
        else:
            repaired = repair_json_line(line, branch.fields, id_key=branch.fields[0])
        lines = quarantined.where(col("feed") == branch.feed).where(
            "cause != 'not_utf8'"
        )
        return lines.withColumn("raw_line", repaired).where("raw_line IS NOT NULL")

    return filter_well_formed(conform_feeds(repair_branch_lines, TEXT_BRANCHES))


def add_ingestion_timestamp(
    records: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Select the staging columns and add ``ingestado_at``, one timestamp per run (default: now)."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return records.select(
        "proc_date", *SALE_COLUMNS, instant_text(timestamp).alias("ingestado_at")
    )
