"""Read delivered files with lineage columns that identify the source of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from tillbook.branches import Branch
from tillbook.functions.numbers import value_as_text
from tillbook.operators.frames import union_all
from tillbook.schemas import Schema
from tillbook.sources.parquet_files import read_grouped_by_schema
from tillbook.sources.storage import Location
from tillbook.sources.tables import create_empty_df
from tillbook.sources.text_files import read_lines


class WrongLayout(ValueError):
    """A delivered Parquet file is missing fields that its feed requires."""


def get_record_schema(branch: Branch) -> Schema:
    """Return the feed's raw record schema: a text line, or the typed fields of a Parquet row."""
    if branch.file_format == "parquet":
        return dict(
            zip(branch.fields, ("string", "string", "double", "string"), strict=True)
        )
    return {"raw_line": "string"}


def read_raw_records(
    branch: Branch,
    locations: Sequence[Location],
    base: Location | None = None,
    placed: bool = False,
) -> DataFrame:
    """Read raw records from ``locations``, with ``file_id`` (the path) and a 1-based ``line_no``.

    Date partitions under ``base`` add ``proc_date``. See ``read_lines`` for ``placed`` and line
    numbering in text files. CSV is always read with ``placed`` so its header can be identified.
    """
    options = {"basePath": base.path} if base else {}
    if branch.file_format == "parquet":
        return _read_parquet_records(branch, locations, options)
    return read_lines(
        locations, placed=placed or branch.file_format == "csv", **options
    )


def _read_parquet_records(
    branch: Branch, locations: Sequence[Location], options: dict
) -> DataFrame:
    """Read Parquet records, casting a field to string if it has an unexpected type in any file.

    A file with missing fields yields one row instead of its records, with the error in ``fault``.
    """
    partition_schema = {"proc_date": "date"} if options else {}
    expected_schema = get_record_schema(branch)
    valid_dfs = []
    output_dfs = []
    for records_df, files_df in read_grouped_by_schema(locations, **options):
        if missing_fields := [
            name for name in expected_schema if name not in records_df.columns
        ]:
            error_message = lit(f"lacks the fields {', '.join(missing_fields)}").alias(
                "fault"
            )
            proc_date = regexp_extract("path", r".*/proc_date=([^/]+)/", 1).try_cast(
                "date"
            )
            files_df = files_df.withColumn("proc_date", proc_date)
            output_dfs.append(
                files_df.select(
                    *partition_schema, col("path").alias("file_id"), error_message
                )
            )
        else:
            valid_dfs.append(records_df)
    mismatched_fields = {
        name
        for df in valid_dfs
        for name, data_type in df.dtypes
        if expected_schema.get(name, data_type) != data_type
    }
    lineage_exprs = (
        "_metadata.file_path AS file_id",
        "_metadata.row_index + 1 AS line_no",
    )
    for records_df in valid_dfs:
        column_types = dict(records_df.dtypes)
        string_casts = {
            name: value_as_text(col(name), column_types[name])
            for name in mismatched_fields
        }
        output_dfs.append(
            records_df.selectExpr(
                *partition_schema, *lineage_exprs, *expected_schema
            ).withColumns(string_casts)
        )
    output_schema = {
        **partition_schema,
        "file_id": "string",
        "line_no": "bigint",
        **expected_schema,
    }
    empty_df = create_empty_df(
        locations[0].spark, output_schema | dict.fromkeys(mismatched_fields, "string")
    )
    return union_all([empty_df, *output_dfs], fill_missing=True)
