"""Read files of unknown schema as rows of ``cells``: string values paired with column names.

Column names are resolved per file, so a column is not dropped because another file lacks it. Each
cell has ``column_name``, ``column_no`` and ``value`` (null if missing). ``cells`` is null for a
malformed line. Any ``options`` are passed to the Spark reader.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    format_string,
    isnan,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    struct,
    transform,
    when,
)

from tillbook.functions import csv_lines, json_lines
from tillbook.functions.numbers import value_as_text
from tillbook.functions.text import BYTE_ORDER_MARK, column
from tillbook.operators.frames import (
    evaluate_once,
    materialize_lookup,
    skew_join,
    union_all,
)
from tillbook.sources.parquet_files import read_grouped_by_schema
from tillbook.sources.storage import Location
from tillbook.sources.tables import create_empty_df
from tillbook.sources.text_files import read_lines

CELLS_TYPE = "array<struct<column_name: string, column_no: int, value: string>>"


def _build_cell(name: Column, position: Column, value: Column) -> Column:
    return struct(
        name.alias("column_name"), position.alias("column_no"), value.alias("value")
    )


def csv_cells(location: Location, **options: str) -> DataFrame:
    """Read CSV cells, named by the file's header or else ``field_N``. Empty fields become null."""
    lines_df = read_lines([location], placed=True, **options)
    line = make_valid_utf8("raw_line")
    is_header = col("line_no").eqNullSafe(1)

    def parse_fields(text: Column) -> Column:
        unquoted = transform(csv_lines.split_fields(text), csv_lines.unquote)
        return transform(unquoted, lambda field: nullif(field, lit("")))

    column_names = parse_fields(regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")).alias(
        "names"
    )
    headers_df = materialize_lookup(
        lines_df.where(is_header).select("file_id", column_names)
    )
    cells = transform(
        arrays_zip("names", parse_fields(line).alias("values")),
        lambda pair, index: _build_cell(
            coalesce(pair["names"], format_string("field_%d", index + 1)),
            index + 1,
            pair["values"],
        ),
    )
    return skew_join(lines_df.where(~is_header), headers_df, ["file_id"]).withColumn(
        "cells", cells
    )


def json_cells(location: Location, **options: str) -> DataFrame:
    """Read cells from the top-level fields of each line that contains a single JSON object."""
    lines_df = read_lines([location], placed=False, **options)
    parsed = col("parsed")
    cells = transform(
        json_lines.get_entries(parsed),
        lambda entry, index: _build_cell(
            entry["json_key"], index + 1, json_lines.value_text(entry["value"])
        ),
    )
    lines_df = evaluate_once(lines_df, "parsed", json_lines.parse_line(col("raw_line")))
    return lines_df.withColumn("cells", when(json_lines.is_object(parsed), cells))


def parquet_cells(location: Location) -> DataFrame:
    """Read each Parquet file's columns as cells, regardless of type. NaN becomes null."""

    def format_value(name: str, data_type: str) -> Column:
        text = value_as_text(column(name), data_type)
        return (
            when(~isnan(column(name)), text)
            if data_type in ("float", "double")
            else text
        )

    dfs = [create_empty_df(location.spark, {"proc_date": "date", "cells": CELLS_TYPE})]
    for df, files_df in read_grouped_by_schema([location], basePath=location.path):
        partition_columns = files_df.drop("path", "modificationTime", "length").columns
        data_columns = enumerate(df.drop(*partition_columns).dtypes, start=1)
        cells = [
            _build_cell(lit(name), lit(position), format_value(name, data_type))
            for position, (name, data_type) in data_columns
        ]
        dfs.append(df.select(*partition_columns, array(*cells).alias("cells")))
    return union_all(dfs, fill_missing=True)


CELL_READERS: dict[str, Callable[[Location], DataFrame]] = {
    "csv": csv_cells,
    "json": json_cells,
    "parquet": parquet_cells,
}
