"""Read files with schema inference, to explore them before a schema is defined."""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lower,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import parse_amount, value_as_text
from tillbook.functions.text import column
from tillbook.operators.frames import union_all
from tillbook.session import materialize
from tillbook.sources.cells import csv_cells, json_cells
from tillbook.sources.parquet_files import read_grouped_by_schema
from tillbook.sources.storage import Location

# Files with more distinct column names are rejected; ``describe_cells`` has no such limit.
MAX_COLUMNS = 2_000

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


def read_inferred(
    file: Location, file_format: str | None = None, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet, taking the format from the file extension by default.

    Folders are read recursively. The result has the union of all files' columns, null where a
    file lacks one, each with a type that fits all its values. Malformed lines are dropped.
    Invalid dates in ``date_columns`` become null.
    """
    # Use a separate, case-sensitive session so keys like "total" and "Total" stay distinct columns.
    session = file.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    df = _READERS[_resolve_format(file, file_format)](Location(session, file.path))
    date_casts = {
        name: column(name).try_cast("date").alias(name) for name in date_columns
    }
    return df.select(*[date_casts.get(name, column(name)) for name in df.columns])


def count_malformed_lines(file: Location, file_format: str | None = None) -> int:
    """Count the lines that ``read_inferred`` drops: JSON lines that are not a valid object."""
    if _resolve_format(file, file_format) != "json":
        return 0
    return json_cells(file, **_RECURSIVE_READ_OPTIONS).where("cells IS NULL").count()


def _resolve_format(file: Location, file_format: str | None) -> str:
    file_format = file_format or PurePosixPath(file.path).suffix.lstrip(".")
    if file_format not in _READERS:
        raise ValueError(
            f"the format of {file.path} must be one of: {', '.join(_READERS)}"
        )
    return file_format


def _build_candidate_casts(text: Column) -> dict[str, Column]:
    """Cast ``text`` to each candidate CSV column type, narrowest first. Failed casts are null."""
    return {
        "int": text.try_cast("int"),
        "bigint": text.try_cast("bigint"),
        "double": parse_amount(text),
        "date": parse_day(text),
        "boolean": when(lower(text).isin("true", "false"), lower(text) == "true"),
        "string": text,
    }


def _read_csv(file: Location) -> DataFrame:
    """Read CSV with inferred types, suffixing repeated names in a header with their position."""
    renamed_cells = expr("""transform(cells, cell -> named_struct(
        'name', if(
            array_position(cells.column_name, cell.column_name) = cell.column_no,
            cell.column_name, concat(cell.column_name, '_', cell.column_no)),
        'value', cell.value))""")
    cells_df = materialize(
        csv_cells(file, **_RECURSIVE_READ_OPTIONS).select(renamed_cells.alias("cells"))
    )
    value = col("value")
    type_checks = [
        (count(cast_value) == count(value)).alias(data_type)
        for data_type, cast_value in _build_candidate_casts(value).items()
    ]
    column_profiles = (
        cells_df.select(posexplode("cells"))
        .groupBy("col.name", "col.value")
        .agg(F.min("pos").alias("position"))
        .groupBy("name")
        .agg(F.min("position").alias("position"), *type_checks)
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_profiles) > MAX_COLUMNS:
        raise ValueError(f"{file.path} has more than {MAX_COLUMNS} different columns")

    def extract_column(name: str, data_type: str) -> Column:
        text = get(F.filter("cells", lambda cell: cell["name"] == name), 0)["value"]
        return _build_candidate_casts(text)[data_type].alias(name)

    candidate_types = list(_build_candidate_casts(value))
    return cells_df.select(
        *[
            extract_column(profile.name, next(t for t in candidate_types if profile[t]))
            for profile in column_profiles
        ]
    )


def _read_json(file: Location) -> DataFrame:
    corrupt_record_column = f"damage_{uuid.uuid4().hex}"
    inferred_df = file.spark.read.load(
        file.path,
        "json",
        columnNameOfCorruptRecord=corrupt_record_column,
        **_RECURSIVE_READ_OPTIONS,
    )
    objects_df = json_cells(file, **_RECURSIVE_READ_OPTIONS).where("cells IS NOT NULL")
    # Spark also infers columns from arrays of objects and from lines with text after an object.
    keys = {
        row[0]
        for row in objects_df.select(explode("cells.column_name")).distinct().collect()
    }
    record = from_json(
        "raw_line", StructType([f for f in inferred_df.schema if f.name in keys])
    )
    return objects_df.select(explode(array(record)).alias("record")).select("record.*")


def _read_parquet(file: Location) -> DataFrame:
    """Read Parquet, widening conflicting types to double if all are numeric, else to string."""
    dfs, types_by_column = [
        df for df, _ in read_grouped_by_schema([file], **_RECURSIVE_READ_OPTIONS)
    ], defaultdict(set)
    for name, data_type in (field for df in dfs for field in df.dtypes):
        types_by_column[name].add(data_type)

    def cast_to_common_type(name: str, data_type: str) -> Column:
        if len(types_by_column[name]) == 1:
            return column(name)
        is_numeric = types_by_column[name] <= {
            "tinyint",
            "smallint",
            "int",
            "bigint",
            "float",
            "double",
        }
        return (
            column(name).cast("double")
            if is_numeric
            else value_as_text(column(name), data_type)
        )

    dfs = [
        df.select(*[cast_to_common_type(*field).alias(field[0]) for field in df.dtypes])
        for df in dfs
    ]
    return union_all(dfs, fill_missing=True) if dfs else file.spark.range(0).drop("id")


_READERS = {"csv": _read_csv, "json": _read_json, "parquet": _read_parquet}
