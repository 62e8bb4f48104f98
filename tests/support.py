"""Helpers for building test DataFrames and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas

DAY = date(2026, 6, 10)
RATE_LINES = [
    (2, "CLP", "Chile", 0.0011),
    (3, "PEN", "Peru", 0.27),
    (4, "ARS", "Argentina", 0.001),
    (5, "pen", None, 0.31),
    (9, " X", 'a "b",\nc', 2.0),
]
STAGED_SCHEMA = {"proc_date": "date", **schemas.STAGING}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


class Sale(NamedTuple):
    """A staging row with valid default values."""

    id: str | None = "A-1"
    amount: str = "1000"
    city: str | None = "Buenos Aires"
    currency: str = "ARS"
    sold: str | None = "2026-06-10"
    proc_date: date = DAY
    ingested: str = "2026-06-10T05:00:00+00:00"

    @property
    def row(self) -> tuple:
        values = (
            self.id,
            self.city,
            self.amount,
            self.currency,
            self.sold,
            self.ingested,
        )
        return (self.proc_date, *values)


def create_arrow_table(rows, schema) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def staged(spark, sales) -> DataFrame:
    return create_df(spark, [sale.row for sale in sales], STAGED_SCHEMA)


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    """Sort by non-float values first, so floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in floats
    ]


def collect_sorted_rows(data, *columns) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    if isinstance(data, pa.Table):
        data = zip(*[column.to_pylist() for column in data.columns], strict=True)
    return sorted((tuple(map(_plain, row)) for row in data), key=_row_sort_key)


def _values_equal(a, b, tolerance) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(statement).to_arrow_table()


def data_files(folder) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    root = Path(folder.path)
    paths = [path.relative_to(root) for path in root.rglob("*") if path.is_file()]
    return {
        str(path): (root / path).stat().st_mtime_ns
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    }


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
