"""Column repairs for staged rows. Valid and unrepairable values are left unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import parse_amount
from tillbook.functions.repairs import (
    repair_amount,
    repair_city,
    repair_date,
    repair_id,
)
from tillbook.operators.frames import evaluate_once

type Mend = Callable[[DataFrame], DataFrame]


def _repair_column(staged: DataFrame, name: str, repaired: Column) -> DataFrame:
    df = evaluate_once(staged, "mended", coalesce(repaired, name))
    return df.withColumn(name, col("mended")).drop("mended")


def mend_ids(staged: DataFrame) -> DataFrame:
    """Trim and uppercase receipt ids so that resent records are detected as duplicates."""
    return _repair_column(staged, "id_transaccion", repair_id(col("id_transaccion")))


def mend_cities(staged: DataFrame) -> DataFrame:
    """Normalize city names that differ from an allowed spelling only in case or padding."""
    return _repair_column(staged, "ciudad", repair_city(col("ciudad")))


def mend_amounts(staged: DataFrame) -> DataFrame:
    """Normalize amounts that fail to parse due to a currency symbol, decimal comma or separators."""
    raw_amount = col("monto_original")
    repaired = repair_amount(raw_amount, col("moneda_origen"))
    return _repair_column(
        staged, "monto_original", when(parse_amount(raw_amount).isNull(), repaired)
    )


def mend_days(staged: DataFrame) -> DataFrame:
    """Convert sale dates in other formats to yyyy-MM-dd so that the sales count towards revenue."""
    raw_date = col("fecha_transaccion")
    repaired = repair_date(raw_date).cast("string")
    return _repair_column(
        staged, "fecha_transaccion", when(parse_day(raw_date).isNull(), repaired)
    )


COLUMN_REPAIRS = {
    "ids": mend_ids,
    "cities": mend_cities,
    "amounts": mend_amounts,
    "days": mend_days,
}
