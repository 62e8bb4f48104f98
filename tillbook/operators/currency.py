"""Exchange rate lookups and conversion of sales to USD."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
)

from tillbook.functions.dates import date_literal
from tillbook.functions.numbers import round_to_mills
from tillbook.functions.reuse import built_once
from tillbook.operators.frames import materialize_lookup, assert_rows

_MISSING_RATE_MESSAGE = "no exchange rate for currency "


class MissingRate(LookupError):
    """Raised when a sale that must be converted has no exchange rate for its currency."""

    def __init__(self, currency: str):
        super().__init__(_MISSING_RATE_MESSAGE + currency)


def _deduplicate_rates(rate_lines: DataFrame, *version_cols: str) -> DataFrame:
    """Keep the last line per currency and file version, since corrections are appended."""
    return rate_lines.groupBy(
        col("codigo_moneda").alias("moneda_origen"), *version_cols
    ).agg(max_by("factor_usd", "line_no").alias("factor_usd"))


def current_rates(rate_lines: DataFrame) -> DataFrame:
    """Build a lookup of one ``factor_usd`` per ``moneda_origen`` from the lines of a rate file."""
    return materialize_lookup(_deduplicate_rates(rate_lines))


def historic_rates(versions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the effective rate per ``moneda_origen`` and ``proc_date`` in the inclusive range.

    ``versions`` holds snapshots of the rate file, each with its ``valid_from``. If a snapshot omits
    a currency, the previous rate carries forward. Exploding to one row per day turns the as-of
    lookup into an equi-join.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("moneda_origen").orderBy("valid_from")
    )
    periods = _deduplicate_rates(versions, "valid_from").select(
        "*",
        greatest("valid_from", date_literal(start_date)).alias("first_day"),
        least(date_sub(next_valid_from, 1), date_literal(end_date)).alias("last_day"),
    )
    daily_rates = periods.where("first_day <= last_day").select(
        "moneda_origen",
        explode(sequence("first_day", "last_day")).alias("proc_date"),
        col("valid_from").alias("rate_date"),
        "factor_usd",
    )
    return materialize_lookup(daily_rates)


def attach_rate(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join sales to current or historic rates; ``factor_usd`` is null for unmatched sales."""
    join_keys = [
        name for name in ("moneda_origen", "proc_date") if name in rates.columns
    ]
    return sales.join(rates, join_keys, "left")


def unrated_currency(sales: DataFrame, rates: DataFrame) -> str | None:
    """Return the first currency, in sort order, among sales with no rate, or None if all match."""
    unmatched = attach_rate(sales, rates).where("factor_usd IS NULL")
    return unmatched.agg(F.min("moneda_origen")).first()[0]


@built_once
def usd_amount() -> Column:
    """Return the USD amount expression for a valid sale already joined to its rate."""
    return round_to_mills(col("monto_original") * col("factor_usd"))


def convert_to_usd(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the Gold columns ``monto_usd`` and ``fecha_compras`` to valid sales.

    A sale without a rate fails the job rather than being silently omitted from totals.
    """
    error_message = concat(lit(_MISSING_RATE_MESSAGE), "moneda_origen")
    is_covered = isnotnull("factor_usd") | isnull("monto_original")
    sales_with_rates = assert_rows(attach_rate(sales, rates), is_covered, error_message)
    return sales_with_rates.select(
        "*",
        usd_amount().alias("monto_usd"),
        col("fecha_transaccion").alias("fecha_compras"),
    )
