"""Build Gold rows and the views that span processing dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import is_finite
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import convert_to_usd
from tillbook.operators.dedupe import get_latest_sales
from tillbook.operators.frames import evaluate_once
from tillbook.schemas import GOLD

PUBLISHED_VALUES = ("ciudad", "monto_usd", "fecha_compras")


def gold_rows(
    staged: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Validate, deduplicate and convert staged rows, retaining the original amount and the rate.

    Validation runs first so that an invalid duplicate never replaces a valid row.
    """
    return convert_to_usd(contract.repeats.apply(contract.valid_sales(staged)), rates)


def get_latest_gold_rows(
    staged: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return each transaction's Gold row from its latest processing date, with ``first_seen``."""
    latest = get_latest_sales(
        contract.valid_sales(staged), first_seen=F.min("proc_date")
    )
    return convert_to_usd(latest, rates).select("proc_date", *GOLD, "first_seen")


def _sale_date() -> Column:
    return when(is_finite("monto_usd"), parse_day(col("fecha_compras")))


def filter_revenue_eligible(gold: DataFrame) -> DataFrame:
    """Return Gold rows with a finite amount and a valid date, adding that date as ``sale_date``."""
    return evaluate_once(gold, "sale_date", _sale_date()).where(
        col("sale_date").isNotNull()
    )


def filter_revenue_ineligible(gold: DataFrame) -> DataFrame:
    """Return Gold rows excluded from revenue because they lack a finite amount or a valid date."""
    return gold.where(_sale_date().isNull())


def current_sales(
    staged: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the latest version of each transaction, if it is eligible for revenue.

    If the latest version is ineligible, the sale is excluded with no fallback to an older version.
    """
    return filter_revenue_eligible(get_latest_gold_rows(staged, rates, contract))


def build_version_history(gold: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's values by processing date.

    ``valid_to`` is exclusive and null for the latest version. Gold has at most one row per id and
    date, so window size is bounded by the date range, even for placeholder ids.
    """
    history_window = Window.partitionBy("id_hash", "id_transaccion").orderBy(
        "proc_date"
    )
    values = struct(*PUBLISHED_VALUES)
    has_changed = ~values.eqNullSafe(lag(values).over(history_window))
    return (
        gold.withColumn("id_hash", F.hash("id_transaccion"))
        .withColumn("changed", has_changed)
        .where("changed")
        .select(
            "id_transaccion",
            row_number().over(history_window).alias("version_no"),
            *PUBLISHED_VALUES,
            col("proc_date").alias("valid_from"),
            lead("proc_date").over(history_window).alias("valid_to"),
        )
    )
