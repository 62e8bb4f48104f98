"""Reports on sales excluded from revenue only because of a value's formatting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.numbers import is_finite, round_to_mills
from tillbook.functions.repairs import repair_date
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract, with_amount
from tillbook.operators.currency import attach_rate
from tillbook.operators.gold import filter_revenue_ineligible
from tillbook.operators.mend import mend_amounts
from tillbook.schemas import GOLD


def find_repairable_amounts(
    staged_df: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Find rejected rows whose amount format can be repaired, with the resulting USD value.

    ``remaining_reason`` is why the row would still be rejected, or null if it would pass.
    """
    unparseable_df = with_amount(staged_df).where("monto IS NULL").drop("monto")
    repaired_df = mend_amounts(
        unparseable_df.withColumn("as_sent", col("monto_original"))
    )
    return attach_rate(
        contract.check(repaired_df.where("monto_original != as_sent")), rates
    ).select(
        "proc_date",
        "id_transaccion",
        "moneda_origen",
        col("as_sent").alias("monto_original"),
        "monto",
        round_to_mills(col("monto") * col("factor_usd")).alias("monto_usd"),
        col("motivo_rechazo").alias("remaining_reason"),
    )


def undated_sales(latest_gold_df: DataFrame) -> DataFrame:
    """Find current sales excluded from revenue by an invalid date, with a repaired ``sale_date``.

    ``sale_date`` is null if the date is missing or impossible rather than in another format.
    """
    undated_df = filter_revenue_ineligible(latest_gold_df).where(is_finite("monto_usd"))
    return undated_df.select(
        "proc_date", *GOLD, repair_date(col("fecha_compras")).alias("sale_date")
    )
