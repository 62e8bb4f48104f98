"""Exchange rate reports for staged sales. Missing rates are reported and do not raise errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from tillbook.functions.numbers import is_finite
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract, filter_valid_finite
from tillbook.operators.currency import attach_rate
from tillbook.operators.dedupe import deduplicate_sales
from tillbook.reports.quality import city_currency


def rate_coverage(
    staged_df: DataFrame,
    rate_lines_df: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Report each currency's rate and staged row count. A ``missing`` rate fails a transform."""
    listed_rates_df = rate_lines_df.groupBy("codigo_moneda").agg(
        count("*").alias("rate_lines"),
        max_by("factor_usd", "line_no").alias("factor_usd"),
    )
    usage_df = (
        contract.check(staged_df)
        .groupBy(col("moneda_origen").alias("codigo_moneda"))
        .agg(count("*").alias("staged_rows"), count_if("is_valid").alias("valid_rows"))
    )
    status = (
        when(col("valid_rows") == 0, "unused")
        .when(col("rate_lines") == 0, "missing")
        .otherwise("ok")
    )
    return (
        listed_rates_df.join(usage_df, "codigo_moneda", "full")
        .fillna(0, ["rate_lines", "staged_rows", "valid_rows"])
        .withColumn("status", status)
    )


def find_city_mismatches(staged_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Find valid sales with another branch's city, converted to USD at both currencies' rates."""
    city_rates_df = rates.select(
        col("moneda_origen").alias("moneda_ciudad"),
        col("factor_usd").alias("city_factor"),
    )
    mismatches_df = (
        filter_valid_finite(staged_df)
        .withColumn("moneda_ciudad", city_currency(col("ciudad")))
        .where("moneda_origen != moneda_ciudad")
    )
    return (
        attach_rate(mismatches_df, rates)
        .join(city_rates_df, "moneda_ciudad", "left")
        .selectExpr(
            "proc_date",
            "id_transaccion",
            "ciudad",
            "moneda_origen",
            "moneda_ciudad",
            "monto",
            "monto * factor_usd AS usd_by_feed",
            "monto * city_factor AS usd_by_city",
        )
    )


def compute_restatement_impact(
    staged_df: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Compare USD totals per date and feed under old and new rates, to assess a backfill."""
    totals_df = (
        deduplicate_sales(contract.valid_sales(staged_df))
        .where(is_finite("monto_original"))
        .groupBy("proc_date", "moneda_origen")
        .agg(count("*").alias("n_sales"), F.sum("monto_original").alias("local_total"))
    )
    with_old_rate_df = attach_rate(totals_df, old_rates).withColumnRenamed(
        "factor_usd", "factor_then"
    )
    return attach_rate(with_old_rate_df, new_rates).selectExpr(
        *totals_df.columns,
        "factor_then",
        "factor_usd AS factor_now",
        "local_total * factor_then AS usd_then",
        "local_total * factor_usd AS usd_now",
    )
