"""USD revenue reports. ``sales_df`` holds one current row per transaction, with ``sale_date``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    substring,
    trunc,
    try_divide,
    when,
)

from tillbook.branches import CITIES
from tillbook.operators.gold import filter_revenue_eligible

ALL = "ALL"


def compute_daily_revenue(sales_df: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and maximum of sales per day and city."""
    return sales_df.groupBy("sale_date", "ciudad").agg(
        count("*").alias("n_sales"),
        F.sum("monto_usd").alias("revenue_usd"),
        avg("monto_usd").alias("avg_usd"),
        F.max("monto_usd").alias("max_usd"),
    )


def compute_monthly_rollup(sales_df: DataFrame) -> DataFrame:
    """Compute revenue by month and city, with subtotals under ``ALL`` and each city's share."""
    # The cube expands each input row four times, so pre-aggregate to daily totals.
    cube_df = (
        compute_daily_revenue(sales_df)
        .withColumn("sale_month", substring(col("sale_date").cast("string"), 1, 7))
        .cube("sale_month", "ciudad")
        .agg(
            F.sum("n_sales").alias("n_sales"), F.sum("revenue_usd").alias("revenue_usd")
        )
        .fillna(ALL, ["sale_month", "ciudad"])
    )
    all_cities_revenue = F.max(when(col("ciudad") == ALL, col("revenue_usd")))
    month_total = all_cities_revenue.over(Window.partitionBy("sale_month"))
    return cube_df.withColumn("city_share", try_divide("revenue_usd", month_total))


def compute_zero_filled_revenue(
    sales_df: DataFrame, date_spine_df: DataFrame
) -> DataFrame:
    """Compute each city's revenue for every ``sale_date`` in the spine, or 0 if it had no sales."""
    city_dates_df = date_spine_df.select(
        explode(lit(list(CITIES))).alias("ciudad"), "sale_date"
    )
    return city_dates_df.join(
        compute_daily_revenue(sales_df), ["ciudad", "sale_date"], "left"
    ).select(
        "ciudad", "sale_date", coalesce("revenue_usd", lit(0.0)).alias("revenue_usd")
    )


def add_trend_metrics(revenue_df: DataFrame) -> DataFrame:
    """Add the rolling seven-day total, month-to-date total and week-over-week ratio.

    Expects the output of ``compute_zero_filled_revenue``.
    """
    city_window = Window.partitionBy("ciudad").orderBy("sale_date")
    month_window = Window.partitionBy("ciudad", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    return revenue_df.select(
        "*",
        F.sum("revenue_usd")
        .over(city_window.rowsBetween(-6, 0))
        .alias("last_7_days_usd"),
        F.sum("revenue_usd").over(month_window).alias("month_to_date_usd"),
        try_divide("revenue_usd", lag("revenue_usd", 7).over(city_window)).alias(
            "week_ratio"
        ),
    )


def compute_revenue_revisions(versions_df: DataFrame) -> DataFrame:
    """Compute the revenue added and removed on each processing date, per sale date and city."""
    changes_df = filter_revenue_eligible(versions_df).select(
        "sale_date",
        "ciudad",
        "monto_usd",
        posexplode(array("valid_from", "valid_to")).alias("end", "proc_date"),
    )
    is_added = col("end") == 0
    amount = col("monto_usd")
    return (
        changes_df.where(col("proc_date").isNotNull())
        .groupBy("proc_date", "sale_date", "ciudad")
        .agg(
            count_if(is_added).alias("n_added"),
            count_if(~is_added).alias("n_removed"),
            F.sum(when(is_added, amount).otherwise(0)).alias("added_usd"),
            F.sum(when(~is_added, amount).otherwise(0)).alias("removed_usd"),
        )
    )


def top_sales(sales_df: DataFrame, n_sales: int = 10) -> DataFrame:
    """Return the largest sales per city and day. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("ciudad", "sale_date").orderBy(
        desc("monto_usd"), "id_transaccion"
    )
    rank = row_number().over(rank_window).alias("sale_rank")
    ranked_df = sales_df.select(
        "ciudad", "sale_date", rank, "id_transaccion", "monto_usd"
    )
    return ranked_df.where(col("sale_rank") <= n_sales)
