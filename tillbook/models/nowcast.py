"""Estimate final revenue for recent days, accounting for late-arriving sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    product,
    row_number,
    try_divide,
)

from tillbook.branches import CITIES
from tillbook.session import materialize


def nowcast(sales: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Return observed sales and expected revenue per city and ``sale_date`` in ``date_spine``.

    ``date_spine`` must have no gaps. ``sales`` holds the current sales as of its last date, with
    ``first_seen``. Long delays are not yet observable for recent days, so the raw delay
    distribution would overstate completeness. ``completeness`` instead uses the chain-ladder
    method: a product over the remaining delays, each estimated only from days old enough to
    observe it.
    """
    delay = greatest(datediff("first_seen", "sale_date"), lit(0)).alias("delay")
    counts = materialize(
        sales.groupBy("ciudad", "sale_date", delay)
        .agg(count("*").alias("n"), F.sum("monto_usd").alias("usd"))
        .join(date_spine, "sale_date")
    )
    daily_sales = counts.groupBy("ciudad", "sale_date").agg(
        F.sum("n").alias("n_sales"), F.sum("usd").alias("revenue_usd")
    )
    arrivals_by_delay = counts.groupBy("ciudad", col("delay").alias("age")).agg(
        F.sum("n").alias("came")
    )

    # Each city has one row per day, so window size is bounded by the date range.
    age_window = Window.partitionBy("ciudad").orderBy(desc("sale_date"))
    newer_days = age_window.rowsBetween(Window.unboundedPreceding, -1)
    older_days = age_window.rowsBetween(1, Window.unboundedFollowing)
    prior_arrivals = coalesce(
        F.sum(col("came") - col("n_sales")).over(newer_days), lit(0)
    )
    return (
        date_spine.select(explode(lit(list(CITIES))).alias("ciudad"), "sale_date")
        .withColumn("age", row_number().over(age_window) - 1)
        .join(daily_sales, ["ciudad", "sale_date"], "left")
        .join(arrivals_by_delay, ["ciudad", "age"], "left")
        .fillna(0)
        .withColumn(
            "share_sooner", try_divide(prior_arrivals, prior_arrivals + col("came"))
        )
        .withColumn(
            "completeness", coalesce(product("share_sooner").over(older_days), lit(1.0))
        )
        .select("ciudad", "sale_date", "n_sales", "revenue_usd", "completeness")
        .withColumn("expected_usd", try_divide("revenue_usd", "completeness"))
    )
