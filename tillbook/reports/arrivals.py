"""Delivery completeness reports: skipped runs, late-arriving rows and redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lit,
    percentile,
    posexplode,
    sort_array,
    when,
)

from tillbook.branches import BRANCHES
from tillbook.functions.dates import parse_day
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.frames import build_date_spine, evaluate_once, spread
from tillbook.session import materialize

BASELINE_WINDOW_DAYS = 7


def feed_completeness(staged_df: DataFrame) -> DataFrame:
    """Compare each feed's row count per calendar day with its median over the preceding week."""
    volumes_df = materialize(
        staged_df.groupBy("proc_date", col("moneda_origen").alias("sent")).count()
    )
    currencies = explode(lit([branch.currency for branch in BRANCHES])).alias(
        "moneda_origen"
    )
    daily_counts_df = (
        build_date_spine(volumes_df, "proc_date")
        .join(volumes_df, "proc_date", "left")
        .select("*", currencies)
        .groupBy("proc_date", "moneda_origen")
        .agg(
            F.sum(expr("if(sent = moneda_origen, count, 0)")).alias("n_rows"),
            count("count").alias("n_feeds"),
        )
    )
    n_rows = col("n_rows")
    baseline_window = (
        Window.partitionBy("moneda_origen")
        .orderBy("proc_date")
        .rowsBetween(-BASELINE_WINDOW_DAYS, -1)
    )
    baseline = percentile(when(n_rows > 0, n_rows), 0.5).over(baseline_window)
    status = (
        when(col("n_feeds") == 0, "no_run").when(n_rows == 0, "no_feed").otherwise("ok")
    )
    return daily_counts_df.select(
        "proc_date",
        "moneda_origen",
        n_rows,
        status.alias("status"),
        baseline.alias("usual_rows"),
    ).withColumn("volume_ratio", n_rows / col("usual_rows"))


def late_arrivals(staged_df: DataFrame) -> DataFrame:
    """Count rows per feed by days between sale and arrival, with the cumulative share."""
    lag_days = datediff("proc_date", parse_day(col("fecha_transaccion")))
    # There is one row per distinct lag, so the date range bounds the window partition size.
    feed_window = Window.partitionBy("moneda_origen")
    cumulative_share = F.sum("n_rows").over(feed_window.orderBy("lag_days")) / F.sum(
        "n_rows"
    ).over(feed_window)
    return (
        evaluate_once(staged_df, "lag_days", lag_days)
        .where(col("lag_days").isNotNull())
        .groupBy("moneda_origen", "lag_days")
        .agg(count("*").alias("n_rows"))
        .withColumn("cumulative_share", cumulative_share)
    )


def delivery_overlap(
    staged_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the ids shared by each pair of dates, which a sum across Gold would double-count.

    Ids are pre-aggregated by their set of dates, so date pairs are generated once per distinct
    set rather than per id. The size of a set is bounded by the number of processing dates.
    """
    date_sets_df = (
        contract.valid_sales(staged_df)
        .groupBy(F.hash("id_transaccion"), "id_transaccion")
        .agg(sort_array(collect_set("proc_date")).alias("dates"))
        .groupBy("dates")
        .count()
    )
    # Each date is also paired with itself, which gives its total id count.
    dates_prefix = F.slice("dates", 1, col("nth") + 1)
    overlap_df = (
        spread(date_sets_df)
        .select("*", posexplode("dates").alias("nth", "later_date"))
        .select(explode(dates_prefix).alias("earlier_date"), "later_date", "count")
        .groupBy("earlier_date", "later_date")
        .agg(F.sum("count").alias("shared_ids"))
    )
    return (
        overlap_df.withColumn(
            "later_ids", F.max("shared_ids").over(Window.partitionBy("later_date"))
        )
        .where("earlier_date < later_date")
        .withColumn("share", col("shared_ids") / col("later_ids"))
    )
