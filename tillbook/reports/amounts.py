"""Outlier and drift detection for amounts that pass contract validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, try_divide

from tillbook.operators.contract import filter_valid_finite
from tillbook.operators.frames import materialize_lookup
from tillbook.operators.ordered import quantile, running_totals
from tillbook.session import materialize

# Treat amounts this close to the IQR fence as equal to it, to allow for rounding error in either.
_FENCE_TOLERANCE = 1e-6


def amount_counts(staged: DataFrame, *group_columns: str) -> DataFrame:
    """Count occurrences (``n``) of each valid, finite ``monto`` by currency and ``group_columns``."""
    return (
        filter_valid_finite(staged)
        .groupBy("moneda_origen", *group_columns, "monto")
        .agg(count("*").alias("n"))
    )


def find_outliers(staged: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return sales whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their currency."""
    cumulative_counts = running_totals(
        amount_counts(staged), ["moneda_origen"], "monto", ["n"]
    )
    q1 = quantile("monto", "n", 0.25)
    q3 = quantile("monto", "n", 0.75)
    fences = cumulative_counts.groupBy("moneda_origen").agg(
        (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence")
    )
    return (
        filter_valid_finite(staged)
        .join(materialize_lookup(fences), "moneda_origen")
        .where(col("monto") - col("upper_fence") > _FENCE_TOLERANCE)
        .select(
            "proc_date",
            "id_transaccion",
            "ciudad",
            "moneda_origen",
            "monto",
            "upper_fence",
        )
    )


def compute_drift(staged: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each feed's consecutive deliveries."""
    delivery_key = ["moneda_origen", "proc_date"]
    counts = materialize(amount_counts(staged, "proc_date"))
    feed_window = Window.partitionBy("moneda_origen").orderBy("proc_date")
    deliveries = materialize_lookup(
        counts.groupBy(*delivery_key)
        .agg(F.sum("n").alias("n_values"))
        .withColumn("previous_date", lag("proc_date").over(feed_window))
        .withColumn("next_date", lead("proc_date").over(feed_window))
    )
    # Each delivery's amounts appear under its own date and as the baseline for the next delivery.
    current_counts = counts.select(
        *delivery_key, "monto", col("n").alias("now"), lit(0).alias("past")
    )
    baseline_counts = counts.join(deliveries, delivery_key).where(
        col("next_date").isNotNull()
    )
    combined_counts = (
        current_counts.union(
            baseline_counts.select("moneda_origen", "next_date", "monto", lit(0), "n")
        )
        .groupBy(*delivery_key, "monto")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    cdf_diff = F.abs(
        try_divide("now_so_far", "now_total") - try_divide("past_so_far", "past_total")
    )
    return (
        running_totals(combined_counts, delivery_key, "monto", ["now", "past"])
        .groupBy(*delivery_key)
        .agg(F.max(cdf_diff).alias("distance"))
        .join(deliveries, delivery_key)
        .select(*delivery_key, "n_values", "previous_date", "distance")
    )
