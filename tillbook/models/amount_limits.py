"""Per-currency outlier limits, estimated by sigma clipping of log amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log

from tillbook.operators.frames import materialize_lookup
from tillbook.reports.amounts import amount_counts
from tillbook.session import materialize

# Prevents clipping caused only by floating-point error, e.g. when all amounts are equal.
_CLIP_TOLERANCE = 1e-9


def fit_sigma_clipped_limits(staged_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clip log amounts more than ``sigmas`` standard deviations from the mean until convergence.

    The retained values always form a single interval, so each pass carries forward only its bounds
    per currency, and scans the materialized counts of distinct amounts rather than the sales.
    """
    counts_df = materialize(
        amount_counts(staged_df).withColumn("x", log("monto")).drop("monto")
    )
    bounds_df = materialize_lookup(
        counts_df.groupBy("moneda_origen").agg(
            F.sum("n").alias("n_values"),
            lit(0).alias("n_rounds"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            expr("sum(x * n) / sum(n)").alias("mean"),
            lit(False).alias("settled"),
        )
    )
    while not bounds_df.where("NOT settled").isEmpty():
        bounds_df = materialize_lookup(_run_clipping_pass(counts_df, bounds_df, sigmas))
    # Run one more pass, centred on the final mean, to get the standard deviation at full precision.
    mean = col("mean")
    margin = sigmas * col("deviation")
    return _run_clipping_pass(counts_df, bounds_df, sigmas).select(
        "moneda_origen",
        "n_values",
        "n_kept",
        "n_rounds",
        exp(mean).alias("typical_amount"),
        exp(mean - margin).alias("lower_limit"),
        exp(mean + margin).alias("upper_limit"),
    )


def _run_clipping_pass(
    counts_df: DataFrame, bounds_df: DataFrame, sigmas: float
) -> DataFrame:
    """Compute the mean and standard deviation within the current bounds, then tighten the bounds."""
    moments_df = (
        counts_df.join(bounds_df, "moneda_origen")
        .where("x BETWEEN low AND high")
        .groupBy(
            "moneda_origen",
            "n_values",
            "n_rounds",
            "settled",
            col("mean").alias("centre"),
        )
        .agg(
            F.sum("n").alias("n_kept"),
            F.min("x").alias("least"),
            F.max("x").alias("greatest"),
            expr("sum(n * (x - mean)) / sum(n)").alias("shift"),
            expr("sum(n * (x - mean) * (x - mean)) / sum(n)").alias("square"),
        )
    )
    mean = expr("centre + shift")
    stddev = expr("sqrt(greatest(square - shift * shift, 0))")
    low = mean - (sigmas * stddev + _CLIP_TOLERANCE)
    high = mean + (sigmas * stddev + _CLIP_TOLERANCE)
    return moments_df.select(
        "moneda_origen",
        "n_values",
        "n_kept",
        expr("n_rounds + if(settled, 0, 1)").alias("n_rounds"),
        greatest("least", low).alias("low"),
        least("greatest", high).alias("high"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        ((col("least") >= low) & (col("greatest") <= high)).alias("settled"),
    )
