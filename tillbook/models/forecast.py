"""Baseline revenue forecast using weekly seasonality and an exponential trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    expm1,
    greatest,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
    weekday,
)

MIN_DAYS = 14


def forecast_week(revenue: DataFrame) -> DataFrame:
    """Forecast each city's next seven days of revenue from ``compute_zero_filled_revenue`` output.

    Fits ln(1 + revenue) by least squares with one intercept per weekday and a shared trend. In the
    closed-form solution, the slope pools the per-weekday covariances and each weekday's line
    passes through its own means.
    """
    day = unix_date("sale_date")
    log_revenue = log1p(greatest("revenue_usd", lit(0.0)))
    weekday_stats = revenue.groupBy("ciudad", weekday("sale_date")).agg(
        count("*").alias("n_days"),
        avg(day).alias("mean_day"),
        avg(log_revenue).alias("mean_level"),
        regr_sxy(log_revenue, day).alias("covariation"),
        regr_sxx(log_revenue, day).alias("variation"),
        date_add(F.max("sale_date"), 7).alias("forecast_date"),
    )
    city_window = Window.partitionBy("ciudad")
    slope = try_divide(
        F.sum("covariation").over(city_window), F.sum("variation").over(city_window)
    )
    log_forecast = col("mean_level") + slope * (
        unix_date("forecast_date") - col("mean_day")
    )
    return weekday_stats.select(
        "ciudad",
        "forecast_date",
        F.sum("n_days").over(city_window).cast("int").alias("n_days"),
        expm1(log_forecast).alias("forecast_usd"),
    ).where(col("n_days") >= MIN_DAYS)
