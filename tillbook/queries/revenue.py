"""Queries for USD revenue and exchange rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.forecast import forecast_week
from tillbook.models.nowcast import nowcast
from tillbook.operators.currency import historic_rates
from tillbook.operators.frames import build_date_spine
from tillbook.operators.gold import (
    current_sales,
    gold_rows,
    get_latest_gold_rows,
    build_version_history,
)
from tillbook.queries.snapshot import Snapshot
from tillbook.reports import rates, recoverable, revenue


def _sales(snapshot: Snapshot) -> DataFrame:
    return current_sales(snapshot.staged(), snapshot.rates())


def _revenue_on_staged_days(snapshot: Snapshot) -> DataFrame:
    return revenue.compute_zero_filled_revenue(
        _sales(snapshot), build_date_spine(snapshot.staged(), "sale_date")
    )


def daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per city and sale date, counting each transaction once."""
    return revenue.compute_daily_revenue(_sales(Snapshot(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month and city, with subtotals, the grand total and shares."""
    return revenue.compute_monthly_rollup(_sales(Snapshot(spark, data_dir)))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling and month-to-date revenue per city over the staged date range."""
    return revenue.add_trend_metrics(_revenue_on_staged_days(Snapshot(spark, data_dir)))


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's revenue for the week after the staged date range."""
    return forecast_week(_revenue_on_staged_days(Snapshot(spark, data_dir)))


def revenue_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completeness and final revenue per city and day, allowing for late-arriving sales."""
    snapshot = Snapshot(spark, data_dir)
    return nowcast(_sales(snapshot), build_date_spine(snapshot.staged(), "sale_date"))


def undated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales excluded from revenue for lacking a valid date, recovering it where possible."""
    snapshot = Snapshot(spark, data_dir)
    return recoverable.undated_sales(
        get_latest_gold_rows(snapshot.staged(), snapshot.rates())
    )


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each run revised the previously reported revenue for each sale date."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.compute_revenue_revisions(
        build_version_history(gold_rows(snapshot.staged(), snapshot.rates()))
    )


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest sales per city and day."""
    return revenue.top_sales(_sales(Snapshot(spark, data_dir)))


def fx_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged currencies with and without an exchange rate, and any unused rates."""
    snapshot = Snapshot(spark, data_dir)
    return rates.rate_coverage(snapshot.staged(), snapshot.rate_lines())


def fx_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's USD total at historical and current exchange rates."""
    snapshot = Snapshot(spark, data_dir)
    dates = snapshot.staging.dates() or [date.min]
    as_of_rates = historic_rates(snapshot.rate_versions(), dates[0], dates[-1])
    return rates.compute_restatement_impact(
        snapshot.staged(), as_of_rates, snapshot.rates()
    )


def currency_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales with another branch's city, valued at both the feed's and the city's rate."""
    snapshot = Snapshot(spark, data_dir)
    return rates.find_city_mismatches(snapshot.staged(), snapshot.rates())
