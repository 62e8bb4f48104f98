"""Data profiling queries for the feeds and the staging history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import parse_day
from tillbook.operators.contract import with_amount
from tillbook.queries.snapshot import Snapshot
from tillbook.reports import describe, feeds, sketches

_FEED_KEY = ["moneda_origen"]
_SOURCE_COLUMNS = ["id_transaccion", "ciudad", "monto_original", "fecha_transaccion"]


def preview_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each feed, conformed to the staging schema."""
    return feeds.preview(Snapshot(spark, data_dir).archive)


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's row count, column types and column completeness."""
    return feeds.profile_feeds(Snapshot(spark, data_dir).archive)


def explore_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, types and completeness of the delivered files using schema inference."""
    return feeds.profile_files(Snapshot(spark, data_dir).inbox())


def describe_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the delivered files, per feed and date."""
    return feeds.describe_files(Snapshot(spark, data_dir).inbox())


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the text feeds and report nonconforming values."""
    return feeds.infer_types(Snapshot(spark, data_dir).archive)


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed in each delivery of the JSON feed."""
    return feeds.json_key_census(Snapshot(spark, data_dir).archive)


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feed's local-currency amounts."""
    amounts = with_amount(Snapshot(spark, data_dir).staged())
    return describe.describe_numbers(amounts, _FEED_KEY, col("monto"))


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feed's sale dates, which no job validates."""
    staged = Snapshot(spark, data_dir).staged()
    return describe.describe_date_values(
        staged, _FEED_KEY, parse_day(col("fecha_transaccion"))
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each staged column, per feed."""
    return describe.describe_text(
        Snapshot(spark, data_dir).staged(), _FEED_KEY, _SOURCE_COLUMNS
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value patterns of each feed's IDs, cities, amounts and dates, with examples."""
    return describe.value_shapes(
        Snapshot(spark, data_dir).staged(), _FEED_KEY, _SOURCE_COLUMNS
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each feed's amounts, per date and overall."""
    return sketches.estimate_amount_quartiles(Snapshot(spark, data_dir).staged())


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct transaction counts."""
    return sketches.estimate_distinct_transactions(Snapshot(spark, data_dir).staged())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in staging, such as placeholder IDs and error strings."""
    columns = ["id_transaccion", "ciudad", "monto_original"]
    return sketches.find_frequent_values(Snapshot(spark, data_dir).staged(), columns)
