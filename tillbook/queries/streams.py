"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.snapshot import Snapshot
from tillbook.session import create_scratch_folder
from tillbook.streaming.layers import stream_ingest, stream_transform
from tillbook.streaming.rejections import OpenDeadLetters, RejectRates
from tillbook.streaming.revenue import StreamingRevenue
from tillbook.streaming.runner import StreamRunner, await_all


def stream_ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into the staging layer and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    await_all(
        stream_ingest(
            snapshot.archive, lake, StreamRunner(create_scratch_folder(spark))
        )
    )
    return lake.staging.read()


def stream_staging_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging history through the transform and return Gold."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    await_all(
        stream_transform(
            lake, snapshot.rates(), StreamRunner(create_scratch_folder(spark))
        )
    )
    return lake.gold.read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's rejection rate over ten-minute ingestion-time windows."""
    staged = Snapshot(spark, data_dir).staging.stream()
    reject_rates = RejectRates(create_scratch_folder(spark))
    await_all(reject_rates.start(staged, StreamRunner(create_scratch_folder(spark))))
    return reject_rates.table.read().drop("window_date")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue per city and sale date from the staging stream."""
    snapshot = Snapshot(spark, data_dir)
    revenue = StreamingRevenue(create_scratch_folder(spark), snapshot.rates())
    await_all(
        revenue.start(
            snapshot.staging.stream(), StreamRunner(create_scratch_folder(spark))
        )
    )
    return revenue.read()


def stream_open_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose latest delivery is still rejected."""
    staged = Snapshot(spark, data_dir).staging.stream()
    dead_letters = OpenDeadLetters(create_scratch_folder(spark))
    await_all(dead_letters.start(staged, StreamRunner(create_scratch_folder(spark))))
    return dead_letters.table.read().select(
        "id_transaccion", "open_rows", "open_since", "last_rejected", "has_older_valid"
    )
