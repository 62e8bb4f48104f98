"""Queries for the serving tables, which deduplicate transactions across processing dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.operators.gold import PUBLISHED_VALUES, gold_rows
from tillbook.plans import withdraw
from tillbook.plans.serving import CurrentGold, SalesByDay, VersionHistory
from tillbook.plans.transform import backfill
from tillbook.queries.snapshot import Snapshot
from tillbook.reports.quality import rejection_summary
from tillbook.schemas import GOLD
from tillbook.session import create_scratch_folder


def _split_initial_and_incremental(snapshot: Snapshot) -> list[DataFrame]:
    """Split Gold into an initial load and one daily increment for a serving table."""
    dates = snapshot.staging.dates()
    rates = snapshot.rates()
    date_batches = (dates[:-1], dates[-1:])
    return [
        gold_rows(snapshot.staging.read(batch), rates)
        for batch in date_batches
        if batch
    ]


def gold_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the latest date and return each transaction's current row."""
    current = CurrentGold(create_scratch_folder(spark))
    for gold in _split_initial_and_incremental(Snapshot(spark, data_dir)):
        current.merge(gold)
    return current.table.read().select(*GOLD, "first_proc_date", "last_proc_date")


def gold_by_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the latest date and return current sales stored by sale date."""
    sales = SalesByDay(create_scratch_folder(spark))
    for gold in _split_initial_and_incremental(Snapshot(spark, data_dir)):
        sales.merge(gold)
    return sales.table.read().select(
        "id_transaccion", "sale_date", "ciudad", "monto_usd", "proc_date"
    )


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each transaction's version history with validity ranges (SCD Type 2)."""
    snapshot = Snapshot(spark, data_dir)
    history = VersionHistory(create_scratch_folder(spark))
    history.rebuild(gold_rows(snapshot.staged(), snapshot.rates()))
    return history.table.read().select(
        "id_transaccion", "version_no", *PUBLISHED_VALUES, "valid_from", "valid_to"
    )


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the published delivery with the highest rejection rate and return current rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.writable_lake()
    rates = snapshot.rates()
    backfill(lake, rates)
    current = CurrentGold(lake.root / "current")
    current.merge(lake.gold.read())
    deliveries = rejection_summary(lake.staging.read())
    if worst_delivery := deliveries.orderBy(
        desc("reject_rate"), "proc_date", "moneda_origen"
    ).first():
        withdraw.withdraw_delivery(
            lake, rates, worst_delivery.proc_date, worst_delivery.moneda_origen
        )
    return current.table.read().select(*GOLD, "first_proc_date", "last_proc_date")
