"""Queries that validate staged rows and publish Gold and dead letters."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.contract import FINITE_ONLY_CONTRACT, DEFAULT_CONTRACT, Contract
from tillbook.operators.dedupe import Repeats, deduplicate_sales
from tillbook.operators.mend import COLUMN_REPAIRS
from tillbook.plans import transform
from tillbook.plans.refresh import refresh
from tillbook.plans.replay import replay_dead_letters
from tillbook.queries.snapshot import Snapshot
from tillbook.reports.audit import diff_gold_by_contract, reconcile


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row with its parsed amount, validity flag and rejection reason."""
    return DEFAULT_CONTRACT.check(Snapshot(spark, data_dir).staged()).drop(
        "ingestado_at"
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid local-currency sales by transaction and date, with occurrence counts."""
    return deduplicate_sales(
        DEFAULT_CONTRACT.valid_sales(Snapshot(spark, data_dir).staged())
    )


def staging_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily transform for the latest staged date and return Gold."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    if dates := lake.staging.dates():
        transform.transform_day(lake, snapshot.rates_from_file(), dates[-1])
    return lake.gold.read()


def staging_to_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dead letters for every staged date as JSON Lines and read them back."""
    lake = Snapshot(spark, data_dir).lake()
    transform.publish_dead_letters(lake, lake.staging.read())
    return lake.dead_letters.read().select(
        "proc_date", "raw_record.*", "motivo_rechazo"
    )


def refresh_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on every delivery and return Gold and dead letters, tagged by ``layer``."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    refresh(snapshot.inbox(), lake, snapshot.rates_from_file())
    gold = lake.gold.read().selectExpr("'gold' AS layer", "*", "fecha_compras AS fecha")
    errors = lake.dead_letters.read().selectExpr(
        "'errors' AS layer",
        "*",
        "raw_record.*",
        "raw_record.fecha_transaccion AS fecha",
    )
    return gold.unionByName(errors, allowMissingColumns=True).select(
        "layer",
        "proc_date",
        "id_transaccion",
        "ciudad",
        "monto_original",
        "monto_usd",
        "fecha",
        "motivo_rechazo",
    )


def _backfill_gold(snapshot: Snapshot, contract: Contract) -> DataFrame:
    lake = snapshot.lake()
    transform.backfill(lake, snapshot.rates(), contract=contract)
    return lake.gold.read()


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold from the full staging history at the current exchange rates."""
    return _backfill_gold(Snapshot(spark, data_dir), DEFAULT_CONTRACT)


def gold_reject_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold, routing NaN and infinite amounts to the dead-letter table."""
    return _backfill_gold(Snapshot(spark, data_dir), FINITE_ONLY_CONTRACT)


def gold_mended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold after repairing malformed IDs, cities, amounts and dates."""
    return _backfill_gold(
        Snapshot(spark, data_dir), Contract(mends=tuple(COLUMN_REPAIRS.values()))
    )


def gold_keep_unnumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold without deduplicating sales that have no transaction number."""
    return _backfill_gold(
        Snapshot(spark, data_dir), Contract(repeats=Repeats.KEEP_UNNUMBERED)
    )


def gold_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold with every valid sale, including duplicates."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    rates = snapshot.rates_from_file(by_name=True)
    transform.backfill(lake, rates, contract=Contract(repeats=Repeats.KEEP))
    return lake.gold.read()


def gold_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold rows that rejecting NaN and infinite amounts would remove or change."""
    snapshot = Snapshot(spark, data_dir)
    return diff_gold_by_contract(
        snapshot.staged(), snapshot.rates(), FINITE_ONLY_CONTRACT
    )


def gold_at_historic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold at each processing date's effective rates and include them in the result."""
    snapshot = Snapshot(spark, data_dir)
    return transform.backfill_at_historic_rates(
        snapshot.lake(), snapshot.rate_versions()
    ).read()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, replay dead letters with city case and padding fixed, and return new Gold rows."""
    snapshot = Snapshot(spark, data_dir)
    lake, rates = snapshot.lake(), snapshot.rates()
    transform.backfill(lake, rates)
    return replay_dead_letters(lake, rates)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then check per date that the output layers account for every staged row."""
    snapshot = Snapshot(spark, data_dir)
    lake, rates = snapshot.lake(), snapshot.rates()
    transform.backfill(lake, rates)
    return reconcile(lake, rates)
