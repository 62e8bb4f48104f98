"""Streaming writes to the staging, Gold and dead-letter tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.branches import TEXT_BRANCHES
from tillbook.operators.conform import (
    conform_feeds,
    build_quarantine_records,
    add_ingestion_timestamp,
    filter_well_formed,
)
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import (
    MissingRate,
    attach_rate,
    convert_to_usd,
    unrated_currency,
)
from tillbook.operators.dedupe import SURVIVOR_ORDER
from tillbook.operators.frames import bloom_semi_join
from tillbook.schemas import VALID_SALES
from tillbook.session import materialized
from tillbook.sources.deliveries import ArchiveSource
from tillbook.sources.lake import Lake
from tillbook.sources.tables import DatedTable, collect_distinct_dates
from tillbook.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner, Stream
from tillbook.streaming.winners import deduplicate_stream

_KEY_COLUMNS = ["proc_date", "id_transaccion"]


def stream_ingest(
    archive: ArchiveSource, lake: Lake, runner: StreamRunner
) -> list[Stream]:
    """Write each incoming record to staging exactly once and quarantine malformed lines."""
    staged_df = add_ingestion_timestamp(
        filter_well_formed(conform_feeds(archive.stream))
    )
    malformed_df = build_quarantine_records(
        conform_feeds(archive.stream, TEXT_BRANCHES)
    )
    return [
        runner.start("staging", lake.staging.sink(staged_df)),
        runner.start("quarantine", lake.quarantine.sink(malformed_df)),
    ]


def stream_transform(
    lake: Lake,
    rates: DataFrame,
    runner: StreamRunner,
    contract: Contract = DEFAULT_CONTRACT,
) -> list[Stream]:
    """Stream staging into the Gold and dead-letter tables, matching the batch transform's output.

    The Gold stream fails as long as any deduplicated sale is missing an exchange rate.
    """
    contract.require_unique_ids("a stream")
    gold_sink = _GoldUpsertSink(
        lake.gold, rates, DatedTable(runner.state / "gold" / "unrated", VALID_SALES)
    )
    gold_sink.retry_unrated()
    deduped_df = deduplicate_stream(
        contract.valid_sales(lake.staging.stream()), _KEY_COLUMNS, SURVIVOR_ORDER
    )
    writer = deduped_df.writeStream.outputMode("update").foreachBatch(gold_sink.absorb)
    dead_letters_df = contract.dead_letters(lake.staging.stream())
    return [
        runner.start("gold", writer, LARGE_STATE_SETTINGS, gold_sink.verify),
        runner.start("dead_letters", lake.dead_letters.sink(dead_letters_df)),
    ]


class _GoldUpsertSink:
    """A sink that appends new IDs to Gold and rewrites a partition only if a stored row changes.

    Deduplicated sales with no exchange rate are held in the ``unrated_table`` until a rate becomes
    available or they are superseded.
    """

    def __init__(self, gold: DatedTable, rates: DataFrame, unrated_table: DatedTable):
        self._gold = gold
        self._rates = rates
        self._unrated = unrated_table
        self._currency: str | None = None
        # The first batch after a restart may be a replay whose new IDs are already in Gold.
        self._may_be_replay = True

    def retry_unrated(self) -> None:
        if not self._unrated.is_new():
            self._publish(self._unrated.read([]).withColumn("is_new", lit(False)))

    def absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df, self._gold.spark) as updates_df:
            self._publish(
                updates_df.withColumn(
                    "is_new", col("is_new") & (not self._may_be_replay)
                )
            )
        self._may_be_replay = False

    def verify(self) -> None:
        if self._currency is not None:
            raise MissingRate(self._currency)

    def _publish(self, updates_df: DataFrame) -> None:
        self._gold.prepare_write()
        pending_df = self._unrated.read().join(updates_df, _KEY_COLUMNS, "left_anti")
        sales_df = updates_df.unionByName(pending_df.withColumn("is_new", lit(False)))
        seen_keys_df = sales_df.where("NOT is_new").select(*_KEY_COLUMNS)
        existing_df = self._gold.read(dates := collect_distinct_dates(seen_keys_df))
        if self._gold.folders(dates):
            existing_df = bloom_semi_join(existing_df, seen_keys_df).join(
                seen_keys_df, _KEY_COLUMNS, "left_semi"
            )
        with_rates_df = attach_rate(sales_df, self._rates)
        convertible_df = with_rates_df.where("factor_usd IS NOT NULL").select(
            *sales_df.columns
        )
        self._gold.update(
            _KEY_COLUMNS, existing_df, convert_to_usd(convertible_df, self._rates)
        )
        currency = unrated_currency(sales_df, self._rates)
        if (
            pending_dates := collect_distinct_dates(self._unrated.read())
        ) or currency is not None:
            self._unrated.rewrite(
                with_rates_df.where("factor_usd IS NULL"), pending_dates
            )
        self._currency = currency
