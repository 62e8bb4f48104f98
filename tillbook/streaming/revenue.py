"""Revenue per city and sale date, updated incrementally from new, late and corrected rows."""

import time
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    trunc,
    when,
)

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import is_finite
from tillbook.operators.contract import DEFAULT_CONTRACT
from tillbook.operators.currency import (
    MissingRate,
    attach_rate,
    unrated_currency,
    usd_amount,
)
from tillbook.operators.dedupe import first_row_per_key, latest_sale_order
from tillbook.operators.frames import evaluate_once, bloom_semi_join
from tillbook.schemas import VALID_SALES
from tillbook.session import materialized, run_concurrently
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable, collect_distinct_dates
from tillbook.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner, Stream
from tillbook.streaming.winners import deduplicate_stream

_KEY_COLUMNS = ["id_transaccion"]
_COUNTED_SALES_SCHEMA = {
    **VALID_SALES,
    "monto_usd": "double",
    "batch_id": "bigint",
    "attempt": "bigint",
}
_TOTALS_SCHEMA = {
    "sale_date": "date",
    "ciudad": "string",
    "n_sales": "bigint",
    "revenue_usd": "double",
}

# USD amounts are summed as decimals so that retracting a sale leaves no floating-point error. Sales
# that could overflow the sum or have no exchange rate are grouped by amount and counted instead.
_OVERFLOW_THRESHOLD_USD = 1e20
_BALANCE_KEY_SCHEMA = {
    "sale_date": "date",
    "ciudad": "string",
    "outsized_usd": "double",
    "moneda_origen": "string",
    "monto_original": "double",
}
_BALANCES_SCHEMA = {
    **_BALANCE_KEY_SCHEMA,
    "n_sales": "bigint",
    "exact_usd": "decimal(38, 3)",
    "batch_id": "bigint",
}


@dataclass
class StreamingRevenue:
    """A revenue totals table and the streaming query that maintains it.

    The streaming state holds each ID's latest version and delivery dates. Superseded versions are
    looked up only in those partitions, so a batch of new IDs reads no historical sales.
    """

    location: Location
    rates: DataFrame
    _unrated: str | None = field(default=None, init=False)

    @property
    def table(self) -> DatedTable:
        """The totals table, partitioned by the first day of the sale month."""
        return DatedTable(
            self.location / "totals", _TOTALS_SCHEMA, date_column="sale_month"
        )

    @property
    def counted(self) -> DatedTable:
        """The history of sale versions added to the totals, with the USD amount used for each."""
        return DatedTable(self.location / "counted", _COUNTED_SALES_SCHEMA)

    @property
    def _balances(self) -> DatedTable:
        return DatedTable(
            self.location / "balances", _BALANCES_SCHEMA, date_column="sale_month"
        )

    def read(self) -> DataFrame:
        """Read the most recently published totals."""
        return self.table.read().select(*_TOTALS_SCHEMA)

    def start(self, staged_df: DataFrame, runner: StreamRunner) -> list[Stream]:
        """Start the query over staged rows. It fails while a counted sale has no exchange rate."""
        if not self._balances.is_new():
            self._publish()
        sales_df = DEFAULT_CONTRACT.valid_sales(staged_df)
        deduped_df = deduplicate_stream(
            sales_df, _KEY_COLUMNS, latest_sale_order(), dates=collect_set("proc_date")
        )
        writer = deduped_df.writeStream.outputMode("update").foreachBatch(self.absorb)
        return [runner.start("revenue", writer, LARGE_STATE_SETTINGS, self._verify)]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch: add each sale's latest version and retract the one it supersedes.

        A replay finds the same previous versions because it ignores rows written by its own batch.
        """
        with materialized(batch_df, self.location.spark) as updates_df:
            converted_df = attach_rate(updates_df, self.rates).withColumn(
                "monto_usd", usd_amount()
            )
            batch_metadata = {"batch_id": lit(batch_id), "attempt": lit(time.time_ns())}
            latest_df = converted_df.withColumns(batch_metadata).select(
                *self.counted.columns
            )
            self._balances.recover()
            if self._balances.read().where(col("batch_id") >= batch_id).isEmpty():
                with materialized(self._holders(updates_df, batch_id)) as previous_df:
                    self._count(_build_changelog(latest_df, previous_df), batch_id)
        self._publish()

    def _holders(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the sale version that was current for each updated ID before this batch."""
        seen_df = updates_df.where("NOT is_new")
        dates = collect_distinct_dates(
            seen_df.select(explode("dates").alias("proc_date"))
        )
        history_df = self.counted.read(dates).where(col("batch_id") < batch_id)
        if not dates:
            return history_df
        versions_df = bloom_semi_join(history_df, seen_df.select(*_KEY_COLUMNS)).join(
            seen_df, _KEY_COLUMNS, "left_semi"
        )
        # A replayed batch may have used different rates; only its last attempt was applied.
        return first_row_per_key(
            versions_df, _KEY_COLUMNS, [*latest_sale_order(), -col("attempt")]
        )

    def _count(self, changelog_df: DataFrame, batch_id: int) -> None:
        self.counted.append(changelog_df.where("sign > 0"))
        with materialized(
            _aggregate_balances(_entries(changelog_df, batch_id))
        ) as deltas_df:
            months = collect_distinct_dates(deltas_df, "sale_month")
            balances_df = _aggregate_balances(
                self._balances.read(months).where("n_sales != 0").unionByName(deltas_df)
            )
            self._balances.rewrite(self._balances.regrouped(balances_df), months)

    def _publish(self) -> None:
        balances_df = self._balances.read().where("n_sales != 0")
        tasks = [
            partial(
                self.table.replace,
                _compute_totals(balances_df, self.rates),
                self.table.dates(),
            ),
            partial(unrated_currency, balances_df, self.rates),
        ]
        _, self._unrated = run_concurrently(self.location.spark, tasks)

    def _verify(self) -> None:
        if self._unrated is not None:
            raise MissingRate(self._unrated)


def _build_changelog(latest_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return new sale versions with ``sign`` 1 and the versions they supersede with ``sign`` -1."""
    join_keys = ["proc_date", *VALID_SALES]
    additions_df = latest_df.join(previous_df, join_keys, "left_anti").withColumn(
        "sign", lit(1)
    )
    return additions_df.unionByName(
        previous_df.join(latest_df, join_keys, "left_anti").withColumn("sign", lit(-1))
    )


def _entries(changelog_df: DataFrame, batch_id: int) -> DataFrame:
    usd, sign = col("monto_usd"), col("sign")
    dated_df = evaluate_once(
        changelog_df, "sale_date", parse_day(col("fecha_transaccion"))
    )
    return dated_df.where(
        isnotnull("sale_date") & (usd.isNull() | is_finite(usd))
    ).select(
        trunc("sale_date", "month").alias("sale_month"),
        "sale_date",
        "ciudad",
        when(F.abs(usd) >= _OVERFLOW_THRESHOLD_USD, usd).alias("outsized_usd"),
        *[
            when(usd.isNull(), col(c)).alias(c)
            for c in ("moneda_origen", "monto_original")
        ],
        sign.alias("n_sales"),
        when(F.abs(usd) < _OVERFLOW_THRESHOLD_USD, usd * sign)
        .cast("decimal(38, 3)")
        .alias("exact_usd"),
        lit(batch_id).alias("batch_id"),
    )


def _aggregate_balances(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("sale_month", *_BALANCE_KEY_SCHEMA).agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("exact_usd").alias("exact_usd"),
        F.max("batch_id").alias("batch_id"),
    )


def _compute_totals(balances_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate balances into totals, including unconverted sales once their rate is available."""
    usd_per_sale = coalesce("outsized_usd", usd_amount())
    return (
        attach_rate(balances_df, rates)
        .where(isnotnull("exact_usd") | is_finite(usd_per_sale))
        .groupBy("sale_month", "sale_date", "ciudad")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum(coalesce("exact_usd", usd_per_sale * col("n_sales"))).alias(
                "revenue_usd"
            ),
        )
    )
