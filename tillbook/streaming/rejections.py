"""Streaming monitors for rejected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from tillbook.functions.dates import parse_instant, to_utc_timestamp_ntz
from tillbook.functions.text import or_missing
from tillbook.operators.contract import DEFAULT_CONTRACT
from tillbook.operators.frames import evaluate_once
from tillbook.session import materialized
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable
from tillbook.streaming.runner import (
    SMALL_STATE_SETTINGS,
    LARGE_STATE_SETTINGS,
    StreamRunner,
    Stream,
)


@dataclass(frozen=True)
class RejectRates:
    """A streaming aggregation of rejection rates per feed and ingestion-time window."""

    location: Location
    window: str = "10 minutes"

    @property
    def table(self) -> DatedTable:
        """The output table, partitioned by the UTC date of the window start."""
        schema = {
            "window_start": "timestamp",
            "moneda_origen": "string",
            "n_rows": "bigint",
            "rejected_rows": "bigint",
            "reject_rate": "double",
        }
        return DatedTable(self.location, schema, date_column="window_date")

    def start(self, staged_df: DataFrame, runner: StreamRunner) -> list[Stream]:
        """Start the query over staged rows. Its state holds one small row per window and feed."""
        window_start = col("window.start")
        counts_df = (
            DEFAULT_CONTRACT.check(staged_df)
            .transform(evaluate_once, "ingested", parse_instant(col("ingestado_at")))
            .groupBy(F.window("ingested", self.window), "moneda_origen")
            .agg(
                count("*").alias("n_rows"),
                expr("count_if(NOT is_valid) AS rejected_rows"),
            )
            .select(
                "*",
                window_start.alias("window_start"),
                to_utc_timestamp_ntz(window_start).cast("date").alias("window_date"),
                (col("rejected_rows") / col("n_rows")).alias("reject_rate"),
            )
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self.absorb)
        return [runner.start("reject_rates", writer, SMALL_STATE_SETTINGS)]

    def absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert the changed windows. Counts are cumulative, so replays are idempotent."""
        key_columns = ["window_start", "moneda_origen"]
        with materialized(batch_df, self.location.spark) as updates_df:
            self.table.update(
                key_columns,
                self.table.lookup(updates_df.select(*key_columns)),
                updates_df,
            )


@dataclass(frozen=True)
class OpenDeadLetters:
    """A streaming view of the transactions whose latest delivery is still rejected."""

    location: Location

    @property
    def table(self) -> DatedTable:
        """The output table, partitioned by the date of each ID's first unresolved rejection."""
        schema = {
            "id_transaccion": "string",
            "open_rows": "bigint",
            "last_rejected": "date",
            "has_older_valid": "boolean",
            "open_dates": "array<struct<rejected_on: date, n_rows: bigint>>",
        }
        return DatedTable(self.location, schema, date_column="open_since")

    def start(self, staged_df: DataFrame, runner: StreamRunner) -> list[Stream]:
        """Start the query over staged rows.

        All rows are aggregated by ID, and rejected rows also by ID and date. Whenever an ID appears
        in a batch, the streaming state therefore provides the last date on which it was valid.
        """
        grouping_dates = expr("if(is_valid, array(NULL), array(NULL, proc_date))")
        valid_date = when(col("is_valid"), col("proc_date"))
        counts_df = (
            DEFAULT_CONTRACT.check(staged_df)
            .withColumn("rejected_on", explode(grouping_dates))
            .groupBy(
                or_missing("id_transaccion").alias("id_transaccion"), "rejected_on"
            )
            .agg(count("*").alias("n_rows"), F.max(valid_date).alias("last_valid"))
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self.absorb)
        return [runner.start("open_dead_letters", writer, LARGE_STATE_SETTINGS)]

    def absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Insert, update or delete the batch's IDs. Cumulative counts make replays idempotent."""
        key_columns = ["id_transaccion"]
        with materialized(batch_df, self.location.spark) as updates_df:
            ids_df = updates_df.where("rejected_on IS NULL").select(
                *key_columns, "last_valid"
            )
            existing_df = self.table.lookup(ids_df.select(*key_columns))
            rejections_df = updates_df.where("rejected_on IS NOT NULL").drop(
                "last_valid"
            )
            all_rejections_df = rejections_df.unionByName(
                existing_df.select(*key_columns, inline("open_dates"))
            )
            self.table.update(
                key_columns,
                existing_df,
                _get_unresolved_rejections(all_rejections_df.join(ids_df, key_columns)),
            )


def _get_unresolved_rejections(rejections_df: DataFrame) -> DataFrame:
    """Return one summary row per ID that was rejected after ``last_valid`` or was never valid."""
    return (
        rejections_df.where("last_valid IS NULL OR rejected_on > last_valid")
        .groupBy("id_transaccion", "last_valid", "rejected_on")
        .agg(F.max("n_rows").alias("n_rows"))
        .groupBy(
            "id_transaccion", col("last_valid").isNotNull().alias("has_older_valid")
        )
        .agg(
            F.sum("n_rows").alias("open_rows"),
            F.min("rejected_on").alias("open_since"),
            F.max("rejected_on").alias("last_rejected"),
            # The array stays small because it has at most one entry per date.
            sort_array(collect_list(struct("rejected_on", "n_rows"))).alias(
                "open_dates"
            ),
        )
    )
