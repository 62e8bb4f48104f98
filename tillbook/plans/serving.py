"""Serving tables of deduplicated transactions, incrementally updated from Gold."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import date_literal
from tillbook.operators.dedupe import first_row_per_key, newest_first
from tillbook.operators.gold import (
    PUBLISHED_VALUES,
    filter_revenue_eligible,
    filter_revenue_ineligible,
    build_version_history,
)
from tillbook.schemas import GOLD
from tillbook.session import materialized, run_concurrently, small_input_partitions
from tillbook.sources.lake import Lake
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable, is_in_dates

_MERGE_KEY = ["id_transaccion"]


def _mark_incoming(gold_df: DataFrame) -> DataFrame:
    return gold_df.select("proc_date", *GOLD, lit(False).alias("is_stored"))


def _get_latest_records(candidates_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per ID. Date ties favor the incoming row, since it is a correction."""
    return first_row_per_key(
        candidates_df,
        _MERGE_KEY,
        [newest_first("proc_date"), "is_stored"],
        **aggregates,
    )


def _deduplicate_per_date(gold_df: DataFrame) -> DataFrame:
    """Keep one row per date and ID, since Gold may have been published with duplicates."""
    return first_row_per_key(gold_df, ["proc_date", *_MERGE_KEY], PUBLISHED_VALUES)


@dataclass(frozen=True)
class CurrentGold:
    """One row per transaction, with the values from its latest delivery.

    Partitioned by the date each ID first appeared, so new IDs are written together and a merge
    rewrites only the partitions that contain redelivered transactions.
    """

    location: Location

    @property
    def table(self) -> DatedTable:
        """The underlying table."""
        schema = {**GOLD, "last_proc_date": "date"}
        return DatedTable(self.location, schema, date_column="first_proc_date")

    def merge(self, gold_df: DataFrame) -> None:
        """Upsert Gold rows from any dates by transaction ID.

        An older date never overwrites a newer one, so merges may be repeated or reordered.
        """
        candidates_df = self._candidates(gold_df)
        if self.table.is_new():
            with small_input_partitions(gold_df.sparkSession):
                self.table.replace(self._current_rows(candidates_df))
            return
        with (
            materialized(candidates_df) as incoming_df,
            materialized(
                self.table.lookup(incoming_df.select(*_MERGE_KEY))
            ) as existing_df,
        ):
            existing_candidates_df = existing_df.selectExpr(
                *GOLD,
                "last_proc_date AS proc_date",
                "first_proc_date AS first_seen",
                "true AS is_stored",
            )
            self.table.update(
                _MERGE_KEY,
                existing_df,
                self._current_rows(incoming_df.unionByName(existing_candidates_df)),
            )

    def restate(self, ids_df: DataFrame, gold_df: DataFrame) -> None:
        """Discard the existing rows for these IDs and recompute them from all their Gold rows."""
        self.table.update(
            _MERGE_KEY,
            self.table.lookup(ids_df),
            self._current_rows(self._candidates(gold_df)),
        )

    def ids_resting_on(self, dates: Collection[date]) -> DataFrame:
        """Return the IDs whose first or last processing date is in ``dates``."""
        self.table.recover()
        matches_dates = is_in_dates(dates, "first_proc_date") | is_in_dates(
            dates, "last_proc_date"
        )
        # Unlike ``matches_dates``, these bounds enable file skipping. They drop no matches because
        # first_proc_date <= last_proc_date.
        within_upper_bound = col("first_proc_date") <= date_literal(
            max(dates, default=date.min)
        )
        within_lower_bound = col("last_proc_date") >= date_literal(
            min(dates, default=date.max)
        )
        return (
            self.table.read()
            .where(within_upper_bound & within_lower_bound & matches_dates)
            .select(*_MERGE_KEY)
        )

    @staticmethod
    def _candidates(gold_df: DataFrame) -> DataFrame:
        return _mark_incoming(gold_df).withColumn("first_seen", col("proc_date"))

    @staticmethod
    def _current_rows(candidates_df: DataFrame) -> DataFrame:
        latest_df = _get_latest_records(
            candidates_df, first_proc_date=F.min("first_seen")
        )
        return latest_df.withColumnRenamed("proc_date", "last_proc_date")


@dataclass(frozen=True)
class SalesByDay:
    """Current sales, including late-arriving and corrected rows, partitioned by sale date."""

    location: Location

    @property
    def table(self) -> DatedTable:
        """The table of revenue-eligible sales."""
        schema = {
            name: GOLD[name] for name in ("id_transaccion", "ciudad", "monto_usd")
        }
        return DatedTable(
            self.location / "sales",
            {**schema, "proc_date": "date"},
            date_column="sale_date",
        )

    @property
    def set_aside(self) -> DatedTable:
        """The table of current Gold rows that lack a valid sale date or amount."""
        return DatedTable(self.location / "set_aside", GOLD)

    def merge(self, gold_df: DataFrame) -> None:
        """Upsert Gold rows from any dates, in any order, changing only the affected partitions."""
        if self.table.is_new() and self.set_aside.is_new():
            with materialized(
                _get_latest_records(_mark_incoming(gold_df))
            ) as latest_df:
                self._update(latest_df.limit(0), latest_df)
            return
        with (
            materialized(_mark_incoming(gold_df)) as incoming_df,
            materialized(self._stored(incoming_df.select(*_MERGE_KEY))) as existing_df,
        ):
            self._update(
                existing_df, _get_latest_records(incoming_df.unionByName(existing_df))
            )

    def restate(self, ids_df: DataFrame, gold_df: DataFrame) -> None:
        """Discard the existing rows for these IDs and recompute them from all their Gold rows."""
        with materialized(self._stored(ids_df)) as existing_df:
            self._update(existing_df, _get_latest_records(_mark_incoming(gold_df)))

    def _stored(self, ids_df: DataFrame) -> DataFrame:
        """Look up these IDs in both tables and return their rows in the Gold schema."""
        lookups = [
            partial(table.lookup, ids_df) for table in (self.table, self.set_aside)
        ]
        eligible_df, ineligible_df = run_concurrently(self.location.spark, lookups)
        eligible_gold_df = eligible_df.withColumn(
            "fecha_compras", col("sale_date").cast("string")
        )
        return ineligible_df.unionByName(eligible_gold_df.drop("sale_date")).withColumn(
            "is_stored", lit(True)
        )

    def _update(self, before_df: DataFrame, after_df: DataFrame) -> None:
        updates = [
            partial(
                self.table.update,
                _MERGE_KEY,
                filter_revenue_eligible(before_df),
                filter_revenue_eligible(after_df),
            ),
            partial(
                self.set_aside.update,
                _MERGE_KEY,
                filter_revenue_ineligible(before_df),
                filter_revenue_ineligible(after_df),
            ),
        ]
        run_concurrently(self.location.spark, updates)


@dataclass(frozen=True)
class VersionHistory:
    """SCD Type 2 history of each transaction, partitioned by effective date."""

    location: Location

    @property
    def table(self) -> DatedTable:
        """The table of transaction versions."""
        schema = {**GOLD, "version_no": "int", "valid_to": "date"}
        return DatedTable(self.location, schema, date_column="valid_from")

    def rebuild(self, gold_df: DataFrame) -> None:
        """Rebuild the full history from Gold rows, which must be unique by date and ID."""
        self.table.replace(build_version_history(gold_df), self.table.dates())

    def revise(self, gold_table: DatedTable, dates: Collection[date]) -> None:
        """Apply new or republished Gold partitions, in any order.

        History is recomputed only for IDs that these partitions contain or previously contained.
        """
        if self.table.is_new():
            self.rebuild(_deduplicate_per_date(gold_table.read()))
            return
        affected_ids_df = (
            gold_table.read(dates)
            .select(*_MERGE_KEY)
            .union(self.table.read(dates).select(*_MERGE_KEY))
        )
        with materialized(affected_ids_df.distinct()) as ids_df:
            versions_df = build_version_history(
                _deduplicate_per_date(gold_table.lookup(ids_df))
            )
            self.table.update(
                [*_MERGE_KEY, "valid_from"], self.table.lookup(ids_df), versions_df
            )


def sync_serving_tables(
    lake: Lake, dates: Collection[date] | None = None, *, create: bool = True
) -> None:
    """Sync the three serving tables with the Gold partitions for ``dates`` (default: all).

    With ``create=False``, only existing tables are updated. An upsert alone cannot detect IDs
    deleted from a corrected partition, so IDs from previously synced dates are recomputed from Gold.
    """
    dates = lake.gold.dates() if dates is None else dates
    current_gold = CurrentGold(lake.root / "current")
    sales_by_day = SalesByDay(lake.root / "by_sale_date")
    history = VersionHistory(lake.root / "history")
    incoming_df = lake.gold.read(dates)
    synced_ids_df = current_gold.ids_resting_on(dates)
    # Update the current table last, so it still identifies the pending work after an interruption.
    tables = [
        table
        for table in (sales_by_day, current_gold)
        if create or table.location.exists()
    ]
    if synced_ids_df.isEmpty():
        for table in tables:
            table.merge(incoming_df)
    else:
        with (
            materialized(
                synced_ids_df.union(incoming_df.select(*_MERGE_KEY))
            ) as ids_df,
            materialized(lake.gold.lookup(ids_df)) as gold_df,
        ):
            for table in tables:
                table.restate(ids_df, gold_df)
    if create or history.location.exists():
        history.revise(lake.gold, dates)
