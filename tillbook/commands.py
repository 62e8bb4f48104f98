"""CLI command handlers."""

import logging
from argparse import Namespace
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.branches import BRANCHES
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import current_rates
from tillbook.operators.mend import COLUMN_REPAIRS
from tillbook.operators.synthetic import SAMPLE_RATES
from tillbook.plans import ingest as ingest_jobs
from tillbook.plans import serving
from tillbook.plans import transform as transform_jobs
from tillbook.plans.compact import compact_layers
from tillbook.plans.export import export_feeds, generate_delivery
from tillbook.plans.refresh import RetryPolicy, refresh_day, rerun_day
from tillbook.plans.repair import repair_layers
from tillbook.plans.replay import replay_dead_letters
from tillbook.plans.trail import write_audit_trail
from tillbook.plans.withdraw import withdraw_delivery
from tillbook.queries.catalog import QUERIES
from tillbook.reports import audit
from tillbook.reports.describe import describe_table, profile_columns
from tillbook.reports.feeds import validate_deliveries
from tillbook.schemas import RATE_LINES, to_ddl
from tillbook.session import materialize
from tillbook.sources.deliveries import (
    ArchiveSource,
    DeliverySource,
    DropFolderSource,
    InboxSource,
)
from tillbook.sources.inferred import count_malformed_lines, read_inferred
from tillbook.sources.lake import Lake
from tillbook.sources.rate_file import read_rate_file, write_rate_file
from tillbook.sources.storage import Location
from tillbook.streaming.layers import stream_ingest, stream_transform
from tillbook.streaming.rejections import OpenDeadLetters, RejectRates
from tillbook.streaming.revenue import StreamingRevenue
from tillbook.streaming.runner import StreamRunner, await_all

log = logging.getLogger(__name__)

STREAMS = ("ingest", "transform", "reject-rates", "revenue", "open-dead-letters")


class CommandFailed(Exception):
    """An expected failure that exits with a non-zero status and no stack trace."""


@dataclass(frozen=True)
class Call:
    """Parsed CLI options and the resources they resolve to."""

    spark: SparkSession
    options: Namespace

    def needed(self, name: str):
        """Return a conditionally required option, or raise ``CommandFailed`` if it is unset."""
        value = getattr(self.options, name)
        if value is None:
            raise CommandFailed(f"--{name.replace('_', '-')} is required here")
        return value

    def location(self, name: str) -> Location:
        """Return the named path option as a ``Location``."""
        return Location(self.spark, self.needed(name))

    @property
    def lake(self) -> Lake:
        """The data lake rooted at ``--lake``."""
        return Lake.at(self.location("lake"))

    @property
    def staged_lake(self) -> Lake:
        """The lake, checked for a staging layer so a mistyped path is not read as empty."""
        if not self.lake.staging.location.exists():
            raise CommandFailed(f"there is no staging layer under {self.options.lake}")
        return self.lake

    @property
    def dates(self) -> list[date] | None:
        """The processing date as a single-item list, or None for all dates."""
        return [self.options.proc_date] if self.options.proc_date else None

    @property
    def contract(self) -> Contract:
        """The data contract configured by the CLI options."""
        return Contract(
            reject_non_finite=self.options.reject_non_finite,
            mends=tuple(COLUMN_REPAIRS[name] for name in self.options.mend),
            repeats=self.options.repeats,
        )

    @property
    def deliveries(self) -> DeliverySource:
        """The delivery source selected by the CLI options."""
        if self.options.inbox:
            return InboxSource(self.location("inbox"))
        if self.options.archive:
            return ArchiveSource(self.location("archive"))
        return DropFolderSource(self.location("drop_folder"), self.needed("proc_date"))

    def rates(self, by_name: bool = False) -> DataFrame:
        """Read the current exchange rates from ``--rates``."""
        return current_rates(read_rate_file(self.location("rates"), by_name=by_name))

    def emit(self, df: DataFrame) -> None:
        """Write the DataFrame to ``--output``, or print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.show, truncate=60)


def refresh(ctx: Call) -> None:
    """Run the daily job: rebuild one date's staging, Gold and dead letters from its delivery."""
    options = ctx.options
    report = refresh_day(
        ctx.deliveries,
        ctx.lake,
        ctx.rates(),
        options.proc_date,
        run_id=options.run_id,
        retry=RetryPolicy(options.retries, options.retry_pause),
        contract=ctx.contract,
    )
    if report.failed:
        raise CommandFailed(f"the delivery of {options.proc_date} was refused")
    audit.layer_sizes(ctx.lake, report.done).show()


def ingest(ctx: Call) -> None:
    """Stage one delivery: all-or-nothing, with quarantine, or incrementally (new records only)."""
    match ctx.options.mode:
        case "strict":
            ingest_jobs.ingest_day(ctx.deliveries, ctx.lake, ctx.options.proc_date)
        case "quarantine":
            ingest_jobs.ingest_with_quarantine(ctx.deliveries, ctx.lake, ctx.dates)
        case "salvage":
            added_df = ingest_jobs.ingest_with_repair(
                ctx.deliveries, ctx.lake, ctx.dates
            )
            log.info("%d malformed lines were repaired", added_df.count())
        case "changes":
            added_df = ingest_jobs.ingest_changes(ctx.deliveries, ctx.lake, ctx.dates)
            log.info("%d records were added", added_df.count())


def transform(ctx: Call) -> None:
    """Publish Gold and dead letters for one staged date."""
    if ctx.options.keep_duplicates:
        rates_df = ctx.rates(by_name=True)
        proc_date = ctx.options.proc_date
        transform_jobs.transform_keeping_duplicates(
            ctx.lake, rates_df, proc_date, ctx.contract
        )
    else:
        proc_date = ctx.needed("proc_date")
        transform_jobs.transform_day(ctx.lake, ctx.rates(), proc_date, ctx.contract)


def backfill(ctx: Call) -> None:
    """Publish Gold and dead letters for a range of staged dates (default: all)."""
    date_range = (ctx.options.first, ctx.options.last)
    if ctx.options.rate_versions:
        rate_versions_df = ctx.spark.read.parquet(ctx.options.rate_versions)
        transform_jobs.backfill_at_historic_rates(
            ctx.staged_lake, rate_versions_df, *date_range, ctx.contract
        )
    else:
        transform_jobs.backfill(ctx.staged_lake, ctx.rates(), *date_range, ctx.contract)


def rerun(ctx: Call) -> None:
    """Overwrite one date's staging partition with corrected rows and republish that date."""
    corrected_df = ctx.spark.read.parquet(ctx.options.corrected)
    rerun_day(
        ctx.staged_lake, ctx.rates(), ctx.options.proc_date, corrected_df, ctx.contract
    )


def replay(ctx: Call) -> None:
    """Repair dead letters (city names by default) and move those that pass validation to Gold."""
    added_df = replay_dead_letters(
        ctx.staged_lake, ctx.rates(), ctx.dates, ctx.contract
    )
    log.info("%d rows were added to Gold", added_df.count())


def consolidate(ctx: Call) -> None:
    """Sync the current, by-sale-date and history serving tables for one date or all dates."""
    serving.sync_serving_tables(ctx.staged_lake, ctx.dates)


def withdraw(ctx: Call) -> None:
    """Roll back one feed's delivery in all tables and restore the sales it superseded."""
    proc_date = ctx.options.proc_date
    currency = ctx.options.currency
    withdraw_delivery(ctx.staged_lake, ctx.rates(), proc_date, currency, ctx.contract)


def repair(ctx: Call) -> None:
    """Rebuild Gold and dead-letter partitions that are out of sync with staging."""
    date_range = (ctx.options.first, ctx.options.last)
    report_df = repair_layers(ctx.staged_lake, ctx.rates(), *date_range, ctx.contract)
    ctx.emit(report_df.orderBy(~report_df.rebuilt, "proc_date", "layer"))


def compact(ctx: Call) -> None:
    """Compact small files in the staging and dead-letter layers."""
    date_range = (ctx.options.first, ctx.options.last)
    target_bytes = ctx.options.target_mb * 2**20
    ctx.emit(
        compact_layers(ctx.staged_lake, *date_range, target_bytes).orderBy(
            "layer", "proc_date"
        )
    )


def trace(ctx: Call) -> None:
    """Write an audit trail of each line's outcome in the daily job, for one or all deliveries."""
    write_audit_trail(ctx.deliveries, ctx.lake, ctx.rates(), ctx.dates, ctx.contract)


def _emit_check(ctx: Call, report_df: DataFrame, status_col: str) -> None:
    report_df = materialize(report_df)
    if report_df.isEmpty():
        raise CommandFailed("there is nothing to check")
    ctx.emit(report_df.orderBy(*report_df.columns))
    if not report_df.where(f"NOT {status_col}").isEmpty():
        raise CommandFailed(f"not every date is {status_col}")


def gate(ctx: Call) -> None:
    """Validate deliveries before ingestion; fail if any would be rejected."""
    _emit_check(ctx, validate_deliveries(ctx.deliveries, ctx.dates), "accepted")


def reconcile(ctx: Call) -> None:
    """Reconcile staged rows with the published layers; fail if any date does not balance."""
    report_df = audit.reconcile(ctx.lake, ctx.rates(), ctx.contract, ctx.dates)
    _emit_check(ctx, report_df, "balanced")


def export(ctx: Call) -> None:
    """Export staged sales in each branch's source format and schema."""
    staging = ctx.staged_lake.staging
    proc_date = ctx.options.proc_date
    if proc_date and not staging.has(proc_date):
        raise transform_jobs.NotStaged(f"nothing is staged for {proc_date}")
    destination = InboxSource(ctx.location("to"))
    export_feeds(staging.read(ctx.dates), destination, ctx.dates or (), regroup=False)


def restore(ctx: Call) -> None:
    """Restore archived deliveries as files in a new inbox, including malformed lines."""
    inbox = InboxSource(ctx.location("to"))
    if inbox.dates():
        raise CommandFailed(f"{ctx.options.to} already holds deliveries")
    inbox.restore(ArchiveSource(ctx.location("archive")))


def generate(ctx: Call) -> None:
    """Generate a synthetic delivery with injected faults, plus a rate file if none exists."""
    options = ctx.options
    inbox = InboxSource(ctx.location("to"))
    if options.proc_date in inbox.dates():
        raise CommandFailed(
            f"{options.to} already holds a delivery for {options.proc_date}"
        )
    sale_counts = {
        branch: getattr(options, f"{branch.feed}_sales") for branch in BRANCHES
    }
    fault_rates = {
        branch: getattr(options, f"{branch.feed}_faults") for branch in BRANCHES
    }
    generate_delivery(inbox, options.proc_date, sale_counts, fault_rates, options.seed)
    if not inbox.rate_file.exists():
        write_rate_file(
            ctx.spark.createDataFrame(SAMPLE_RATES, to_ddl(RATE_LINES)), inbox.rate_file
        )


def explore(ctx: Call) -> None:
    """Print the inferred schema, statistics and first rows of any CSV, JSON or Parquet file."""
    df = read_inferred(
        ctx.location("path"), ctx.options.format, ctx.options.date_column
    )
    for summary_df in (profile_columns(df), *describe_table(df).values()):
        summary_df.show(len(df.columns), truncate=60)
    df.show(10, truncate=60)
    if malformed_count := count_malformed_lines(
        ctx.location("path"), ctx.options.format
    ):
        log.warning("%d lines could not be read", malformed_count)


def stream(ctx: Call) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    if ctx.options.name != "transform" and ctx.contract != DEFAULT_CONTRACT:
        raise CommandFailed("only the transform stream takes options for the contract")
    lake = ctx.lake
    runner = StreamRunner(lake.streams, ctx.options.every)
    match ctx.options.name:
        case "ingest":
            streams = stream_ingest(
                ArchiveSource(ctx.location("archive")), lake, runner
            )
        case "transform":
            streams = stream_transform(lake, ctx.rates(), runner, ctx.contract)
        case "reject-rates":
            streams = RejectRates(lake.root / "reject_rates").start(
                lake.staging.stream(), runner
            )
        case "revenue":
            revenue = StreamingRevenue(lake.root / "revenue", ctx.rates())
            streams = revenue.start(lake.staging.stream(), runner)
        case "open-dead-letters":
            dead_letters = OpenDeadLetters(lake.root / "open_dead_letters")
            streams = dead_letters.start(lake.staging.stream(), runner)
    await_all(streams)


def query(ctx: Call) -> None:
    """Run a report or dry-run a job against a directory of Parquet tables or a lake."""
    ctx.emit(QUERIES[ctx.options.name](ctx.spark, ctx.options.data))
