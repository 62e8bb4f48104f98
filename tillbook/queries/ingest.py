"""Queries that read deliveries and load them into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.branches import BUENOS_AIRES, LIMA, SANTIAGO, Branch
from tillbook.operators.conform import conform, filter_well_formed
from tillbook.plans import export, ingest, trail
from tillbook.queries.snapshot import Snapshot
from tillbook.reports import feeds
from tillbook.schemas import SALE_COLUMNS
from tillbook.session import create_scratch_folder
from tillbook.sources.deliveries import InboxSource
from tillbook.sources.rate_file import write_rate_file


def _read_text_feed(snapshot: Snapshot, branch: Branch) -> DataFrame:
    records = conform(branch, snapshot.inbox(branch).raw(branch))
    ingest.report_malformed_lines(records)
    return filter_well_formed(records).select("proc_date", *SALE_COLUMNS)


def read_santiago_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Santiago's CSV files by position into the staging schema, logging malformed lines."""
    return _read_text_feed(Snapshot(spark, data_dir), SANTIAGO)


def read_buenos_aires_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Buenos Aires' JSONL files by key into the staging schema, logging malformed lines."""
    return _read_text_feed(Snapshot(spark, data_dir), BUENOS_AIRES)


def read_lima_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Lima's typed Parquet records into the staging schema."""
    raw = Snapshot(spark, data_dir).archive.raw(LIMA)
    return conform(LIMA, raw).select("proc_date", *SALE_COLUMNS)


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending deliveries ingestion would reject and which feed is responsible."""
    return feeds.validate_deliveries(Snapshot(spark, data_dir).archive)


def ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered files, rejecting malformed deliveries, and return the staging layer."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    ingest.ingest(snapshot.inbox(), lake)
    return lake.staging.read()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the parseable records from every delivery and return the quarantined lines."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    ingest.ingest_with_quarantine(snapshot.archive, lake)
    return lake.quarantine.read().select(
        "feed",
        col("file_id").cast("bigint"),
        "line_no",
        "proc_date",
        "raw_line",
        "cause",
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records staged from malformed lines with semicolons, recased keys or a numeric id."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_with_repair(snapshot.archive, snapshot.empty_lake())


def ingest_only_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the staging history and return the inserted records."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_changes(snapshot.archive, snapshot.writable_lake())


def export_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging history in each branch's source format and read it back."""
    snapshot = Snapshot(spark, data_dir)
    outbox = InboxSource(create_scratch_folder(spark))
    export.export_feeds(snapshot.staged(), outbox, regroup=snapshot.staging.mixes_dates)
    write_rate_file(snapshot.rate_lines(), outbox.rate_file)
    return export.read_exported_records(outbox)


def trace_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail: each line's outcome and the line retained for each sale."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.empty_lake()
    trail.write_audit_trail(snapshot.archive, lake, snapshot.rates())
    id_casts = {name: col(name).cast("bigint") for name in ("file_id", "kept_file_id")}
    feed, file_id, line_no, *outcome_columns = lake.trail.schema
    return (
        lake.trail.read()
        .withColumns(id_casts)
        .select(feed, file_id, line_no, "proc_date", *outcome_columns)
    )
