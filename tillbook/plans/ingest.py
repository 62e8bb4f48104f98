"""Ingest branch deliveries into the staging layer."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillbook.branches import TEXT_BRANCHES
from tillbook.functions.dates import as_date
from tillbook.operators.conform import (
    MISSING_FIELD,
    conform_feeds,
    build_quarantine_records,
    filter_malformed,
    repair_quarantined,
    add_ingestion_timestamp,
    filter_well_formed,
)
from tillbook.operators.frames import (
    materialize_lookup,
    bloom_semi_join,
    assert_rows,
    skew_join,
)
from tillbook.schemas import SALE_COLUMNS
from tillbook.session import materialize, materialized, run_concurrently
from tillbook.sources.deliveries import DeliverySource
from tillbook.sources.feed_files import WrongLayout
from tillbook.sources.lake import Lake
from tillbook.sources.tables import is_in_dates

log = logging.getLogger(__name__)


class MalformedDelivery(ValueError):
    """Raised when an entire delivery is rejected because it contains malformed lines."""


class NotDelivered(LookupError):
    """Raised when no branch has a delivery for a requested date."""


@dataclass(frozen=True)
class IngestReport:
    """The dates that were staged, and the number of malformed lines of each date that had any.

    A Parquet file that lacks a field counts as one, and ``wrong_files`` names the first per date.
    """

    staged: list[date]
    malformed_lines: dict[date, int]
    wrong_files: dict[date, str] = field(default_factory=dict)


def report_malformed_lines(records_df: DataFrame) -> IngestReport:
    """Count and log the malformed lines of each delivery that has any."""
    schema_error_expr = when(
        col("cause") == MISSING_FIELD, concat_ws(" ", "file_id", "raw_line")
    )
    summary_df = (
        filter_malformed(records_df)
        .groupBy("proc_date")
        .agg(count("*"), F.min(schema_error_expr))
    )
    report = IngestReport([], {})
    for day, n_malformed, schema_error in sorted(summary_df.collect()):
        report.malformed_lines[day] = n_malformed
        log.warning("the delivery of %s has %d malformed lines", day, n_malformed)
        if schema_error:
            report.wrong_files[day] = schema_error
            log.warning("in the delivery of %s, %s", day, schema_error)
    return report


def delivered_dates(
    deliveries: DeliverySource, dates: Collection[date] | None
) -> list[date]:
    """Return the dates to ingest, raising if a requested date has no delivery.

    Treating a missing delivery as empty would clear its staging partition.
    """
    available_dates = deliveries.dates()
    if missing_dates := sorted(set(dates or ()) - set(available_dates)):
        raise NotDelivered(
            f"nothing was delivered for {', '.join(map(str, missing_dates))}"
        )
    return available_dates if dates is None else sorted(dates)


def _read_conformed_records(
    deliveries: DeliverySource, dates: Collection[date] | None
) -> DataFrame:
    return conform_feeds(partial(deliveries.raw, dates=dates))


def ingest(
    deliveries: DeliverySource,
    lake: Lake,
    dates: Collection[date] | None = None,
    at: datetime | None = None,
) -> IngestReport:
    """Stage the deliveries for ``dates`` (default: all), overwriting only their partitions.

    A delivery with any malformed line is rejected entirely, leaving its partition unchanged.
    Multiple deliveries are validated up front so that a bad one cannot block the others. A single
    delivery is read only once: a malformed line aborts the write before anything is overwritten.
    The quarantine is cleared for each fully staged date.
    """
    dates = delivered_dates(deliveries, dates)
    records_df = _read_conformed_records(deliveries, dates)
    # Parquet schemas come from the file footers, so validating them does not scan any records.
    is_parquet = ~col("feed").isin(*[branch.feed for branch in TEXT_BRANCHES])
    report = report_malformed_lines(
        records_df if len(dates) > 1 else records_df.where(is_parquet)
    )
    accepted_dates = [day for day in dates if day not in report.malformed_lines]
    if not accepted_dates:
        return report
    is_rejected = is_in_dates(report.malformed_lines)
    # Catalyst may reorder the two filters, so the assertion itself must exempt rejected dates.
    validated_df = assert_rows(
        records_df, is_rejected | isnull("cause"), lit("a delivered line is malformed")
    )
    staged_df = add_ingestion_timestamp(validated_df.where(~is_rejected), at)
    try:
        lake.staging.replace(staged_df, accepted_dates, regroup=deliveries.mixes_dates)
    except Exception:
        if (
            len(dates) == 1
            and (report := report_malformed_lines(records_df)).malformed_lines
        ):
            return report
        raise
    lake.quarantine.clear(accepted_dates)
    return replace(report, staged=accepted_dates)


def ingest_day(
    deliveries: DeliverySource,
    lake: Lake,
    proc_date: date | str,
    at: datetime | None = None,
) -> None:
    """Stage the delivery for one processing date.

    Raises ``NotDelivered``, ``WrongLayout`` or ``MalformedDelivery`` if the
    delivery is missing or invalid.
    """
    day = as_date(proc_date)
    report = ingest(deliveries, lake, [day], at)
    if report.wrong_files:
        raise WrongLayout(report.wrong_files[day])
    if n_malformed := report.malformed_lines.get(day):
        raise MalformedDelivery(
            f"the delivery of {day} has {n_malformed} malformed lines"
        )


def ingest_with_quarantine(
    deliveries: DeliverySource,
    lake: Lake,
    dates: Collection[date] | None = None,
    at: datetime | None = None,
) -> IngestReport:
    """Stage well-formed records, and quarantine malformed lines with their location and cause."""
    dates = delivered_dates(deliveries, dates)
    records_df = conform_feeds(
        partial(deliveries.raw, dates=dates, placed=True), keep_headers=True
    )
    staged_df = add_ingestion_timestamp(filter_well_formed(records_df), at)
    # Reading the input twice is cheaper than caching it.
    writes = [
        lambda: lake.quarantine.replace(build_quarantine_records(records_df), dates),
        partial(lake.staging.replace, staged_df, dates, regroup=deliveries.mixes_dates),
    ]
    run_concurrently(lake.root.spark, writes)
    return replace(report_malformed_lines(lake.quarantine.read(dates)), staged=dates)


def ingest_with_repair(
    deliveries: DeliverySource,
    lake: Lake,
    dates: Collection[date] | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Ingest with quarantine, then move repairable lines to staging and return them.

    Reruns first overwrite the date partitions of both tables, so no line is staged twice.
    """
    dates = ingest_with_quarantine(deliveries, lake, dates, at).staged
    quarantined_df = lake.quarantine.read(dates)
    repaired_df = materialize(
        repair_quarantined(quarantined_df).drop("raw_line", "cause")
    )
    lake.staging.append(add_ingestion_timestamp(repaired_df, at))
    join_keys = ["feed", "proc_date", "file_id", "line_no"]
    lake.quarantine.rewrite(
        quarantined_df.join(repaired_df, join_keys, "left_anti"), dates
    )
    return repaired_df


def find_new_records(records_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return distinct records not in ``staged_df`` on any date, with their earliest delivery date.

    ``known_id`` distinguishes changed transactions from new ones.
    """
    # Prune by transaction date: deliveries span weeks, history spans years, and no other date can match.
    date_hash = xxhash64("fecha_transaccion").alias("day")
    pruned_df = staged_df.select("*", date_hash).join(
        materialize_lookup(records_df.select(date_hash).distinct()), "day"
    )
    history_df = bloom_semi_join(
        pruned_df.select(*SALE_COLUMNS, "proc_date", lit(True).alias("is_staged")),
        records_df.select(*SALE_COLUMNS),
    )
    incoming_df = records_df.select(*SALE_COLUMNS, "proc_date", lit(False))
    # Unlike a join, grouping treats nulls as equal and pre-aggregates duplicates before the shuffle.
    new_df = materialize(
        history_df.union(incoming_df)
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.min("proc_date").alias("proc_date"),
            bool_or("is_staged").alias("is_staged"),
        )
        .where("NOT is_staged")
    )
    staged_ids_df = bloom_semi_join(
        staged_df.select("id_transaccion"), new_df.select("id_transaccion")
    )
    known_ids_df = staged_ids_df.distinct().withColumn("known", lit(True))
    return skew_join(new_df, known_ids_df, ["id_transaccion"], "left").select(
        "proc_date", *SALE_COLUMNS, col("known").isNotNull().alias("known_id")
    )


def ingest_changes(
    deliveries: DeliverySource,
    lake: Lake,
    dates: Collection[date] | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Append only the records that are not already in staging, and return them.

    Malformed lines are skipped and logged. The operation is idempotent.
    """
    conformed_df = _read_conformed_records(
        deliveries, delivered_dates(deliveries, dates)
    )
    error_detail_exprs = [
        f"nvl2(cause, {name}, NULL) AS {name}" for name in ("file_id", "raw_line")
    ]
    projected_df = conformed_df.selectExpr(
        "proc_date", *SALE_COLUMNS, "cause", *error_detail_exprs
    )
    with materialized(projected_df) as records_df:
        report_malformed_lines(records_df)
        new_df = materialize(
            find_new_records(filter_well_formed(records_df), lake.staging.read())
        )
    lake.staging.append(add_ingestion_timestamp(new_df, at))
    return new_df
