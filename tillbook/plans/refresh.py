"""Daily pipeline: ingest, then transform, with retries and resumable runs."""

import logging
import re
import time
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import as_date, date_literal
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.plans.ingest import ingest
from tillbook.plans.transform import transform
from tillbook.sources.deliveries import DeliverySource
from tillbook.sources.lake import Lake
from tillbook.sources.storage import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 3
    pause_seconds: float = 0

    def run[T](self, name: str, step: Callable[[], T]) -> T:
        """Run the step with retries and return its result, raising if the final attempt fails."""
        for _ in range(self.times):
            try:
                return step()
            except Exception as exc:
                log.warning("%s failed and will be tried again: %s", name, exc)
                time.sleep(self.pause_seconds)
        return step()


IMMEDIATE_RETRY = RetryPolicy()


@dataclass(frozen=True)
class RefreshReport:
    """The dates that were published, and the malformed lines of those that failed at ingest."""

    run_id: str
    done: list[date]
    failed: dict[date, int]


@dataclass(frozen=True)
class _StepCheckpoint:
    """Tracks the completed dates for one step of a run, using one marker file per date."""

    location: Location

    def finished(self) -> set[date]:
        return {date.fromisoformat(name) for name in self.location.names()}

    def record(self, dates: Iterable[date]) -> None:
        for day in dates:
            (self.location / day.isoformat()).write_marker()


def refresh(
    deliveries: DeliverySource,
    lake: Lake,
    rates: DataFrame,
    dates: Collection[date | str] | None = None,
    *,
    run_id: str | None = None,
    retry: RetryPolicy = IMMEDIATE_RETRY,
    contract: Contract = DEFAULT_CONTRACT,
) -> RefreshReport:
    """Rebuild staging, Gold and dead letters from the deliveries for ``dates`` (default: all).

    A date's Gold and dead-letter partitions are written only after its ingestion succeeds. Pass
    the ``run_id`` of an interrupted run to skip its completed steps. The remaining steps run in
    full and overwrite any partial output.
    """
    dates = deliveries.dates() if dates is None else sorted(map(as_date, dates))
    run_id = run_id or uuid.uuid4().hex
    if not re.fullmatch(r"[\w-]+", run_id):
        raise ValueError(
            f"a run id has only letters, digits, hyphens and underscores: {run_id!r}"
        )
    log.info("run %s refreshes %d dates", run_id, len(dates))
    ingest_checkpoint = _StepCheckpoint(lake.root / "_runs" / run_id / "ingest")
    transform_checkpoint = _StepCheckpoint(lake.root / "_runs" / run_id / "transform")

    malformed_counts = {}
    if dates_to_ingest := set(dates) - ingest_checkpoint.finished():
        report = retry.run("ingest", lambda: ingest(deliveries, lake, dates_to_ingest))
        ingest_checkpoint.record(report.staged)
        malformed_counts = report.malformed_lines

    staged_dates = [day for day in dates if day not in malformed_counts]
    if dates_to_transform := set(staged_dates) - transform_checkpoint.finished():
        retry.run(
            "transform", lambda: transform(lake, rates, dates_to_transform, contract)
        )
        transform_checkpoint.record(dates_to_transform)
    return RefreshReport(run_id, staged_dates, malformed_counts)


def refresh_day(
    deliveries: DeliverySource,
    lake: Lake,
    rates: DataFrame,
    proc_date: date | str,
    **options,
) -> RefreshReport:
    """Run ``refresh`` for one processing date."""
    return refresh(deliveries, lake, rates, [proc_date], **options)


def rerun_day(
    lake: Lake,
    rates: DataFrame,
    proc_date: date | str,
    corrected_df: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Rebuild one date partition in all three layers from corrected staging rows.

    The rows can safely be derived from the staging partition being overwritten.
    """
    day = as_date(proc_date)
    lake.staging.rewrite(corrected_df.withColumn("proc_date", date_literal(day)), [day])
    transform(lake, rates, [day], contract)
