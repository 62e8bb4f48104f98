"""Transform the staging layer into Gold and dead letters."""

import logging
from collections.abc import Collection, Iterator, Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull

from tillbook.functions.dates import as_date, today_utc
from tillbook.functions.text import or_missing
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import (
    MissingRate,
    attach_rate,
    historic_rates,
    unrated_currency,
)
from tillbook.operators.dedupe import Repeats
from tillbook.operators.gold import gold_rows
from tillbook.schemas import GOLD
from tillbook.session import run_concurrently, small_input_partitions
from tillbook.sources.lake import Lake
from tillbook.sources.tables import DatedTable, FlatTable

log = logging.getLogger(__name__)

GOLD_WITH_RATE_SCHEMA = {**GOLD, "rate_date": "date", "factor_usd": "double"}

# Maximum number of staged rows in a multi-date batch.
ROWS_PER_WAVE = 5_000_000_000


class NotStaged(LookupError):
    """The date to be transformed has no staging partition."""


def transform(
    lake: Lake,
    rates: DataFrame,
    dates: Collection[date],
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Overwrite the Gold and dead-letter partitions for ``dates``, even if the output is empty.

    Dates are batched into one query plan, with the same result as running each separately. A missing
    rate on any date fails the job before anything is written. Batching limits shuffle space and the
    work lost to other failures; a large date gets its own batch, which also avoids a second shuffle.
    """
    for batch in batch_dates(check_rates(lake, rates, dates, contract), ROWS_PER_WAVE):
        staged = lake.staging.read(batch)
        writes = [
            partial(publish_gold, lake, staged, rates, batch, contract),
            partial(publish_dead_letters, lake, staged, batch, contract),
        ]
        with small_input_partitions(lake.root.spark):
            run_concurrently(lake.root.spark, writes)
        log.info("published the dates from %s to %s", batch[0], batch[-1])


def check_rates(
    lake: Lake,
    rates: DataFrame,
    dates: Collection[date],
    contract: Contract = DEFAULT_CONTRACT,
) -> dict[date, int]:
    """Validate exchange rate coverage and return the staged row count for each date.

    Raises ``MissingRate`` if a sale that would be published has no rate. Scanning the currency
    column is enough for nearly all dates; only those with a missing rate are deduplicated and rechecked.
    """
    currency = or_missing("moneda_origen").alias("moneda_origen")
    counts = attach_rate(
        lake.staging.read(dates).groupBy("proc_date", currency).count(), rates
    )
    by_date = counts.groupBy("proc_date").agg(
        F.sum("count"), bool_or(isnull("factor_usd"))
    )
    row_counts = dict.fromkeys(sorted(dates), 0)
    recheck_row_counts = {}
    for day, n_rows, has_missing_rate in sorted(by_date.collect()):
        row_counts[day] = n_rows
        if has_missing_rate:
            recheck_row_counts[day] = n_rows
    for batch in batch_dates(recheck_row_counts, ROWS_PER_WAVE):
        sales = contract.repeats.apply(contract.valid_sales(lake.staging.read(batch)))
        if (missing_currency := unrated_currency(sales, rates)) is not None:
            raise MissingRate(missing_currency)
    return row_counts


def publish_gold(
    lake: Lake,
    staged: DataFrame,
    rates: DataFrame,
    dates: Collection[date],
    contract: Contract,
) -> None:
    """Convert valid staged rows to USD and overwrite the corresponding Gold partitions."""
    # Deduplication shuffles dates across partitions, even if they were read separately.
    needs_repartition = lake.staging.mixes_dates or contract.repeats is not Repeats.KEEP
    lake.gold.replace(
        gold_rows(staged, rates, contract), dates, regroup=needs_repartition
    )


def publish_dead_letters(
    lake: Lake,
    staged: DataFrame,
    dates: Collection[date] = (),
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Write rejected staged rows, overwriting the corresponding dead-letter partitions."""
    lake.dead_letters.replace(
        contract.dead_letters(staged), dates, regroup=lake.staging.mixes_dates
    )


def transform_day(
    lake: Lake,
    rates: DataFrame,
    proc_date: date | str,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Transform one date, raising ``NotStaged`` if it has no staging partition."""
    day = as_date(proc_date)
    if not lake.staging.has(day):
        raise NotStaged(f"nothing is staged for {day}")
    transform(lake, rates, [day], contract)


def transform_keeping_duplicates(
    lake: Lake,
    rates: DataFrame,
    proc_date: date | str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Publish all valid sales for one date (default: today in UTC) without deduplicating."""
    transform_day(
        lake, rates, proc_date or today_utc(), replace(contract, repeats=Repeats.KEEP)
    )


def batch_dates(row_counts: Mapping[date, int], max_rows: int) -> Iterator[list[date]]:
    """Yield batches of dates totalling at most ``max_rows`` rows; a larger date gets its own batch."""
    batch, batch_rows = [], 0
    for day, n_rows in row_counts.items():
        if batch and batch_rows + n_rows > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(day)
        batch_rows += n_rows
    if batch:
        yield batch


def dates_between(
    table: DatedTable | FlatTable, first: date | str, last: date | str
) -> list[date]:
    """Return the table's dates from ``first`` to ``last``, inclusive."""
    first, last = as_date(first), as_date(last)
    return [day for day in table.dates() if first <= day <= last]


def backfill(
    lake: Lake,
    rates: DataFrame,
    first: date | str = date.min,
    last: date | str = date.max,
    contract: Contract = DEFAULT_CONTRACT,
) -> list[date]:
    """Transform every staged date from ``first`` to ``last``, and return those dates."""
    dates = dates_between(lake.staging, first, last)
    transform(lake, rates, dates, contract)
    return dates


def backfill_at_historic_rates(
    lake: Lake,
    rate_versions: DataFrame,
    first: date | str = date.min,
    last: date | str = date.max,
    contract: Contract = DEFAULT_CONTRACT,
) -> DatedTable:
    """Backfill using the exchange rates in effect on each processing date.

    Gold also stores the applied rate and its date; the returned table's schema includes both.
    """
    gold = replace(lake.gold, schema=GOLD_WITH_RATE_SCHEMA)
    if dates := dates_between(lake.staging, first, last):
        rates = historic_rates(rate_versions, dates[0], dates[-1])
        transform(replace(lake, gold=gold), rates, dates, contract)
    return gold
