"""Roll back one feed's delivery after it has been published."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.dates import as_date
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import MissingRate, unrated_currency
from tillbook.plans.serving import sync_serving_tables
from tillbook.plans.transform import NotStaged, transform
from tillbook.sources.lake import Lake


def withdraw_delivery(
    lake: Lake,
    rates: DataFrame,
    proc_date: date | str,
    currency: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Roll back the rows for one date and currency as if they had never been staged.

    The rows are moved unchanged to the ``withdrawn`` table. The date is then republished, restoring
    rows from other feeds that had been dropped as their duplicates, and any existing serving tables
    fall back to earlier dates. Each step is idempotent, so rerun the job if it is interrupted.
    """
    day = as_date(proc_date)
    lake.require_no_streams("a withdrawal")
    lake.staging.prepare_write()
    if not lake.staging.has(day):
        raise NotStaged(f"nothing is staged for {day}")
    staged = lake.staging.read([day])
    is_withdrawn = col("moneda_origen").eqNullSafe(currency)
    withdrawn_rows = staged.where(is_withdrawn)
    remaining_rows = staged.where(~is_withdrawn)
    if not withdrawn_rows.isEmpty():
        remaining_sales = contract.repeats.apply(contract.valid_sales(remaining_rows))
        if (missing_currency := unrated_currency(remaining_sales, rates)) is not None:
            raise MissingRate(missing_currency)
        lake.withdrawn.prepare_write()
        lake.withdrawn.rewrite(withdrawn_rows.exceptAll(lake.withdrawn.read([day])), [])
        lake.staging.rewrite(remaining_rows, [day])
    transform(lake, rates, [day], contract)
    sync_serving_tables(lake, [day], create=False)
