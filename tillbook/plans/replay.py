"""Reprocess dead letters using a contract with repair rules, without running a backfill."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators.contract import Contract
from tillbook.operators.currency import convert_to_usd
from tillbook.operators.dedupe import deduplicate_sales
from tillbook.operators.mend import mend_cities
from tillbook.session import materialize, materialized
from tillbook.sources.lake import Lake
from tillbook.sources.tables import collect_distinct_dates

CITY_REPAIR_CONTRACT = Contract(mends=(mend_cities,))


def _unpack_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Expand each dead letter's ``raw_record`` into top-level columns for revalidation."""
    return dead_letters_df.withColumnRenamed("motivo_rechazo", "first_reason").select(
        "*", "raw_record.*"
    )


def replay_dead_letters(
    lake: Lake,
    rates: DataFrame,
    dates: Collection[date] | None = None,
    contract: Contract = CITY_REPAIR_CONTRACT,
) -> DataFrame:
    """Move dead letters that pass ``contract`` to their Gold partitions and return the new rows.

    Transactions already in Gold for that date are left unchanged. Rows are appended to Gold before
    their dead letters are removed, so an interrupted replay loses no data and is safe to rerun.
    """
    contract.require_unique_ids("a replay")
    lake.dead_letters.prepare_write()
    valid_df = contract.valid_sales(_unpack_dead_letters(lake.dead_letters.read(dates)))
    with materialized(deduplicate_sales(valid_df)) as recovered_df:
        affected_dates = collect_distinct_dates(recovered_df)
        new_df = recovered_df.join(
            lake.gold.read(affected_dates), ["proc_date", "id_transaccion"], "left_anti"
        )
        new_gold_df = materialize(
            convert_to_usd(new_df, rates).select(*lake.gold.columns)
        )
    lake.gold.append(new_gold_df)

    rejected_df = contract.rejected(
        _unpack_dead_letters(lake.dead_letters.read(affected_dates))
    )
    lake.dead_letters.rewrite(
        rejected_df.withColumn("motivo_rechazo", col("first_reason")), affected_dates
    )
    return new_gold_df
