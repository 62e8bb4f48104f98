"""Detect and rebuild published partitions that are inconsistent with staging."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.frames import union_all
from tillbook.operators.gold import gold_rows
from tillbook.plans import transform
from tillbook.reports.audit import layer_sizes, combine_daily_metrics
from tillbook.session import materialize, run_concurrently
from tillbook.sources.lake import Lake
from tillbook.sources.tables import DatedTable, collect_distinct_dates


def diff_partitions(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count ``missing_rows`` and ``surplus_rows`` for each date partition that differs.

    Partitions are compared as multisets of full rows, so duplicates count.
    """
    signed_df = expected_df.select(*actual_df.columns, lit(1).alias("sign"))
    net_count = F.sum("sign").alias("net")
    return (
        signed_df.union(actual_df.select("*", lit(-1)))
        .groupBy(*actual_df.columns)
        .agg(net_count)
        .where("net != 0")
        .groupBy("proc_date")
        .agg(
            expr("sum(greatest(net, 0)) AS missing_rows"),
            expr("sum(greatest(-net, 0)) AS surplus_rows"),
        )
    )


def repair_layers(
    lake: Lake,
    rates: DataFrame,
    first: date | str = date.min,
    last: date | str = date.max,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Overwrite only the Gold and dead-letter partitions that a backfill would change.

    Returns the discrepancies and post-repair totals per staged date and layer. A changed row counts
    as both missing and surplus.
    """
    dates = transform.dates_between(lake.staging, first, last)
    row_counts = transform.check_rates(lake, rates, dates, contract)
    batches = list(transform.batch_dates(row_counts, transform.ROWS_PER_WAVE)) or [[]]

    def repair_table(
        table: DatedTable, build_expected: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def repair_batch(batch: Collection[date]) -> DataFrame:
            diff_df = materialize(
                diff_partitions(
                    build_expected(lake.staging.read(batch)), table.read(batch)
                )
            )
            if mismatched_dates := collect_distinct_dates(diff_df):
                table.replace(
                    build_expected(lake.staging.read(mismatched_dates)),
                    mismatched_dates,
                )
            return diff_df

        table.prepare_write()
        return union_all(map(repair_batch, batches))

    jobs = [
        partial(
            repair_table, lake.gold, partial(gold_rows, rates=rates, contract=contract)
        ),
        partial(repair_table, lake.dead_letters, contract.dead_letters),
    ]
    gold_diff_df, dead_letter_diff_df = run_concurrently(lake.root.spark, jobs)
    metrics = [
        layer_sizes(lake, dates, staged_rows=row_counts),
        gold_diff_df.toDF("proc_date", "gold_missing", "gold_surplus"),
        dead_letter_diff_df.toDF("proc_date", "errors_missing", "errors_surplus"),
    ]
    return combine_daily_metrics(metrics).selectExpr(
        "proc_date",
        """stack(2,
            'gold', gold_missing, gold_surplus, gold_missing + gold_surplus > 0,
                gold_rows, usd_total,
            'errors', errors_missing, errors_surplus, errors_missing + errors_surplus > 0,
                dead_letter_rows, NULL
        ) AS (layer, missing_rows, surplus_rows, rebuilt, stored_rows, usd_total)""",
    )
