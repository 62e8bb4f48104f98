"""Audits that check the published layers, before and after a run."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import is_finite
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import attach_rate, convert_to_usd, usd_amount
from tillbook.operators.dedupe import SURVIVOR_ORDER
from tillbook.operators.gold import PUBLISHED_VALUES
from tillbook.sources.lake import Lake


def _finite_sum(amount: Column) -> Column:
    return F.sum(when(is_finite(amount), amount))


def combine_daily_metrics(metric_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine metric DataFrames into one row per ``proc_date``, filling missing metrics with 0."""
    combined_df, *other_dfs = metric_dfs
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    metric_cols = [name for name in combined_df.columns if name != "proc_date"]
    return combined_df.groupBy("proc_date").agg(
        *[coalesce(F.max(name), lit(0)).alias(name) for name in metric_cols]
    )


def _count_staged_rows(
    lake: Lake, dates: Collection[date] | None, known_counts: Mapping[date, int] | None
) -> DataFrame:
    if known_counts is None:
        return (
            lake.staging.read(dates)
            .groupBy("proc_date")
            .agg(count("*").alias("staged_rows"))
        )
    counts_table = pa.table(
        {
            "proc_date": pa.array(known_counts.keys(), pa.date32()),
            "staged_rows": pa.array(known_counts.values(), pa.int64()),
        }
    )
    return lake.root.spark.createDataFrame(counts_table).where("staged_rows > 0")


def _compute_layer_metrics(
    lake: Lake,
    dates: Collection[date] | None,
    staged_rows: Mapping[date, int] | None = None,
) -> list[DataFrame]:
    gold_by_date, dead_letters_by_date = (
        layer.read(dates).groupBy("proc_date")
        for layer in (lake.gold, lake.dead_letters)
    )
    n_rows = count("*")
    return [
        _count_staged_rows(lake, dates, staged_rows),
        gold_by_date.agg(
            n_rows.alias("gold_rows"), _finite_sum(col("monto_usd")).alias("usd_total")
        ),
        dead_letters_by_date.agg(n_rows.alias("dead_letter_rows")),
    ]


def layer_sizes(
    lake: Lake,
    dates: Collection[date] | None = None,
    staged_rows: Mapping[date, int] | None = None,
) -> DataFrame:
    """Return each layer's row count and the sum of Gold's finite USD amounts, per date.

    Pass ``staged_rows`` to avoid scanning staging if these dates have been counted already.
    """
    sizes_df = combine_daily_metrics(_compute_layer_metrics(lake, dates, staged_rows))
    return sizes_df.select(
        "proc_date", "staged_rows", "gold_rows", "dead_letter_rows", "usd_total"
    )


def reconcile(
    lake: Lake,
    rates: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Reconcile staged row counts per date against dead letters, dropped duplicates and Gold.

    Duplicates are recounted from staging, so ``balanced`` is false if a layer lost or gained
    rows. ``valid_usd`` minus ``gold_usd`` is the value of the dropped duplicates. ``contract``
    must be the one under which the layers were last published or replayed.
    """
    dedup_id = when(~contract.repeats.exempt, col("id_transaccion"))
    expected_df = (
        attach_rate(contract.valid_sales(lake.staging.read(dates)), rates)
        .groupBy("proc_date")
        .agg(
            (count(dedup_id) - count_distinct(dedup_id)).alias("duplicate_rows"),
            _finite_sum(usd_amount()).alias("valid_usd"),
        )
    )
    return combine_daily_metrics(
        [*_compute_layer_metrics(lake, dates), expected_df]
    ).selectExpr(
        "proc_date",
        "staged_rows",
        "dead_letter_rows",
        "duplicate_rows",
        "gold_rows",
        "staged_rows = dead_letter_rows + duplicate_rows + gold_rows AS balanced",
        "valid_usd",
        "usd_total AS gold_usd",
    )


def diff_gold_by_contract(
    staged_df: DataFrame,
    rates: DataFrame,
    proposed: Contract,
    current: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Return old and new values of the Gold rows a contract change would add, remove or update.

    Both contracts are evaluated in one scan, and one aggregation deduplicates under both.
    """
    for contract in (current, proposed):
        contract.require_unique_ids("a preview")
    old, new = col("old"), col("new")
    # The aggregation sorts its input, so emit a sale only once when the contracts agree on it.
    both_tag, old_tag, new_tag = map(lit, range(3))
    tagged_sales = when(
        old.eqNullSafe(new), array(old.withField("under", both_tag))
    ).otherwise(array(old.withField("under", old_tag), new.withField("under", new_tag)))
    tagged_df = proposed.with_sale(current.with_sale(staged_df, "old"), "new").select(
        inline(tagged_sales)
    )

    def select_survivor(tag: Column) -> Column:
        return F.min(when(col("under") == tag, struct(*SURVIVOR_ORDER)))

    diff_df = (
        tagged_df.where(isnotnull("under"))
        .groupBy("proc_date", "id_transaccion")
        .agg(
            least(select_survivor(both_tag), select_survivor(old_tag)).alias("old"),
            least(select_survivor(both_tag), select_survivor(new_tag)).alias("new"),
        )
        .where(~old.eqNullSafe(new))
    )
    for side in ("old", "new"):
        sales_df = convert_to_usd(diff_df.select("*", f"{side}.*"), rates)
        published_values = when(isnotnull(side), struct(*PUBLISHED_VALUES))
        diff_df = sales_df.withColumn(side, published_values).select(*diff_df.columns)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return diff_df.where(~old.eqNullSafe(new)).select(
        "proc_date",
        "id_transaccion",
        change_type.alias("change"),
        *[old[name].alias(f"old_{name}") for name in PUBLISHED_VALUES],
        *[new[name].alias(f"new_{name}") for name in PUBLISHED_VALUES],
    )
