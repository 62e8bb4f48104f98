"""Approximate profiling in a single scan, shuffling only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from tillbook.functions.numbers import is_finite
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract, with_amount
from tillbook.session import materialize

# Entries per level. Keeps the quantile rank error within 0.05% with high probability.
KLL_SKETCH_K = 8_192
# Keep the 2**14 smallest hashes: distinct counts are exact up to that, then typically within 0.8%.
THETA_LG_NOM_ENTRIES = 14
# Partial sketches are merged in this many groups before the final merge.
NUM_MERGE_GROUPS = 64


def estimate_amount_quartiles(staged_df: DataFrame) -> DataFrame:
    """Estimate quartiles of each feed's finite amounts, per date and for ``ALL`` dates.

    KLL sketches are merged per group of partitions, then per date, and finally across dates.
    """
    merged_sketch = kll_merge_agg_double("sketch", KLL_SKETCH_K).alias("sketch")
    daily_df = materialize(
        with_amount(staged_df)
        .where(is_finite("monto"))
        .groupBy("moneda_origen", "proc_date", _merge_group_id())
        .agg(kll_sketch_agg_double("monto", KLL_SKETCH_K).alias("sketch"))
        .groupBy("moneda_origen", col("proc_date").cast("string").alias("period"))
        .agg(merged_sketch)
    )
    overall_df = daily_df.groupBy("moneda_origen", lit("ALL")).agg(merged_sketch)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return daily_df.union(overall_df).select(
        "moneda_origen",
        "period",
        kll_sketch_get_n_double("sketch").alias("n_values"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(p)).alias(name)
            for name, p in quartiles.items()
        ],
    )


def _merge_group_id() -> Column:
    return spark_partition_id() % NUM_MERGE_GROUPS


def estimate_distinct_transactions(
    staged_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Estimate distinct valid ids per date, over a rolling seven days, and cumulatively.

    Daily theta sketches are unioned across dates. They depend only on the set of ids, so
    duplicates and row order do not affect the estimates.
    """
    # The sketch ignores empty strings, which are valid ids here, so hash the ids first.
    sketch = theta_sketch_agg(xxhash64("id_transaccion"), THETA_LG_NOM_ENTRIES)
    merged_sketch = theta_union_agg("sketch", THETA_LG_NOM_ENTRIES)
    daily_df = (
        contract.valid_sales(staged_df)
        .groupBy("proc_date", _merge_group_id())
        .agg(count("*").alias("valid_rows"), sketch.alias("sketch"))
        .groupBy("proc_date")
        .agg(F.sum("valid_rows").alias("valid_rows"), merged_sketch.alias("sketch"))
    )

    def estimate_distinct(window: WindowSpec) -> Column:
        return theta_sketch_estimate(merged_sketch.over(window))

    # There is one row per date, so this unpartitioned window stays small.
    date_window = Window.orderBy(unix_date("proc_date"))
    return daily_df.select(
        "proc_date",
        "valid_rows",
        theta_sketch_estimate("sketch").alias("ids_day"),
        estimate_distinct(date_window.rangeBetween(-6, 0)).alias("ids_7_days"),
        estimate_distinct(date_window).alias("ids_to_date"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find all values with a relative frequency of at least ``support``, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows.
    It is sized to keep the error within ``support / 4``, and the threshold is ``0.75 * support``.
    """
    n_counters = round(16 / support)
    top_k = round(2 / support)
    partial_df = df.groupBy(_merge_group_id()).agg(
        count("*").alias("n_rows"),
        *[
            expr(f"approx_top_k_accumulate(`{c}`, {n_counters}) AS `{c}`")
            for c in columns
        ],
    )
    # Group by a constant, because a global sketch merge fails on an empty table.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("n_rows").alias("total_rows"),
        *[expr(f"approx_top_k_combine(`{c}`, {n_counters}) AS `{c}`") for c in columns],
    )
    top_k_exprs = [
        expr(f"approx_top_k_estimate(`{c}`, {top_k}) AS `{c}`") for c in columns
    ]
    return (
        merged_df.select("total_rows", *top_k_exprs)
        .unpivot("total_rows", None, "column_name", "top")
        .select(
            "column_name", inline("top").alias("column_value", "est_rows"), "total_rows"
        )
        .where(col("column_value").isNotNull())
        .where(col("est_rows") >= 0.75 * support * col("total_rows"))
    )
