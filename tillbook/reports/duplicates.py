"""Deduplication diagnostics: conflicting duplicates, id collisions and undetected redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.numbers import is_finite
from tillbook.functions.receipts import is_placeholder
from tillbook.functions.repairs import repair_id
from tillbook.functions.text import or_missing
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import attach_rate, usd_amount
from tillbook.operators.dedupe import (
    SURVIVOR_ORDER,
    get_latest_sales,
    latest_sale_order,
)
from tillbook.operators.frames import evaluate_once, skew_join
from tillbook.session import materialize

_DEDUP_KEY = ["proc_date", "id_transaccion"]


def _find_duplicate_variants(staged_df: DataFrame, contract: Contract) -> DataFrame:
    """Count the ``copies`` of each distinct valid sale, skipping ids unique within their date.

    Most ids are unique, and a pass over only the key hashes filters them out. Hash collisions
    just let a few extra rows through.
    """
    key_hash = xxhash64("proc_date", or_missing("id_transaccion")).alias("sale")
    duplicate_hashes_df = (
        staged_df.groupBy(key_hash).count().where("count > 1").select("sale")
    )
    sales_df = contract.valid_sales(staged_df)
    return (
        skew_join(
            sales_df.select("*", key_hash), duplicate_hashes_df, ["sale"], "left_semi"
        )
        .groupBy(*sales_df.columns)
        .agg(count("*").alias("copies"))
    )


def find_conflicting_duplicates(
    staged_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Find ids whose valid rows conflict within a date, so deduplication loses information."""
    return (
        _find_duplicate_variants(staged_df, contract)
        .groupBy(*_DEDUP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("n_versions"),
            count_distinct("moneda_origen").alias("n_currencies"),
            count_distinct("monto_original").alias("n_amounts"),
            count_distinct("fecha_transaccion").alias("n_dates"),
        )
        .where("n_versions > 1")
    )


def summarize_dropped_duplicates(
    staged_df: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count valid rows dropped as duplicates and sum their finite USD, per date, feed and cause.

    Only an ``exact_copy`` of the retained row is certain to be the same sale. Rows marked
    ``placeholder_id`` or ``other_feed`` are probably distinct sales; the rest are ``conflicting``.
    """
    variants_df = materialize(_find_duplicate_variants(staged_df, contract))
    variant = struct(*SURVIVOR_ORDER)
    survivors_df = variants_df.groupBy(*_DEDUP_KEY).agg(F.min(variant).alias("kept"))
    is_survivor = variant == col("kept")
    cause = (
        when(is_placeholder("id_transaccion"), "placeholder_id")
        .when(is_survivor, "exact_copy")
        .when(col("moneda_origen") != col("kept.moneda_origen"), "other_feed")
        .otherwise("conflicting")
    )
    dropped_usd = when(is_finite("usd"), col("usd") * col("dropped")).otherwise(0)
    return (
        attach_rate(skew_join(variants_df, survivors_df, _DEDUP_KEY), rates)
        .withColumns(
            {"dropped": col("copies") - is_survivor.cast("int"), "usd": usd_amount()}
        )
        .where("dropped > 0")
        .groupBy("proc_date", "moneda_origen", cause.alias("cause"))
        .agg(
            F.sum("dropped").alias("dropped_rows"),
            F.sum(dropped_usd).alias("dropped_usd"),
        )
    )


def find_id_variants(
    staged_df: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Find receipts counted more than once because their ids differ in case or padding.

    ``counted_usd`` sums the finite current amounts of all id variants. ``surplus_usd`` is the
    overcount compared with counting only the most recently delivered variant.
    """
    normalized_id = repair_id(col("id_transaccion"))
    normalized_df = evaluate_once(staged_df, "receipt", normalized_id).where(
        "receipt IS NOT NULL"
    )
    candidate_ids_df = materialize(
        normalized_df.where("receipt != id_transaccion").select("receipt").distinct()
    )
    sales_df = contract.valid_sales(
        skew_join(normalized_df, candidate_ids_df, ["receipt"], "left_semi")
    )
    usd = when(is_finite("usd"), col("usd")).otherwise(0)
    return (
        attach_rate(get_latest_sales(sales_df), rates)
        .withColumn("usd", usd_amount())
        .groupBy(normalized_id.alias("receipt"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum(usd).alias("counted_usd"),
            (F.sum(usd) - min_by(usd, struct(*latest_sale_order()))).alias(
                "surplus_usd"
            ),
        )
        .where("n_spellings > 1")
    )
