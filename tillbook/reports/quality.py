"""Data quality reports: contract rejections, their resolution, and issues in accepted rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    when,
)

from tillbook.branches import BRANCHES
from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import is_finite
from tillbook.functions.receipts import is_placeholder
from tillbook.functions.text import or_missing, recode
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.frames import evaluate_once, bloom_semi_join
from tillbook.operators.sampling import sample_per_group
from tillbook.schemas import SALE_COLUMNS


def rejection_summary(
    staged_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the rows that violate each rule, multiple rules and any rule, per date and feed."""
    n_violations = sum(rule.broken.cast("int") for rule in contract.rules)
    return (
        contract.check(staged_df)
        .groupBy("proc_date", "moneda_origen")
        .agg(
            count("*").alias("staged_rows"),
            *[count_if(rule.broken).alias(rule.name) for rule in contract.rules],
            count_if(n_violations > 1).alias("two_reasons"),
            count_if(~col("is_valid")).alias("rejected_rows"),
        )
        .withColumn("reject_rate", col("rejected_rows") / col("staged_rows"))
    )


def rejection_sample(
    staged_df: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Draw a reproducible random sample of rejected rows per date and reason for manual review."""
    group_cols = ["proc_date", "motivo_rechazo"]
    rejected_df = contract.rejected(staged_df).select(*group_cols, *SALE_COLUMNS)
    sample_df = sample_per_group(rejected_df, group_cols, sample_size, seed)
    return sample_df.select(*group_cols, "sample_no", "group_rows", *SALE_COLUMNS)


def _daily_outcomes(checked_df: DataFrame) -> DataFrame:
    """Aggregate the ``rejected_rows`` count and ``has_valid`` flag per id and date.

    This limits skew: even a placeholder id ends up with at most one row per date.
    """
    return checked_df.groupBy("id_transaccion", "proc_date").agg(
        count_if(~col("is_valid")).alias("rejected_rows"),
        bool_or("is_valid").alias("has_valid"),
    )


def rejection_resolution(
    staged_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Report whether and when a valid version arrived for each id that was ever rejected."""
    proc_date = col("proc_date")
    rejected_on = when(col("rejected_rows") > 0, proc_date)
    first_rejected = F.min(rejected_on).over(Window.partitionBy("id_transaccion"))
    is_resolved = col("has_valid") & (proc_date >= col("first_rejected"))
    last_date = staged_df.agg(F.max(proc_date)).scalar()
    checked_df = contract.check(staged_df).withColumn(
        "id_transaccion", or_missing("id_transaccion")
    )
    rejected_ids_df = checked_df.where("NOT is_valid").select("id_transaccion")
    return (
        _daily_outcomes(bloom_semi_join(checked_df, rejected_ids_df))
        .withColumn("first_rejected", first_rejected)
        .where(col("first_rejected").isNotNull())
        .groupBy("id_transaccion")
        .agg(
            F.sum("rejected_rows").alias("rejected_rows"),
            F.min("first_rejected").alias("first_rejected"),
            F.max(rejected_on).alias("last_rejected"),
            F.min(when(is_resolved, proc_date)).alias("resolved_on"),
        )
        .withColumn(
            "days_open", datediff(coalesce("resolved_on", last_date), "first_rejected")
        )
    )


def city_currency(city: Column) -> Column:
    """Map a city to its branch's currency."""
    return recode(city, {branch.city: branch.currency for branch in BRANCHES})


def stricter_rules_impact(staged_df: DataFrame) -> DataFrame:
    """Count the currently accepted rows each stricter rule would reject, per date and feed."""
    sale_date = col("sale_date")
    violations = {
        "non_finite": ~is_finite("monto"),
        "missing_id": is_placeholder("id_transaccion"),
        "bad_date": sale_date.isNull(),
        "future_date": sale_date > col("proc_date"),
        "wrong_city": city_currency(col("ciudad")) != col("moneda_origen"),
    }
    accepted_df = DEFAULT_CONTRACT.accepted(staged_df)
    return (
        evaluate_once(accepted_df, "sale_date", parse_day(col("fecha_transaccion")))
        .groupBy("proc_date", "moneda_origen")
        .agg(
            count("*").alias("valid_rows"),
            *[
                count_if(is_violated).alias(name)
                for name, is_violated in violations.items()
            ],
            count_if(reduce(or_, violations.values())).alias("any_rule"),
        )
    )
