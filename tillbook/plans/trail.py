"""Line-level audit trail of the daily run, recording the outcome of each delivered line."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillbook.operators.conform import conform_feeds
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.currency import convert_to_usd
from tillbook.operators.dedupe import SURVIVOR_ORDER, first_row_per_key
from tillbook.operators.frames import skew_join
from tillbook.plans.ingest import delivered_dates
from tillbook.session import materialized
from tillbook.sources.deliveries import DeliverySource
from tillbook.sources.lake import Lake
from tillbook.sources.tables import collect_distinct_dates, is_in_dates
from tillbook.sources.text_files import with_line_numbers

_LINEAGE_COLUMNS = ("file_id", "line_no", "feed")
_DEDUP_KEY = ["proc_date", "id_transaccion"]


def write_audit_trail(
    deliveries: DeliverySource,
    lake: Lake,
    rates: DataFrame,
    dates: Collection[date] | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Overwrite the audit trail for ``dates`` (default: all), including rejected deliveries."""
    contract.require_unique_ids("a trail")
    dates = delivered_dates(deliveries, dates)
    records = conform_feeds(
        partial(deliveries.raw, dates=dates, placed=True), keep_headers=True
    )
    with materialized(with_line_numbers(records.drop("raw_line"), lit(True))) as lines:
        lake.trail.replace(classify_line_outcomes(lines, rates, contract), dates)


def classify_line_outcomes(
    lines: DataFrame, rates: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Label each conformed line with its outcome in the ``fate`` column.

    The outcome is header, malformed, blocked, dead_letter, gold or duplicate. A line is blocked if
    another line with the same processing date is malformed. Gold and duplicate lines reference the
    line retained by deduplication, with ties broken by file and line number.
    """
    cause = col("cause")
    is_blocked = is_in_dates(collect_distinct_dates(lines.where(cause != "header")))
    outcome = (
        when(cause == "header", "header")
        .when(cause.isNotNull(), "malformed")
        .when(is_blocked, "blocked")
        .when(~col("is_valid"), "dead_letter")
    )
    checked = contract.check(lines).withColumn("fate", outcome)
    unpublished = checked.where("fate IS NOT NULL").select(
        *_LINEAGE_COLUMNS,
        "proc_date",
        "fate",
        when(cause.isNull(), col("id_transaccion")).alias("id_transaccion"),
        expr("if(fate = 'dead_letter', motivo_rechazo, NULL) AS motivo_rechazo"),
    )

    validated = contract.with_sale(lines.where(cause.isNull() & ~is_blocked), "sale")
    sales = validated.where("sale IS NOT NULL").select(*_LINEAGE_COLUMNS, "sale.*")
    deduplicated = convert_to_usd(
        first_row_per_key(sales, _DEDUP_KEY, [*SURVIVOR_ORDER, *_LINEAGE_COLUMNS]),
        rates,
    ).select(
        *_DEDUP_KEY,
        "monto_usd",
        *[col(name).alias(f"kept_{name}") for name in _LINEAGE_COLUMNS],
    )
    is_survivor = expr(
        " AND ".join(f"{name} = kept_{name}" for name in _LINEAGE_COLUMNS)
    )
    published = skew_join(
        sales.select(*_LINEAGE_COLUMNS, *_DEDUP_KEY), deduplicated, _DEDUP_KEY
    ).withColumns(
        {
            "fate": when(is_survivor, "gold").otherwise("duplicate"),
            "monto_usd": when(is_survivor, col("monto_usd")),
        }
    )
    return published.unionByName(unpublished, allowMissingColumns=True)
