"""Exact order statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    expr,
    floor,
    inline,
    lead,
    shiftright,
    spark_partition_id,
    when,
)

from tillbook.operators.frames import (
    materialize_lookup,
    get_shuffle_partitions,
    spread,
    union_all,
)
from tillbook.session import materialize

# Gap detection is hierarchical: blocks of 2**21 numbers, then 2**42, then the full range.
_BLOCK_BITS = (21, 42, 63)


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each weight ``w``, add the group total ``w_total`` and inclusive running sum ``w_so_far``.

    Rows must be unique by ``group_cols`` and ``order_col``, and group columns must not be null.
    A window over a whole group would run in one task, so rows are range-partitioned evenly, summed
    within each partition, and offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned = df.repartitionByRange(*group_cols, order_col).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("range_no")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*[F.sum(w).alias(w) for w in weight_cols])
        .select(
            *range_keys,
            *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols],
            *[
                (F.sum(w).over(cumulative_window) - col(w)).alias(f"{w}_before")
                for w in weight_cols
            ],
        )
    )
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(get_shuffle_partitions(df), "range_no")
        .withColumns({f"{w}_within": F.sum(w).over(range_window) for w in weight_cols})
        .join(materialize_lookup(offsets), range_keys)
        .selectExpr(
            *df.columns,
            *[f"{w}_total" for w in weight_cols],
            *[f"{w}_before + {w}_within AS {w}_so_far" for w in weight_cols],
        )
    )


def quantile(value_col: str, weight_col: str, probability: float) -> Column:
    """Build an exact quantile aggregate over ``running_totals`` output, with linear interpolation."""
    position = (col(f"{weight_col}_total") - 1) * probability

    def value_at(rank: Column) -> Column:
        return F.min(when(col(f"{weight_col}_so_far") > rank, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    # Use a weighted average for opposite signs, where subtracting very large values could overflow.
    weighted_avg = lower * (1 - fraction) + upper * fraction
    return when((lower < 0) & (upper > 0), weighted_avg).otherwise(
        lower + (upper - lower) * fraction
    )


def pack_bitmaps(
    df: DataFrame, group_col: str, number_col: str, *aggregates: Column
) -> DataFrame:
    """Pack each group's numbers into 64-bit bitmaps (``bits``), each starting at ``base``.

    For a dense sequence, this shuffles 1/64 as many rows as ``distinct``.
    """
    bitmap = expr(f"bit_or(shiftleft(1L, int({number_col} & 63))) AS bits")
    return df.groupBy(group_col, expr(f"{number_col} & -64 AS base")).agg(
        bitmap, *aggregates
    )


def _find_bitmap_runs(bitmaps: DataFrame, group_col: str) -> DataFrame:
    """Return runs (``low``, ``high``) of consecutive numbers in each ``pack_bitmaps`` bitmap."""

    def find_run_boundaries(shifted_bits: str) -> Column:
        is_boundary = f"bit_get(bits & ~{shifted_bits}, int(n - base)) = 1"
        return expr(f"filter(sequence(base, base + 63), n -> {is_boundary})")

    starts = find_run_boundaries("shiftleft(bits, 1)")
    ends = find_run_boundaries("shiftrightunsigned(bits, 1)")
    return spread(bitmaps).select(
        group_col, inline(arrays_zip(starts, ends)).alias("low", "high")
    )


def find_gaps(df: DataFrame, group_col: str, number_col: str) -> DataFrame:
    """Return the maximal missing ranges between each group's numbers, which must be non-negative.

    Each level finds the gaps within its blocks and passes one span per block to the next level, so
    no window partition exceeds about two million rows, regardless of group size.
    """
    spans = materialize(
        _find_bitmap_runs(pack_bitmaps(df, group_col, number_col), group_col)
    )
    gaps = []
    for block_bits in _BLOCK_BITS:
        blocks = spans.withColumn("block", shiftright("low", block_bits))
        next_low = lead("low").over(
            Window.partitionBy(group_col, "block").orderBy("low")
        )
        gaps.append(
            blocks.select(
                group_col,
                (col("high") + 1).alias("first_missing"),
                (next_low - 1).alias("last_missing"),
            ).where("first_missing <= last_missing")
        )
        spans = blocks.groupBy(group_col, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps)
