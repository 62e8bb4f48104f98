"""Exact profiling for any table. No statistic collects a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    isnan,
    isnotnull,
    lit,
    regexp_replace,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql import types

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import is_finite, parse_amount
from tillbook.functions.text import column
from tillbook.operators.ordered import quantile, running_totals
from tillbook.session import materialize, overridden, small_input_partitions

COLUMN_PROFILE_SCHEMA = {
    "column_name": "string",
    "column_no": "int",
    "data_type": "string",
    "n_rows": "bigint",
    "non_null": "bigint",
}

# Keeps sums and squares within the range of a double. A power of two, so scaling is exact.
_SCALE = 2.0**600
_CELLS_PER_PARTITION = 1_000_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, the table's row count and its non-null count.

    NaN counts as null.
    """
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        value = column(field.name)
        is_present = value.isNotNull()
        if isinstance(field.dataType, types.DoubleType | types.FloatType):
            is_present &= ~isnan(value)
        metadata = map(lit, (field.name, position, field.dataType.simpleString()))
        column_stats.append(struct(*metadata, count("*"), count_if(is_present)))
    profile_df = df.agg(array(*column_stats).alias("entries")).select(inline("entries"))
    return profile_df.toDF(*COLUMN_PROFILE_SCHEMA)


def describe_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each group's finite values.

    ``n_other`` counts the group's remaining rows. ``weight`` is an optional frequency weight.
    """
    counts_df = df.groupBy(
        *group_cols, when(is_finite(value_col), value_col).alias("value")
    ).agg(F.sum(lit(1) if weight is None else weight).alias("n_rows"))
    value, n = col("value"), col("n")
    weighted_df = counts_df.withColumn(
        "n", when(value.isNotNull(), col("n_rows")).otherwise(0)
    )
    sums = {"sum": value * n, "small_sum": value / _SCALE * n}
    cumulative_df = running_totals(
        weighted_df.withColumns(sums), group_cols, "value", ["n", *sums]
    )
    unscaled_mean = try_divide("sum_total", "n_total")
    scaled_mean = try_divide("small_sum_total", "n_total") * _SCALE
    mean = when(is_finite(unscaled_mean), unscaled_mean).otherwise(scaled_mean)

    def compute_std(scale: float) -> Column:
        deviation = value * scale - mean * scale
        return sqrt(try_divide(F.sum(n * deviation * deviation), F.sum(n) - 1)) / scale

    max_abs = F.max(F.abs(value))
    std = when(max_abs > 1e100, compute_std(1 / _SCALE)).when(
        max_abs < 1e-100, compute_std(_SCALE)
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(n).alias("n_values"),
        F.sum(col("n_rows") - n).alias("n_other"),
        F.max(mean).alias("mean"),
        std.otherwise(compute_std(1.0)).alias("std"),
        F.min(value).alias("min_value"),
        quantile("value", "n", 0.25).alias("q1"),
        quantile("value", "n", 0.5).alias("median"),
        quantile("value", "n", 0.75).alias("q3"),
        F.max(value).alias("max_value"),
    )


def describe_date_values(
    df: DataFrame, group_cols: Sequence[str], date_col: Column
) -> DataFrame:
    """Compute each group's date count, min and max, plus its mean and quartiles in epoch days."""
    return describe_numbers(df, group_cols, unix_date(date_col).cast("double")).select(
        *group_cols,
        col("n_values").alias("n_dates"),
        "n_other",
        date_from_unix_date(col("min_value").cast("int")).alias("first_date"),
        date_from_unix_date(col("max_value").cast("int")).alias("last_date"),
        *[col(name).alias(f"{name}_day") for name in ("mean", "q1", "median", "q3")],
    )


def _unpivot_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(
        list(group_cols), list(map(column, columns)), "column_name", "value"
    )


def _compute_with_bounded_partitions(summary_df: DataFrame, n_cells: int) -> DataFrame:
    """Materialize a summary with enough partitions to bound task size even if all cells differ."""
    spark = summary_df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_cells // _CELLS_PER_PARTITION
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with small_input_partitions(spark), overridden(spark, shuffle_conf):
        return materialize(summary_df)


def describe_text(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the non-null count, distinct count and most frequent value per group and column."""
    cells_df = _unpivot_columns(df, group_cols, columns)
    counts_df = cells_df.groupBy(*group_cols, "column_name", "value").agg(
        count("value").alias("n")
    )
    summary_df = counts_df.groupBy(*group_cols, "column_name").agg(
        F.sum("n").alias("n_values"),
        count("value").alias("n_unique"),
        F.max(struct("n", "value"))["value"].alias("top_value"),
        F.max("n").alias("top_count"),
    )
    return _compute_with_bounded_partitions(summary_df, df.count() * len(columns))


def value_shapes(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count values by pattern per group and column, with the minimum value as an example.

    A pattern replaces each run of digits with ``9`` and each run of letters with ``A``, so that
    formats such as ``9,9``, ``$ 9`` or ``9/9/9`` stand out even when rare.
    """
    masked_letters = regexp_replace("value", r"[\p{L}\p{M}]++", "A")
    pattern = regexp_replace(masked_letters, r"\p{Nd}++", "9").alias("shape")
    # Pre-aggregate equal values so that the regexes run on far fewer rows.
    patterns_df = (
        _unpivot_columns(df, group_cols, columns)
        .groupBy(*group_cols, "column_name", "value")
        .count()
        .groupBy(*group_cols, "column_name", pattern)
        .agg(F.sum("count").alias("n_rows"), F.min("value").alias("example"))
    )
    return _compute_with_bounded_partitions(patterns_df, df.count() * len(columns))


def describe_cells(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize each group's string ``value`` by its majority type: number, date or text.

    ``n_typed`` counts the numbers or dates of that type. Date statistics are in epoch days.
    """
    value, n = col("value"), col("count")
    amount = parse_amount(value)
    epoch_day = unix_date(parse_day(value))
    counts_df = cells_df.where(value.isNotNull()).groupBy(*group_cols, "value").count()
    typed_df = counts_df.withColumns({"amount": amount, "day": epoch_day}).select(
        *counts_df.columns,
        when(is_finite("amount"), "number")
        .when(isnotnull("day"), "date")
        .alias("kind"),
        coalesce("amount", "day").alias("number"),
    )
    typed_df = materialize(typed_df)

    def is_majority(kind: str) -> Column:
        return 2 * F.sum(when(col("kind") == kind, n)) > F.sum(n)

    kind = (
        when(is_majority("number"), "number")
        .when(is_majority("date"), "date")
        .otherwise("text")
    )
    summary_df = typed_df.groupBy(*group_cols).agg(
        kind.alias("kind"),
        F.sum(n).alias("n_values"),
        count("*").alias("n_unique"),
        F.max(struct(n, value))["value"].alias("top_value"),
        F.max(n).alias("top_count"),
    )
    join_keys = [*group_cols, "kind"]
    numeric_stats_df = describe_numbers(
        typed_df.where("kind IS NOT NULL"), join_keys, col("number"), n
    )
    numeric_stats_df = numeric_stats_df.drop("n_other").withColumnRenamed(
        "n_values", "n_typed"
    )
    return summary_df.join(numeric_stats_df, join_keys, "left").fillna(0, "n_typed")


def describe_table(df: DataFrame) -> dict[str, DataFrame]:
    """Return summary statistics for each column type present: ``numbers``, ``dates``, ``text``.

    Timestamps are cast to dates.
    """

    def get_columns_of_type(*data_types: type) -> list[str]:
        return [
            field.name for field in df.schema if isinstance(field.dataType, data_types)
        ]

    def cast_and_unpivot(columns: list[str], data_type: str) -> DataFrame:
        cast_cols = [column(name).cast(data_type).alias(name) for name in columns]
        return df.select(*cast_cols).unpivot([], None, "column_name", "cell")

    group_cols, cell = ["column_name"], col("cell")
    summaries = {}
    if columns := get_columns_of_type(types.NumericType):
        summaries["numbers"] = describe_numbers(
            cast_and_unpivot(columns, "double"), group_cols, cell
        )
    if columns := get_columns_of_type(
        types.DateType, types.TimestampType, types.TimestampNTZType
    ):
        summaries["dates"] = describe_date_values(
            cast_and_unpivot(columns, "date"), group_cols, cell
        )
    if columns := get_columns_of_type(types.StringType):
        summaries["text"] = describe_text(df, [], columns)
    return summaries
