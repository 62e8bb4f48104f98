"""Deterministic sampling for tables with duplicate rows and no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
)

from tillbook.functions.draws import RandomDraws
from tillbook.operators.frames import spread

COPIES_PER_TASK = 100_000


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def add_copy_number(df: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add a zero-based ``copy_no`` that distinguishes duplicate rows regardless of partitioning.

    Duplicates are counted and then exploded back into rows. To avoid skew, heavily duplicated rows
    are first split into chunks that are distributed across the cluster.
    """
    counts_df = _count_copies(df)
    max_copy_no = col("copies") - 1
    unskewed_df = counts_df.where(col("copies") <= copies_per_task).withColumn(
        "start", lit(0)
    )
    skewed_df = counts_df.where(col("copies") > copies_per_task).withColumn(
        "start", explode(sequence(lit(0), max_copy_no, lit(copies_per_task)))
    )
    chunks_df = unskewed_df.union(spread(skewed_df))
    copy_numbers = sequence(
        "start", least(col("start") + copies_per_task - 1, max_copy_no)
    )
    return chunks_df.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each group, uniformly and without replacement.

    Adds ``sample_no`` and ``group_rows``. Each row gets a random exponential key, and the rows with
    the smallest keys are selected. Among ``n`` duplicate rows only the ``size`` smallest keys
    matter; Renyi's representation of order statistics yields these without generating the rest.
    """
    counts_df = _count_copies(df).withColumn(
        "state", RandomDraws.seeded(seed, *df.columns).state
    )
    draws = RandomDraws(col("state"))

    def add_spacing(acc: Column, i: Column) -> Column:
        return acc - log(draws.uniform(i)) / (col("copies") - i)

    candidates_df = counts_df.withColumn(
        "nth", explode(sequence(lit(0), least("copies", lit(size)) - 1))
    ).withColumn("key", aggregate(sequence(lit(0), "nth"), lit(0.0), add_spacing))
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("key", "state")
    )
    ranked_df = candidates_df.select(*df.columns, row_number.alias("sample_no"))
    group_sizes_df = counts_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("group_rows")
    )
    return ranked_df.where(col("sample_no") <= size).join(
        group_sizes_df, list(group_cols)
    )
