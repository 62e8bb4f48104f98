"""Compact the small files left by frequent appends, without changing the data."""

import math
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tillbook.operators.frames import materialize_lookup, union_all
from tillbook.plans.transform import dates_between, batch_dates
from tillbook.session import (
    materialize,
    overridden,
    run_concurrently,
    small_input_partitions,
    limit_partition_size,
)
from tillbook.sources.lake import Lake
from tillbook.sources.tables import DatedTable

TARGET_BYTES = 128 * 2**20

# Size limit for a batch of dates rewritten together, to bound temporary storage.
BYTES_PER_BATCH = 256 * 2**30
# Counting distinct rows holds them in memory, so limit the input size per task.
BYTES_PER_TASK = 8 * 2**20
# Size limit for a batch of dates counted together, to bound the number of tasks per shuffle.
BYTES_PER_COUNT = 16 * 2**30

# Without concurrent writers, each task sorts its rows by date, even if they all share one date.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def compact_layers(
    lake: Lake,
    first: date | str = date.min,
    last: date | str = date.max,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact staging and dead-letter tables and report file and row counts per layer and date."""
    lake.require_no_streams("a compaction")
    spark = lake.root.spark
    tables = (lake.staging, lake.dead_letters)

    def snapshot_file_sizes(table: DatedTable) -> DataFrame:
        table.prepare_write()
        return materialize(table.file_sizes(dates_between(table, first, last)))

    sizes_before = run_concurrently(
        spark, [partial(snapshot_file_sizes, table) for table in tables]
    )
    jobs = [
        partial(compact, *args, target_bytes)
        for args in zip(tables, sizes_before, strict=True)
    ]
    with small_input_partitions(spark), overridden(spark, _UNSORTED_WRITE_CONF):
        run_concurrently(spark, jobs)
    return union_all(
        map(_build_compaction_report, ("staging", "errors"), tables, sizes_before)
    )


def compact(
    table: DatedTable, file_sizes: DataFrame, target_bytes: int = TARGET_BYTES
) -> None:
    """Rewrite the date partitions in ``file_sizes`` that have more files than their size requires.

    Files are swapped through the table's journal, so an interrupted compaction loses no data.
    Streaming sink tables are rejected because the sink's metadata log references files by name.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    fragmented_sizes = {
        day: size
        for day, n_files, size in sorted(file_sizes.collect())
        if n_files > math.ceil(size / target_bytes) > 0
    }
    # Parquet files split only at row group boundaries, and writers buffer a row group in memory.
    row_group_options = {"parquet.block.size": str(BYTES_PER_TASK)}
    splittable_table = replace(table, options={**row_group_options, **table.options})
    for dates in batch_dates(fragmented_sizes, BYTES_PER_BATCH):
        task_ranges, n_tasks = [], 0
        for day in dates:
            task_ranges.append(
                (day, n_tasks, math.ceil(fragmented_sizes[day] / target_bytes))
            )
            n_tasks += task_ranges[-1][2]
        schema = f"{table.date_column} date, first_task int, n_tasks int"
        task_ranges_df = materialize_lookup(
            table.spark.createDataFrame(task_ranges, schema)
        )
        batch_df = table.read(dates).join(task_ranges_df, table.date_column)
        partition_id = col("first_task") + pmod(F.hash(*table.schema), col("n_tasks"))
        splittable_table.rewrite(batch_df.repartitionById(n_tasks, partition_id), dates)


def _build_compaction_report(
    layer: str, table: DatedTable, before: DataFrame
) -> DataFrame:
    bytes_by_date = {day: size for day, _, size in sorted(before.collect())}
    after = table.file_sizes(bytes_by_date).selectExpr(
        "proc_date", "files AS files_after"
    )
    return (
        before.toDF("proc_date", "files_before", "bytes_before")
        .join(after, "proc_date")
        .join(_row_counts(table, bytes_by_date), "proc_date")
        .select(lit(layer).alias("layer"), "*")
    )


def _row_counts(table: DatedTable, bytes_by_date: Mapping[date, int]) -> DataFrame:
    """Count total rows (``n_rows``) and distinct full rows (``n_distinct``) for each given date."""

    def count_batch(dates: Collection[date]) -> DataFrame:
        occurrences_df = table.read(dates).groupBy(*table.columns).count()
        counts_df = occurrences_df.groupBy("proc_date").agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_distinct")
        )
        with limit_partition_size(
            table.spark, sum(bytes_by_date[day] for day in dates), BYTES_PER_TASK
        ):
            return materialize(counts_df)

    return union_all(
        map(count_batch, list(batch_dates(bytes_by_date, BYTES_PER_COUNT)) or [[]])
    )
