"""Read lines from text files of any size in a single scan, without a shuffle.

A task can number the lines within its own splits, but does not know each split's line offset. That
is enough to detect headers. ``with_line_numbers`` computes absolute line numbers where needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, length, lit, when

from tillbook.operators.frames import skew_join
from tillbook.session import materialize
from tillbook.sources.storage import Location
from tillbook.workers import ship_library

# The split's byte offset, the line number within the split, and whether the line ends an Arrow
# batch. The flag is always set on the last line of a split.
SPLIT_COLUMNS = ("split", "line_in_split", "ends_batch")


def read_lines(
    places: Sequence[Location], *, placed: bool, **options: str
) -> DataFrame:
    """Read text files into ``raw_line``, ``file_id`` (the path) and a 1-based ``line_no``.

    If ``placed`` is true, the result includes ``SPLIT_COLUMNS`` and ``line_no`` is set for each
    file's first split. It is null in all other cases. ``options`` are passed to the Spark reader.
    """
    spark, line = places[0].spark, col("raw_line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    reader = spark.read.schema("raw_line string").options(**options)
    lines_df = reader.text(
        [location.path for location in places], lineSep="\n"
    ).selectExpr(
        "*", "_metadata.file_path AS file_id", "_metadata.file_block_start AS split"
    )
    lines_df = lines_df.withColumn("raw_line", stripped_line)
    if not placed:
        return lines_df.drop("split").withColumn("line_no", lit(None).cast("bigint"))
    ship_library(spark.sparkContext)
    schema = f"{lines_df.schema.toDDL()}, line_in_split bigint, ends_batch boolean"
    numbered_df = lines_df.mapInArrow(_count_lines, schema)
    return numbered_df.withColumn(
        "line_no", when(col("split") == 0, col("line_in_split"))
    )


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines within each split. Relies on tasks reading splits and lines sequentially."""
    current_split, line_count = None, 0
    for batch in batches:
        files, splits = batch["file_id"], batch["split"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        is_last = np.append(is_boundary.to_numpy(zero_copy_only=False), True)
        stops = np.flatnonzero(is_last) + 1
        starts = np.append(0, stops[:-1])
        line_numbers = np.arange(1, len(batch) + 1) - np.repeat(starts, stops - starts)
        if (files[0].as_py(), splits[0].as_py()) == current_split:
            line_numbers[: stops[0]] += line_count
        current_split = (files[-1].as_py(), splits[-1].as_py())
        line_count = line_numbers[-1]
        yield batch.append_column("line_in_split", line_numbers).append_column(
            "ends_batch", is_last
        )


def with_line_numbers(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows matching ``condition`` with their absolute ``line_no``.

    ``df`` must cover every line of its files. The files are scanned once, materializing only the
    matching rows and the few needed to determine each split's line count. Rows from non-text
    sources are already numbered.
    """
    if "split" not in df.columns:
        return df.where(condition)
    filtered_df = materialize(df.where(condition | col("ends_batch")))
    n_lines = F.max("line_in_split")
    line_offset = (
        F.sum(n_lines).over(Window.partitionBy("file_id").orderBy("split")) - n_lines
    )
    offsets_df = filtered_df.groupBy("file_id", "split").agg(
        line_offset.alias("earlier")
    )
    return (
        skew_join(
            filtered_df.where(condition), offsets_df, ["file_id", "split"], "left"
        )
        .withColumn(
            "line_no", coalesce("line_no", col("earlier") + col("line_in_split"))
        )
        .select(*[name for name in df.columns if name not in SPLIT_COLUMNS])
    )
