"""Shared DataFrame transformations. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from tillbook.operators.frames import broadcast_if_small
from tillbook.session import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def pack(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``temp_columns``."""
    return rows.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in names], *_alias_columns(new_columns)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a join input and broadcast it only if its measured size is small enough."""
    return broadcast_if_small(materialize(rows))


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Perform a null-safe join on keys that may be heavily skewed in ``left``.

    A null-safe join shuffles on derived expressions, so no other operator can depend on its
    partitioning. This leaves adaptive query execution free to split skewed partitions.
    """
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_by_id(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` occurs in ``ids_df`` and the remaining rows.

    The ids are packed into 64-bit masks. With dense ids, the masks stay small enough to broadcast
    for up to about 67 million rows, which avoids shuffling the text just to filter it.
    """
    word_index = shiftright(col("doc_id").cast("long"), 6).alias("id_word")
    bit = "int(coalesce(doc_id, 0) & 63)"
    masks = ids_df.groupBy(word_index).agg(
        expr(f"bit_or(shiftleft(1L, {bit})) AS id_mask")
    )
    joined = join_on(
        docs.select("*", word_index), materialize_for_join(masks), ["id_word"], "left"
    )
    is_match = expr(f"bit_get(coalesce(id_mask, 0L), {bit}) = 1")
    return tuple(
        joined.where(condition).select(*docs.columns)
        for condition in (is_match, ~is_match)
    )


def with_offset(rows: DataFrame, sort_key: Column, size: Column) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` ordered by a unique ``sort_key``.

    Sizes are summed per range partition, so only the partition totals go through a single task.
    """
    partitioned = materialize(
        rows.repartitionByRange(sort_key).withColumn("range_no", spark_partition_id())
    )
    totals = partitioned.groupBy("range_no").agg(F.sum(size).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("range_no")) - col("total")
    local_offset = (
        F.sum(size).over(Window.partitionBy("range_no").orderBy(sort_key)) - size
    )
    return partitioned.join(
        totals.select("range_no", partition_offset.alias("before")), "range_no"
    ).select(*rows.columns, (col("before") + local_offset).alias("offset"))
