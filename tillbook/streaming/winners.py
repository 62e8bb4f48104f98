"""Streaming deduplication of sales by key, backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tillbook.operators.dedupe import first_row_per_key


def deduplicate_stream(
    sales_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Keep the top-ranked sale seen so far for each key, according to ``order_by``.

    In update mode, this emits one row for each key in the micro-batch. ``is_new`` marks keys not
    seen in any earlier batch, which have no stored row to supersede. Duplicates are partially
    aggregated before the shuffle, and the state holds one row per key.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    timestamped_df = sales_df.withColumn("batch", current_timestamp())
    is_new = F.min("batch") == F.max("batch")
    return first_row_per_key(
        timestamped_df, key_columns, order_by, is_new=is_new, **aggregates
    ).drop("batch")
