"""DataFrame helpers that keep query plans efficient and safe on large, skewed tables."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    raise_error,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.session import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_CELL = 16

# Cap the Bloom filter at 2**19 64-bit words, regardless of the number of keys.
_BLOOM_WORD_BITS = 19


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` fills absent columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but a generator
    acts as an optimization barrier.
    """
    return rows.select("*", explode(array(value)).alias(name))


def assert_rows(rows: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Fail the job if a row violates the condition. Uses a filter so the check is never pruned."""
    return rows.where(when(condition, True).otherwise(raise_error(error_message)))


def materialize_lookup(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table before a join, and broadcast it if it is small.

    Uses the measured size rather than an estimate. Large tables fall back to a shuffle join.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return materialize(rows)
    # createDataFrame makes its session the active one, and the input may be from another session.
    return broadcast(SparkSession.active().createDataFrame(head, rows.schema))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a DataFrame and add a broadcast hint if it fits within the size limit.

    The input should be cheap to rescan. Supports scalar columns and numeric arrays.
    """
    row_bytes = lit(_BYTES_PER_CELL * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * zeroifnull(array_size(name))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed keys in ``left``.

    AQE only splits a skewed partition if both sides come directly from a shuffle and no downstream
    operator relies on their partitioning. Adding a hash of the keys to the join ensures both.
    """
    key_hash = xxhash64(*join_keys)
    joined = left.withColumn("key_hash", key_hash).join(
        right.withColumn("key_hash", key_hash), ["key_hash", *join_keys], how
    )
    return joined.drop("key_hash")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows matching ``keys`` on its columns, plus false positives, without shuffling them.

    The keys are broadcast as a bounded-size Bloom filter. The false positive rate is about 1 in 300
    for a million keys and 1 in 5 for ten million, so an exact join must follow.
    """
    return (
        _probe_bloom_filter(rows, keys, "inner")
        .where("may_match")
        .select(*rows.columns)
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` excludes, without shuffling them."""
    return (
        _probe_bloom_filter(rows, keys, "left")
        .where("may_match IS NOT TRUE")
        .select(*rows.columns)
    )


def _probe_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(
        f"shiftrightunsigned({key_hash}, {64 - _BLOOM_WORD_BITS}) AS bloom_word"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index).agg(
        expr(f"bit_or({bitmask}) AS bloom_bits")
    )
    probed = rows.select("*", word_index).join(
        broadcast(bloom_filter), "bloom_word", how
    )
    return probed.withColumn("may_match", expr(f"({bitmask}) & ~bloom_bits = 0"))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows across all shuffle partitions before a high fan-out step.

    AQE sizes tasks by their input, so it would coalesce such a small input into too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *rows.columns)


def build_date_spine(rows: DataFrame, name: str) -> DataFrame:
    """Return one row per day from the earliest to the latest ``proc_date``, as column ``name``."""
    date_range = rows.agg(
        sequence(F.min("proc_date"), F.max("proc_date")).alias("days")
    )
    return date_range.select(explode("days").alias(name))
