"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.tables import (
    WORD_PATTERN,
    join_on,
    pack,
    materialize_for_join,
    text_or_empty,
    unpack,
    with_offset,
)
from tillbook.operators.frames import broadcast_if_small
from tillbook.session import materialize, materialized

# A document's sampling hash (``draw``) has three radix digits; see _compute_sampling_cutoffs.
_DIGIT_BITS, _DRAW_BITS = 11, 33


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_offset(sources, col("source").asc_nulls_last(), lit(1))
    weight_idx = (col("offset") % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float,
    max_epochs: float,
    seed: int = 0
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and ``repeats``.

    ``budget`` times the total word count is allocated in proportion to ``weights`` (source, weight).
    Each source is capped at ``max_epochs`` times its size and the excess is redistributed. If all
    sources are capped, the mix falls short of the budget. Every document is repeated once per full
    epoch of its source. The fractional epoch is filled with whole documents in a pseudorandom order
    set by ``seed``, so a source misses its target by at most half of the last document considered.

    Null is treated as a regular source. A source without a finite, positive weight gets no
    allocation, and the weights of duplicate entries are summed. Null and empty texts have size 0
    and are repeated like any other document. Rows with the same id and text are sampled together.
    """
    if not (budget >= 0 and max_epochs > 0):
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    text = text_or_empty()
    packed = pack(
        docs,
        source=col("source"),
        size=regexp_count(text, lit(WORD_PATTERN)).cast("long"),
        draw=shiftrightunsigned(xxhash64(lit(seed), "doc_id", text), 64 - _DRAW_BITS),
    )
    with materialized(packed.drop("row")) as sizes:
        targets = broadcast_if_small(
            _compute_targets(_build_source_stats(sizes, weights), budget, max_epochs)
        )
        quotas = materialize_for_join(
            join_on(
                targets, _compute_sampling_cutoffs(sizes, targets), ["source"], "left"
            )
        )
    is_sampled = coalesce(col("draw") < col("cutoff"), lit(False))
    return unpack(
        join_on(packed, quotas, ["source"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        repeats=col("epochs") + is_sampled.cast("long"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, preserving the input columns."""
    required_cols = {name: col(name) for name in ("doc_id", "text", "source")}
    planned = plan_mix(pack(docs, **required_cols), weights, **options)
    copies = explode(array_repeat(lit(True), col("repeats").cast("int")))
    return unpack(planned.select("row", copies))


def _build_source_stats(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    sources = join_on(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy("source").agg(F.sum(weight).alias("weight")),
        ["source"],
        "left",
    )
    return materialize(sources.fillna(0.0, "weight"))


def _compute_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute targets by raising the words per unit weight until no more sources reach their cap."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        capped_words = F.sum(when(is_capped, cap).otherwise(0))
        stats = sources.agg(
            count_if(is_capped).alias("capped"),
            (F.sum("source_size") * budget - capped_words).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.capped == num_capped or not stats.open_weight:
            break
        words_per_weight = max(words_per_weight, stats.left / stats.open_weight)
        num_capped = stats.capped
    target = least(cap, col("weight") * words_per_weight)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's ``draw`` cutoff, below which documents fill the fractional epoch.

    Sorting a source by ``draw`` would move all its rows into one task. Instead, radix selection
    finds the cutoff one digit at a time, from the sizes summed per value of the next digit.
    """
    remaining_words = col("target") - col("epochs") * col("source_size")
    state = targets.select(
        "source", lit(0).alias("prefix"), remaining_words.alias("wanted")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("prefix"))
    for remaining_bits in range(_DRAW_BITS, 0, -_DIGIT_BITS):
        state = materialize_for_join(
            join_on(sizes, state.drop("size"), ["source"])
            .where(shiftright("draw", remaining_bits) == col("prefix"))
            .groupBy(
                "source",
                "wanted",
                shiftright("draw", remaining_bits - _DIGIT_BITS).alias("prefix"),
            )
            .agg(F.sum("size").alias("size"))
            .withColumn("wanted", col("wanted") - (cumulative_size - col("size")))
            .where("wanted >= 0 AND wanted < size")
        )
    return state.selectExpr("source", "prefix + int(2 * wanted >= size) AS cutoff")
