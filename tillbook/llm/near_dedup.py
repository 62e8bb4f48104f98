"""Group near-duplicates by min-max hashing and verify every match on the full shingle sets.

No step enumerates the pairs in a bucket, and none drops a candidate:

1. Documents that share a band share a bucket. Overlapping buckets are merged into neighbourhoods,
   so that each text is shuffled about once rather than once per band.
2. A neighbourhood is compared in blocks of bounded size, each of which emits only its connected
   components. Most fit in one block. Larger ones are partitioned twice with different hash seeds,
   which connects a large group of duplicates at a cost linear in its size.
3. That resolves all pairs except those with a stray: a document outside the largest component of
   a multi-block neighbourhood. Stray blocks are compared with all other blocks. If there are many
   strays, as when unrelated texts share a passage, those with too few shingles in common with any
   other document are pruned first.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.minmax import Banding, find_linked_components
from tillbook.llm.tables import (
    join_on,
    pack,
    materialize_for_join,
    split_by_id,
    text_or_empty,
    unpack,
)
from tillbook.llm.tasks import apply_in_slices, make_struct_array
from tillbook.llm.words import Ragged, hash_shingles
from tillbook.operators.components import add_connected_components
from tillbook.session import materialize, materialized

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and performance settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words, with A-Z lower-cased, is at least ``threshold``. ``miss_rate`` is the false negative rate
    for a pair exactly at the threshold; more similar pairs are missed far less often. The last
    three fields only affect performance: documents and shingles per block, and the maximum number
    of stray blocks compared without pruning. Above that, counting shared shingles is cheaper than
    shuffling the texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 0
    block_documents: int = 512
    block_shingles: int = 2**19
    stray_blocks: int = 16

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1], and miss_rate in (0, 1)")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text as 64-bit hashes."""
        return hash_shingles(
            texts, self.shingle_words, short_rows_whole=True
        ).counted()[0]

    def blocks(self, condition: str = "true") -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        weight = greatest(
            lit(1 / self.block_documents), col("n_shingles") / self.block_shingles
        )
        return ceil(F.sum(when(expr(condition), weight).otherwise(0)))


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` per row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true for
    rows with that id. A text shorter than a shingle counts as one shingle. Null, empty and blank
    texts have no shingles and never match. Duplicate rows are matched, counted and all returned.
    ``component_id`` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, similarity).drop("text_hash", "group")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving the input columns.

    Ties on the smallest id are broken by text hash. Texts without words belong to no group and
    are all kept.
    """
    duplicates = materialize(
        _assign_duplicate_groups(docs, similarity).where("group_size > 1")
    )
    kept_hash = F.min(when(col("kept"), col("text_hash"))).alias("kept_hash")
    keep_flags = join_on(
        duplicates, duplicates.groupBy("group").agg(kept_hash), ["group"]
    ).select(*_ROW_KEY, expr("kept AND text_hash = kept_hash AS stays"))
    candidates, unmatched = split_by_id(pack(docs, **_row_key()), duplicates)
    retained = materialize(
        join_on(candidates, keep_flags.distinct(), _ROW_KEY, "left").where(
            "stays IS NOT FALSE"
        )
    )
    canonical = retained.where("stays").dropDuplicates(_ROW_KEY)
    return unpack(unmatched).union(
        unpack(canonical.union(retained.where("stays IS NULL")))
    )


def _row_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign rows to groups, adding ``text_hash`` and ``group`` to disambiguate duplicate ids."""
    texts = docs.select("doc_id", "text").withColumns(_row_key())
    with materialized(_compute_signatures(texts, similarity)) as signatures:
        nodes = materialize(signatures.drop("buckets"))
        assignments = materialize(
            _assign_neighbourhoods(signatures, similarity).join(nodes, "node")
        )
    with materialized(_with_texts(assignments, texts)) as candidates:
        labels = materialize(_label_within_blocks(candidates, similarity))
        labels = _label_cross_block_pairs(candidates, labels, similarity)
    members = materialize(labels.join(assignments.select("node", "doc_id"), "node"))
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    labelled = nodes.join(
        join_on(members.drop("doc_id"), groups, ["component"]), "node", "left"
    )
    component_id = coalesce("least", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        coalesce("n", lit(1)).alias("group_size"),
        "text_hash",
        col("component").alias("group"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's LSH buckets and a ``node`` id that is stable only once materialized."""
    banding = Banding.for_threshold(
        similarity.threshold,
        similarity.rows_per_band,
        similarity.miss_rate,
        similarity.seed,
    )

    def compute_signature(texts: pa.Array) -> pa.Array:
        shingles = similarity.sets(texts)
        return make_struct_array(
            n_shingles=shingles.lengths, buckets=banding.buckets(shingles).to_lists()
        )

    signature = apply_in_slices(
        compute_signature, "struct<n_shingles: long, buckets: array<long>>", "text"
    )
    return texts.select(*_ROW_KEY, signature.alias("signature")).select(
        *_ROW_KEY, "signature.*", monotonically_increasing_id().alias("node")
    )


def _assign_neighbourhoods(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``places`` (neighbourhoods and their block counts) for each node sharing a bucket.

    Each bucket is keyed by its smallest node, the hub, and then assigned to the smallest hub of
    any of its nodes. This keeps a bucket in one neighbourhood without merging long bucket chains.
    """
    node_buckets = signatures.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    node_hubs = materialize(
        join_on(node_buckets, materialize_for_join(hubs), ["bucket"])
        .groupBy("node", "n_shingles")
        .agg(collect_set("hub").alias("hubs"))
        .selectExpr(
            "node", "n_shingles", "array_min(hubs) AS least", "explode(hubs) AS hub"
        )
    )
    hub_neighbourhoods = node_hubs.groupBy("hub").agg(
        F.min("least").alias("neighbourhood")
    )
    members = materialize(
        join_on(node_hubs, hub_neighbourhoods, ["hub"])
        .select("node", "n_shingles", "neighbourhood")
        .distinct()
    )
    block_counts = members.groupBy("neighbourhood").agg(
        similarity.blocks().alias("blocks")
    )
    return (
        join_on(members, block_counts, ["neighbourhood"])
        .groupBy("node")
        .agg(collect_list(struct("neighbourhood", "blocks")).alias("places"))
    )


def _with_texts(places: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts, _ = split_by_id(texts, places)
    return join_on(places, candidate_texts.distinct(), _ROW_KEY).drop(*_ROW_KEY)


def _assign_block(seed: int, block_count_col: str) -> Column:
    return pmod(xxhash64("node", lit(seed)), col(block_count_col))


def _compare(
    block_rows: DataFrame, label: str, similarity: SimilarityConfig
) -> DataFrame:
    """Per ``block``, map each matched row's label (a) to the smallest in its component (b)."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(label)
        labels = block[label].to_numpy()
        roots = find_linked_components(
            similarity.sets(block["text"].combine_chunks()), threshold
        )
        has_match = np.bincount(roots)[roots] > 1
        return pa.table({"a": labels[has_match], "b": labels[roots[has_match]]})

    blocks = block_rows.select("neighbourhood", "block", label, "text").groupBy(
        "neighbourhood", "block"
    )
    return blocks.applyInArrow(compare_block, "a long, b long")


def _label_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a match within one of its blocks."""
    hashed_block_ids = array(
        _assign_block(0, "blocks"), col("blocks") + _assign_block(1, "blocks")
    )
    block_ids = when(col("blocks") > 1, hashed_block_ids).otherwise(array(lit(0)))
    members = candidates.select("node", "text", inline("places"))
    block_rows = members.withColumn("block", explode(block_ids))
    # Each node is in few blocks, and only its per-block component roots still need connecting.
    roots = materialize(
        _compare(block_rows, "node", similarity)
        .groupBy("a")
        .agg(collect_set("b").alias("heads"))
    )
    min_root = array_min("heads")
    labelled = add_connected_components(
        roots.select("a", min_root.alias("node")),
        roots.select(min_root.alias("a"), explode("heads").alias("b")),
    )
    return labelled.select(col("a").alias("node"), "component")


def _label_cross_block_pairs(
    candidates: DataFrame, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Update the component labels with matches between documents that shared no block."""
    members = (
        candidates.select("node", "n_shingles", "text", inline("places"))
        .where("blocks > 1")
        .drop("blocks")
    )
    if members.isEmpty():
        return labels
    component_or_node = coalesce("component", "node")
    members = materialize(
        members.join(labels, "node", "left").withColumn("component", component_or_node)
    )
    unresolved = _find_unresolved_members(members, similarity)
    needs_pruning = col("stray_blocks") > similarity.stray_blocks
    previous_count = float("inf")
    # Pruning members reduces the others' shared shingles, so repeat while the count drops by >10%.
    while (
        0
        < (current_count := unresolved.where(needs_pruning).count())
        < 0.9 * previous_count
    ):
        retained = _prune_candidates(unresolved.where(needs_pruning), similarity)
        remaining = retained.unionByName(unresolved.where(~needs_pruning)).select(
            *members.columns
        )
        unresolved = _find_unresolved_members(materialize(remaining), similarity)
        previous_count = current_count
    edges = _compare(
        unresolved.withColumn("block", explode(_block_pair_ids())),
        "component",
        similarity,
    )
    all_labels = (
        labels.union(members.select("node", "component"))
        .distinct()
        .toDF("member", "node")
    )
    return add_connected_components(all_labels, edges).select(
        col("member").alias("node"), "component"
    )


def _find_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of neighbourhoods that have strays, with stray and main block counts."""
    largest_components = (
        members.groupBy("neighbourhood", "component")
        .count()
        .groupBy("neighbourhood")
        .agg(F.max(struct("count", "component"))["component"].alias("main"))
    )
    block_counts = (
        join_on(members, largest_components, ["neighbourhood"])
        .groupBy("neighbourhood", "main")
        .agg(
            similarity.blocks("component != main").alias("stray_blocks"),
            similarity.blocks("component = main").alias("main_blocks"),
        )
    )
    return join_on(
        members,
        materialize_for_join(block_counts.where("stray_blocks > 0")),
        ["neighbourhood"],
    )


def _block_pair_ids() -> Column:
    """Return an id for each block pair a row is compared in. Stray blocks are numbered first."""
    stray_blocks = col("stray_blocks")
    total_blocks = col("stray_blocks") + col("main_blocks")
    is_stray = col("component") != col("main")
    block = when(is_stray, _assign_block(2, "stray_blocks")).otherwise(
        stray_blocks + _assign_block(2, "main_blocks")
    )
    block_limit = when(is_stray, total_blocks).otherwise(stray_blocks)
    other_blocks = array_remove(sequence(lit(0), block_limit - 1), block)
    return transform(
        other_blocks,
        lambda other: least(block, other) * total_blocks + greatest(block, other),
    )


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members that provably cannot match a document in another component.

    At threshold ``t``, a match needs an overlap of ``t / (1 + t)`` of the two set sizes combined,
    and only shingles found in another component of the neighbourhood can count towards it. This
    gives an upper bound, ``reach``, on the size of any matching document.
    """
    shingles = apply_in_slices(
        lambda texts: similarity.sets(texts).to_lists().view(pa.list_(pa.int64())),
        "array<long>",
        "text",
    )
    member_cols = ["neighbourhood", "node", "n_shingles"]
    epsilon = 1e-6
    with materialized(
        members.select(*member_cols, "component", shingles.alias("shingles"))
    ) as shingled:
        occurrences = shingled.select(
            *member_cols, "component", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            occurrences.groupBy("neighbourhood", "shingle")
            .agg((F.min("component") < F.max("component")).alias("is_shared"))
            .where("is_shared")
        )
        max_overlap = col("count") + epsilon
        member_bounds = materialize(
            join_on(occurrences, shared_shingles, ["neighbourhood", "shingle"])
            .groupBy(*member_cols)
            .count()
            .where(max_overlap >= similarity.threshold * col("n_shingles"))
            .withColumn(
                "reach",
                max_overlap * (1 + 1 / similarity.threshold) - col("n_shingles"),
            )
        )
    neighbourhood_bounds = member_bounds.groupBy("neighbourhood").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = join_on(member_bounds, neighbourhood_bounds, ["neighbourhood"]).where(
        "reach >= smallest AND n_shingles <= farthest"
    )
    return members.join(candidates, ["neighbourhood", "node"], "left_semi")
