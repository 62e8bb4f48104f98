"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.frames import skew_join
from tillbook.session import materialize, materialized

# Reuse each random ordering: a hub then merges with all its neighbours within two passes, whereas
# a new ordering only halves their number.
PASSES_PER_ORDER = 3


def add_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` in the graph of ``edges`` (a, b).

    Each pass merges every node into its lowest-ranked neighbour under a random ordering. Each new
    ordering shrinks any graph, including long chains, by a constant factor, so the number of
    passes is logarithmic.
    """
    mappings: list[DataFrame] = []
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(_normalize_edges(edges)))
        while not edges.isEmpty():
            mappings.append(
                _find_representatives(edges, seed=len(mappings) // PASSES_PER_ORDER)
            )
            contracted = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            # Release the previous pass's edges as soon as the new ones are materialized.
            with stack.pop_all():
                edges = stack.enter_context(materialized(_normalize_edges(contracted)))

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    representatives = mappings.pop()
    while mappings:
        representatives = _relabel(mappings.pop(), "leader", representatives)
    return _relabel(labelled, "component", representatives)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.where("a != b").select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node with an edge to the lowest-ranked node among itself and its neighbours."""
    rank_a = xxhash64(lit(seed), "a")
    rank_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined = skew_join(df, representatives.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)
