"""Reports on the spelling variants of city names sent by the branches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from tillbook.branches import CITIES
from tillbook.functions.text import fold
from tillbook.operators.components import add_connected_components
from tillbook.operators.frames import skew_join, spread
from tillbook.session import materialize

MAX_EDIT_DISTANCE = 2
_CHUNK_LENGTH = 32


def suggest_city_corrections(staging_df: DataFrame) -> DataFrame:
    """Return each rejected spelling with the closest allowed city within two edits, if any."""
    invalid_cities_df = (
        staging_df.where(~col("ciudad").isin(*CITIES))
        .groupBy("ciudad")
        .agg(count("*").alias("n_rows"), F.min("proc_date").alias("first_seen"))
    )

    def match_city(city: str) -> Column:
        distance = levenshtein(fold("ciudad"), lit(city.lower()), MAX_EDIT_DISTANCE)
        candidate = struct(distance.alias("distance"), lit(city).alias("suggestion"))
        return when(distance >= 0, candidate)

    matched_df = invalid_cities_df.withColumn("best", least(*map(match_city, CITIES)))
    return matched_df.select(
        *invalid_cities_df.columns, "best.suggestion", "best.distance"
    )


def _hash_wildcard_patterns(spellings_df: DataFrame) -> DataFrame:
    """Hash every ``prefix + wildcard + suffix`` pattern of each spelling.

    The wildcard covers at most one character. Spellings are processed in chunks, and the text
    outside a chunk is hashed once for all of that chunk's patterns. This avoids copying a long
    string once per character.
    """
    text, start, wildcard_len, wildcard_pos = map(
        col, ("spelling", "start", "hole", "cut")
    )
    width = wildcard_len + _CHUNK_LENGTH - 1
    outside_chunk = concat(left(text, start), substr(text, start + width + 1))
    chunks_df = (
        spellings_df.withColumn("hole", explode(lit([0, 1])))
        .withColumn(
            "start", explode(sequence(lit(0), length(text), lit(_CHUNK_LENGTH)))
        )
        .withColumn("outside", sha2(outside_chunk, 256))
        .withColumn("inside", substr(text, start + 1, width))
        .where(length("inside") >= wildcard_len)
    )
    prefix = left("inside", wildcard_pos)
    suffix = substr("inside", wildcard_pos + wildcard_len + 1)
    pattern_hash = unhex(
        sha2(concat_ws(":", start, wildcard_pos, "outside", prefix, suffix), 256)
    )
    patterns_df = chunks_df.withColumn(
        "cut", explode(sequence(lit(0), length("inside") - wildcard_len))
    )
    return patterns_df.select("node", pattern_hash.alias("frame"))


def build_single_edit_edges(spellings_df: DataFrame) -> DataFrame:
    """Build edges (a, b) that give (node, spelling) rows the connectivity of single edits.

    Two spellings are one edit apart if and only if they share a wildcard pattern. Each spelling
    is linked to the pattern's minimum node, forming a star and avoiding pairwise comparison. A
    pattern has at most one spelling per alphabet character, so window partitions stay small.
    """
    min_node = F.min("node").over(Window.partitionBy("frame"))
    return _hash_wildcard_patterns(spread(spellings_df)).select(
        col("node").alias("a"), min_node.alias("b")
    )


def cluster_spellings(staging_df: DataFrame) -> DataFrame:
    """Assign each normalized spelling to a cluster connected by chains of single edits."""
    spellings_df = materialize(
        staging_df.groupBy("ciudad")
        .count()
        .groupBy(fold("ciudad").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("node", monotonically_increasing_id())
        .where(col("spelling") != "")
    )
    members_df = materialize(
        add_connected_components(spellings_df, build_single_edit_edges(spellings_df))
    )
    most_frequent_spelling = F.min(
        struct((-col("n_rows")).alias("rarity"), "spelling")
    )["spelling"]
    clusters_df = members_df.groupBy("component").agg(
        most_frequent_spelling.alias("group_name"),
        count("*").alias("group_spellings"),
        F.sum("n_rows").alias("group_rows"),
    )
    return skew_join(members_df, clusters_df, ["component"]).drop("component", "node")
