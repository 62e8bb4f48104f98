"""Classify URLs with explicit rules, falling back to a learned tree of path templates.

The tree has one root per host and one level per path segment. Ids and numbers in a segment are
first replaced with wildcards. A segment then gets its own branch only if its labels differ
significantly from those of its siblings; the rest are merged, along with their subtrees, into the
``*`` branch. A URL's score is the purity (smoothed fraction of good pages) of the deepest matching
template.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from tillbook.llm.tables import (
    join_on,
    pack,
    materialize_for_join,
    text_or_empty,
    unpack,
)
from tillbook.operators.frames import union_all
from tillbook.session import materialize

# (pattern, wildcard) pairs for the variable parts of a path segment, applied in order.
_WILDCARD_PATTERNS = (
    (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "{id}"),
    (
        r"(?i)(?<![0-9a-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{8,}+(?![0-9a-z])",
        "{id}",
    ),
    (r"[0-9]+", "{n}"),
)
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTree:
    """One materialized node table per depth (hosts first), plus the prior for unknown hosts."""

    levels: Sequence[DataFrame]
    prior: float
    max_depth: int

    def nodes(self) -> DataFrame:
        """Return each node's ``host``, ``template``, ``pages`` and ``good`` counts, and ``purity``."""
        return union_all(
            level.select(*_NODE_KEY, "pages", "good", "purity") for level in self.levels
        )


def url_host(url_col: str = "url") -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    host = regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str = "url") -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def fit_template_tree(
    training_df: DataFrame,
    *,
    min_pages: int = 5,
    min_z: float = 2.5,
    smoothing: float = 2.0,
    max_depth: int = 6,
) -> TemplateTree:
    """Fit a template tree on ``url`` and the boolean label ``good``, ignoring null labels.

    A segment gets its own branch if it has at least ``min_pages`` pages and a two-proportion z-test
    against its siblings reaches ``min_z``. Each node's purity is smoothed towards that of its
    parent's other pages, with a pseudocount of ``smoothing``. At ``max_depth``, the remainder of a
    path is treated as a single segment.
    """
    paths_df = materialize(
        training_df.where(col("good").isNotNull())
        .groupBy(url_host().alias("host"), _normalize_path(url_path()).alias("shape"))
        .agg(count("*").alias("pages"), count_if("good").alias("good"))
        .withColumn("template", lit(""))
    )
    totals = paths_df.agg(
        *_page_count_aggregates(), F.max(size(_path_segments(max_depth))).alias("depth")
    ).first()
    prior = ((totals.good or 0) + 1) / ((totals.pages or 0) + 2)
    purity = (col("good") + smoothing * col("prior")) / (col("pages") + smoothing)
    hosts_df = (
        paths_df.groupBy(*_NODE_KEY)
        .agg(*_page_count_aggregates())
        .withColumn("prior", lit(prior))
    )
    levels = [materialize_for_join(hosts_df.withColumn("purity", purity))]
    for depth in range(totals.depth or 0):
        paths_df = paths_df.withColumn(
            "segment", get(_path_segments(max_depth), depth)
        ).dropna()
        nodes_df = _build_child_nodes(paths_df, levels[-1], min_pages, min_z, smoothing)
        levels.append(materialize_for_join(nodes_df.withColumn("purity", purity)))
        paths_df = _extend_templates(paths_df, levels[-1])
    return TemplateTree(levels, prior, max_depth)


def classify_urls(
    pages_df: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a URL is blocked when its purity is below ``min_purity``. A null URL, or one without ``://``,
    gets an empty host and path. An unknown host gets a null template and the global prior as its
    purity. Duplicate rows get the same result.
    """
    packed_df = pack(
        pages_df, host=url_host(), path=url_path(), shape=_normalize_path(url_path())
    )
    # Traverse the tree once per distinct (host, shape), then join the result back to the rows.
    paths_df = packed_df.select("host", "shape").distinct()
    paths_df = paths_df.withColumns(
        {
            "template": lit(""),
            "deepest": lit(None).cast("string"),
            "score": lit(tree.prior),
        }
    )
    for depth, nodes_df in enumerate(tree.levels):
        if depth:
            segment = get(_path_segments(tree.max_depth), depth - 1)
            paths_df = _extend_templates(
                paths_df.withColumn("segment", segment), nodes_df
            )
        lookup_df = nodes_df.select(
            *_NODE_KEY, "purity", col("template").alias("found")
        )
        updates = {
            "deepest": coalesce("found", "deepest"),
            "score": coalesce("purity", "score"),
        }
        paths_df = (
            join_on(paths_df, lookup_df, _NODE_KEY, "left")
            .withColumns(updates)
            .drop("found", "purity")
        )

    rule = _match_longest_rule(rules)
    tree_verdict = when(col("score") < min_purity, "block").otherwise("allow")
    return unpack(
        join_on(
            packed_df,
            materialize_for_join(paths_df.drop("template")),
            ["host", "shape"],
        ),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], tree_verdict),
        template=col("deepest"),
        purity=col("score"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path(path: Column) -> Column:
    """Trim outer slashes, escape literal ``*``, and replace ids and numbers with wildcards."""
    normalized = replace(btrim(path, lit("/")), lit("*"), lit("{star}"))
    for pattern, wildcard in _WILDCARD_PATTERNS:
        normalized = regexp_replace(normalized, pattern, wildcard)
    return normalized


def _path_segments(max_depth: int) -> Column:
    return array_remove(split("shape", "/+", max_depth), "")


def _page_count_aggregates() -> tuple[Column, Column]:
    return F.sum("pages").alias("pages"), F.sum("good").alias("good")


def _child_template(segment: Column) -> Column:
    return concat("template", lit("/"), segment)


def _build_child_nodes(
    paths_df: DataFrame,
    parents_df: DataFrame,
    min_pages: int,
    min_z: float,
    smoothing: float,
) -> DataFrame:
    """Build the next level: a node per significant segment and a ``*`` per parent for the rest."""
    parents_df = parents_df.selectExpr(
        *_NODE_KEY, "pages AS all_pages", "good AS all_good", "prior"
    )
    pages, good = col("pages"), col("good")
    sibling_pages = col("all_pages") - pages
    sibling_good = col("all_good") - good
    pooled_rate = col("all_good") / col("all_pages")
    variance = (
        pooled_rate * (1 - pooled_rate) * pages * sibling_pages / col("all_pages")
    )
    is_significant = (variance > 0) & (
        F.abs(good - pooled_rate * pages) >= min_z * sqrt(variance)
    )
    segment = when((pages >= min_pages) & is_significant, col("segment")).otherwise("*")
    prior = (sibling_good + smoothing * col("prior")) / (sibling_pages + smoothing)
    return (
        join_on(
            paths_df.groupBy(*_NODE_KEY, "segment").agg(*_page_count_aggregates()),
            parents_df,
            _NODE_KEY,
        )
        .groupBy(
            "host",
            _child_template(segment).alias("template"),
            "all_pages",
            "all_good",
            "prior",
        )
        .agg(*_page_count_aggregates())
        .select(*_NODE_KEY, "pages", "good", prior.alias("prior"))
    )


def _extend_templates(paths_df: DataFrame, children_df: DataFrame) -> DataFrame:
    """Append ``segment`` to each ``template`` if that child node exists, otherwise append ``*``.

    The template becomes null for paths with no segments left.
    """
    lookup_df = children_df.select(
        "host", col("template").alias("own"), lit(True).alias("exists")
    )
    extended_df = paths_df.withColumn("own", _child_template(col("segment")))
    joined_df = join_on(extended_df, lookup_df, ["host", "own"], "left")
    keep_segment = col("exists") | isnull("segment")
    template = when(keep_segment, col("own")).otherwise(_child_template(lit("*")))
    return joined_df.withColumn("template", template).drop("own", "exists", "segment")
