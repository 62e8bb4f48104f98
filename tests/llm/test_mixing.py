"""Test source mixing: water-filling targets against exact fractions, and document resampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    create_df,
    collect_sorted_rows,
)
from tillbook.llm import queries
from tillbook.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights

SOURCED_DOCUMENTS_SCHEMA = {**DOCUMENTS_SCHEMA, "source": "string"}
WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


def create_corpus_df(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        SOURCED_DOCUMENTS_SCHEMA,
    )


def compute_exact_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = create_corpus_df(
        spark, {"tiny": [10], "small": [100] * 2, "large": [10] * 79}
    )
    weights_df = create_df(
        spark, [("tiny", 6.0), ("small", 1.0), ("large", 1.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs, weights_df, budget=1.5, max_epochs=2)
    sampled_sizes_df = plan_df.selectExpr("*", "size * repeats AS taken")
    totals_df = sampled_sizes_df.groupBy("source", "target").sum("taken")
    assert_same_rows(
        totals_df, [("tiny", 20.0, 20), ("small", 400.0, 400), ("large", 1080.0, 1080)]
    )


def test_excludes_sources_without_valid_weight_and_prioritizes_caps_over_budget(spark):
    docs = create_corpus_df(
        spark, {name: [10] for name in ("twice", "zero", "nan", "absent", None)}
    )
    weight_rows = [
        ("twice", 1.0),
        ("twice", 1.0),
        ("zero", 0.0),
        ("nan", float("nan")),
        (None, 1.0),
    ]
    weights_df = create_df(
        spark, [*weight_rows, ("unknown", 9.0), ("absent", None)], WEIGHTS_SCHEMA
    )
    for budget, expected in (
        (0.6, [("twice", 2), (None, 1)]),
        (9, [("twice", 3), (None, 3)]),
    ):
        mixed_df = mix_sources(docs, weights_df, budget=budget, max_epochs=3)
        assert_same_rows(mixed_df.groupBy("source").count(), expected)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "é", "ｚ", "😀", None]
    weights_df = assign_cyclic_weights(
        create_corpus_df(spark, {name: [1, 1] for name in reversed(names)}), (5, 2, 1)
    )
    assert_same_rows(weights_df, list(zip(names, cycle((5.0, 2.0, 1.0)))))


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    rng = random.Random(0)
    docs = create_corpus_df(spark, {"hot": [rng.randint(0, 9) for _ in range(9_000)]})
    weights_df = create_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            plan_mix(
                docs.repartition(num_partitions),
                weights_df,
                budget=0.3,
                max_epochs=1,
                seed=seed,
            ),
            *("doc_id", "size", "repeats", "target"),
        )
        for num_partitions, seed in ((1, 0), (7, 0), (7, 1))
    )
    assert baseline == repartitioned != reseeded
    assert (
        abs(sum(size * repeats for _, size, repeats, _ in baseline) - baseline[0][3])
        <= 9 / 2
    )


def test_mixes_edge_case_and_duplicate_rows_without_udfs_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    rows += [(None, "a", "s"), (None, "a", "s"), (99, None, "wordless")]
    docs = with_conflicting_columns(create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
    mixed_df = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), budget=2, max_epochs=2
    )
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select(*SOURCED_DOCUMENTS_SCHEMA), rows[:-1] * 2)
    assert_conflicting_columns_preserved(mixed_df)
    assert not any(
        keyword in executed_plan(mixed_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_source_mix_query_meets_exact_targets_within_half_a_document(spark, test_data):
    docs = pq.read_table(test_data / "sf0.01/documents.parquet").to_pylist()
    doc_sizes = {row["doc_id"]: len(words_of(row["text"])) for row in docs}
    source_sizes = Counter()
    for row in docs:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    targets = compute_exact_targets(
        source_sizes,
        dict(zip(sorted(source_sizes), cycle((5, 2, 1)))),
        Fraction(3, 2),
        2,
    )
    result = queries.source_mix(spark, test_data / "sf0.01").collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(doc_sizes.items())
    for source, target in targets.items():
        rows = [row for row in result if row.source == source]
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(float(target), rel=1e-12)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
