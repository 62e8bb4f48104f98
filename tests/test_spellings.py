"""Compare city corrections and spelling clusters with brute-force results, using synthetic typos."""

import random
from collections import Counter
from itertools import combinations

from tests.awkward import EDGE_CASE_CITIES
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    staged,
)
from tillbook.branches import CITIES
from tillbook.operators.components import add_connected_components
from tillbook.reports.spellings import (
    build_single_edit_edges,
    cluster_spellings,
    suggest_city_corrections,
)


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def add_typos(rng, text, n_typos):
    for _ in range(n_typos):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *"aAñ:1😀"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_misspelt_cities():
    rng = random.Random(6)
    return [
        add_typos(rng, rng.choice(CITIES), rng.randint(0, 4)) for _ in range(300)
    ] + EDGE_CASE_CITIES


def test_suggests_nearest_city_within_two_edits(spark):
    cities = generate_misspelt_cities()
    expected = []
    for city, n_rows in Counter(cities).items():
        if city is not None and city not in CITIES:
            normalized = city.strip().lower()
            distance, nearest = min(
                (edit_distance(normalized, c.lower()), c) for c in CITIES
            )
            match = (nearest, distance) if distance <= 2 else (None, None)
            expected.append((city, n_rows, DAY, *match))
    assert_same_rows(
        suggest_city_corrections(staged(spark, [Sale(city=city) for city in cities])),
        expected,
    )


def test_clusters_spellings_transitively_by_single_edits(spark):
    cities = [*generate_misspelt_cities(), "x", "y", "xy", "pq", "qp"]
    counts = Counter(city.strip().lower() for city in cities if city and city.strip())
    clusters = {spelling: frozenset([spelling]) for spelling in counts}
    for a, b in combinations(counts, 2):
        if edit_distance(a, b) == 1:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    expected = [
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
            sum(counts[member] for member in cluster),
        )
        for spelling, cluster in clusters.items()
    ]
    assert_same_rows(
        cluster_spellings(staged(spark, [Sale(city=city) for city in cities])), expected
    )


def test_links_long_strings_with_one_edit_at_any_position_but_not_two(spark):
    rng = random.Random(7)
    pairs = []
    for length in (31, 32, 33, 64, 65, 100):
        for pos in range(length + 1):
            for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1), ("##", 1)):
                text = "".join(rng.choices("abcdñ", k=length))
                pairs.append((text, text[:pos] + inserted + text[pos + n_deleted :]))
    pairs = [(text, edited) for text, edited in pairs if text != edited]
    nodes = [
        (2 * i + side, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)
    ]
    edges_df = build_single_edit_edges(
        create_df(spark, nodes, {"node": "bigint", "spelling": "string"})
    )
    expected = [
        (2 * i + 1, 2 * i) for i, (_, edited) in enumerate(pairs) if "##" not in edited
    ]
    assert_same_rows(edges_df.where("a != b").distinct(), expected)


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(1000, n) for n in range(1001, 2000)]
    edges_df = create_df(spark, chain + star, {"a": "bigint", "b": "bigint"})
    labelled_df = add_connected_components(spark.range(2001).toDF("node"), edges_df)
    assert collect_sorted_rows(labelled_df.groupBy("component").count(), "count") == [
        (1,),
        (1000,),
        (1000,),
    ]
