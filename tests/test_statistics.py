"""Compare exact and approximate statistics with brute-force results."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.awkward import awkward_sales, write_tables
from tests.support import assert_same_rows, create_df, collect_sorted_rows, run_sql
from tillbook.operators.ordered import find_gaps
from tillbook.queries import profiles
from tillbook.queries.cross_check import prepend_ctes
from tillbook.queries.snapshot import Snapshot
from tillbook.reports.describe import describe_numbers
from tillbook.reports.sketches import estimate_distinct_transactions


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def data_dir(request, spark, test_data, tmp_path_factory):
    if request.param == "awkward":
        return write_tables(tmp_path_factory.mktemp("awkward"), awkward_sales(1500))
    return str(test_data / request.param)


def test_summary_statistics_match_pandas_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    groups = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([1, -1]) for _ in range(2001)],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        "tied": [rng.choice([5.0, 5.0, 5.0, 0.0, -0.0, 7.0]) for _ in range(1000)],
        "pair": [1.0, 2.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    rows += [
        ("one", 3.0),
        ("one", None),
        ("none", float("nan")),
        ("none", float("inf")),
    ]
    expected = [
        (name, len(values), 0, *pd.Series(values).describe().iloc[1:])
        for name, values in groups.items()
    ]
    expected += [("one", 1, 1, 3.0, None, *[3.0] * 5), ("none", 0, 2, *[None] * 7)]
    df = create_df(spark, rows, {"name": "string", "x": "double"})
    assert_same_rows(describe_numbers(df, ["name"], col("x")), expected)


def test_finds_gaps_across_block_boundaries(spark):
    boundaries = [64, 256, 2**21, 2**22, 5 * 2**21, 2**42, 2**43 + 2**21, 10**18 - 3]
    series = {
        "touching": [
            0,
            *[boundary + offset for boundary in boundaries for offset in (-1, 0)],
        ],
        "apart": [
            boundary + offset for boundary in boundaries for offset in (-2, 1, 2)
        ],
        "single": [7],
        "dense": sorted(random.Random(6).sample(range(3000), 2970)),
        "alternating": list(range(1, 300, 2)),
    }
    rows = [
        (name, number) for name, numbers in series.items() for number in numbers
    ] * 2
    expected = [
        (name, low + 1, high - 1)
        for name, numbers in series.items()
        for low, high in pairwise(numbers)
        if high > low + 1
    ]
    assert_same_rows(
        find_gaps(create_df(spark, rows, {"s": "string", "n": "bigint"}), "s", "n"),
        expected,
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    amounts_sql = (
        "SELECT moneda_origen, proc_date::VARCHAR AS day, monto FROM checked_history"
    )
    amounts = run_sql(
        data_dir, prepend_ctes(f"{amounts_sql} WHERE isfinite(monto)")
    ).to_pandas()
    groups = pd.concat([amounts, amounts.assign(day="ALL")]).groupby(
        ["moneda_origen", "day"]
    )
    results = collect_sorted_rows(profiles.approx_amount_quartiles(spark, data_dir))
    assert len(results) == groups.ngroups
    for currency, period, n_values, *quartiles in results:
        values = groups.get_group((currency, period)).monto.to_numpy()
        assert n_values == len(values)
        rank_tolerance = n_values / 1000 + 1
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert np.sum(values < estimate) <= quantile * n_values + rank_tolerance
            assert np.sum(values <= estimate) >= quantile * n_values - rank_tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT
            day,
            count(*) FILTER (proc_date = day),
            count(DISTINCT sale_id) FILTER (proc_date = day),
            count(DISTINCT sale_id) FILTER (proc_date > day - 7),
            count(DISTINCT sale_id)
        FROM (SELECT DISTINCT proc_date AS day FROM checked_history WHERE is_valid)
        JOIN checked_history ON is_valid AND proc_date <= day
        GROUP BY day
    """
    exact_counts = collect_sorted_rows(
        run_sql(data_dir, prepend_ctes(exact_counts_sql))
    )
    estimates = collect_sorted_rows(
        profiles.approx_distinct_transactions(spark, data_dir)
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, data_dir):
    staged_df = Snapshot(spark, data_dir).staged()
    shuffled_df = staged_df.union(staged_df.where("moneda_origen = 'PEN'")).repartition(
        5
    )
    estimates = [
        estimate_distinct_transactions(df).drop("valid_rows")
        for df in (shuffled_df, staged_df)
    ]
    assert_same_rows(*estimates)


def test_finds_all_frequent_values_with_counts_within_error_bound(spark, data_dir):
    table = run_sql(
        data_dir, "SELECT id_transaccion, ciudad, monto_original FROM psa_ventas"
    )
    total = len(table)
    counts = Counter(
        (name, value)
        for name, values in table.to_pydict().items()
        for value in values
        if value is not None
    )
    results = collect_sorted_rows(profiles.approx_frequent_values(spark, data_dir))
    assert {row[:2] for row in results} >= {
        key for key, n in counts.items() if n >= total / 500
    }
    for name, value, estimate, total_rows in results:
        assert total_rows == total
        assert counts[name, value] >= total / 1000
        assert abs(estimate - counts[name, value]) <= total / 1000
