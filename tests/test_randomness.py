"""Check that sampling, fault injection and synthetic sales are unbiased and partition-invariant."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import count_if, explode, lit

from tests.awkward import awkward_sales
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    day,
    create_df,
    collect_sorted_rows,
    staged,
)
from tillbook.branches import BRANCHES, BUENOS_AIRES, CITIES, LIMA
from tillbook.operators.contract import DEFAULT_CONTRACT
from tillbook.operators.sampling import add_copy_number, sample_per_group
from tillbook.operators.synthetic import (
    PROFILES,
    run_fault_injection,
    generate_sales_like,
    generate_sales,
    inject_faults,
)
from tillbook.reports.quality import rejection_sample
from tillbook.schemas import SALE_COLUMNS

TEN_PERCENT_PER_BRANCH = dict.fromkeys(BRANCHES, 0.1)


def assert_binomial(count, trials, prob):
    assert abs(count - trials * prob) <= 4 * math.sqrt(trials * prob * (1 - prob))


def test_copy_numbers_are_contiguous_across_tasks(spark):
    df = create_df(
        spark, [("hot",)] * 25 + [(None,)] * 10 + [("cold",)], {"x": "string"}
    )
    expected = [
        (x, n)
        for x, size in (("hot", 25), (None, 10), ("cold", 1))
        for n in range(size)
    ]
    assert_same_rows(add_copy_number(df, copies_per_task=10), expected)


def test_rejection_sample_is_deterministic_subset_of_each_group(spark):
    df = staged(spark, awkward_sales(2000))
    columns = ("proc_date", "motivo_rechazo", *SALE_COLUMNS)
    rejected = collect_sorted_rows(DEFAULT_CONTRACT.rejected(df), *columns)
    sample_df = rejection_sample(df)
    assert Counter(collect_sorted_rows(sample_df, *columns)) <= Counter(rejected)
    group_sizes = Counter(row[:2] for row in rejected)
    expected = [
        (*g, n + 1, size)
        for g, size in group_sizes.items()
        for n in range(min(size, 20))
    ]
    assert_same_rows(
        sample_df.select(*columns[:2], "sample_no", "group_rows"), expected
    )
    assert_same_rows(rejection_sample(df.repartition(3)), sample_df)
    assert collect_sorted_rows(rejection_sample(df, seed=1)) != collect_sorted_rows(
        sample_df
    )


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    members = ["many"] * 6 + ["twice"] * 2 + ["a", "b"]
    df = spark.range(4000).select("id", explode(lit(members)).alias("x"))
    sample_df = sample_per_group(df, ["id"], size=3, seed=0)
    group_counts_df = sample_df.groupBy("id").agg(count_if(sample_df.x == "many"))
    observed = Counter(n for _, n in group_counts_df.collect())
    for k in range(4):
        assert_binomial(
            observed[k], 4000, math.comb(6, k) * math.comb(4, 3 - k) / math.comb(10, 3)
        )


@pytest.mark.parametrize("branch", BRANCHES, ids=lambda branch: branch.feed)
def test_identical_rows_get_independent_faults_matching_branch_profile(spark, branch):
    profile = PROFILES[branch]
    sale = Sale(city=branch.city, currency=branch.currency)
    results = run_fault_injection(
        staged(spark, [sale] * 20_000), TEN_PERCENT_PER_BRANCH
    ).collect()
    fault_counts = Counter(row.fault for row in results)
    assert set(fault_counts) == {None, *profile.faults}
    for fault in profile.faults:
        assert_binomial(fault_counts[fault], 20_000, 0.1 / len(profile.faults))
    assert_binomial(
        sum(row.new_monto == "NaN" for row in results), fault_counts["text"], 0.25
    )
    low, high = profile.negative_amounts
    for row in results:
        assert (row.ciudad, row.monto_original) == (sale.city, sale.amount)
        assert (row.new_ciudad not in CITIES) == (row.fault == "city")
        assert (row.new_monto != sale.amount) == (row.fault in ("negative", "text"))
        assert row.caught == (row.fault is not None and row.new_monto != "NaN")
        if row.fault == "negative":
            assert low <= float(row.new_monto) <= high
            assert len(row.new_monto.partition(".")[2]) <= (
                2 if profile.has_cents else 0
            )


def test_fault_injection_covers_accepted_rows_and_is_deterministic_per_seed(spark):
    df = staged(spark, awkward_sales(1000))
    result_df = run_fault_injection(df, TEN_PERCENT_PER_BRANCH, seed=3)
    accepted_df = DEFAULT_CONTRACT.accepted(df).where(
        "moneda_origen IN ('CLP', 'PEN', 'ARS')"
    )
    assert_same_rows(result_df.select(*SALE_COLUMNS), accepted_df.select(*SALE_COLUMNS))
    assert_same_rows(
        run_fault_injection(df.repartition(3), TEN_PERCENT_PER_BRANCH, seed=3),
        result_df,
    )
    assert collect_sorted_rows(
        run_fault_injection(df, TEN_PERCENT_PER_BRANCH, seed=4)
    ) != collect_sorted_rows(result_df)


def test_each_branch_has_its_own_fault_rate(spark):
    df = staged(spark, [Sale(), Sale(currency="PEN")] * 50)
    corrupted_df = inject_faults(df, {BUENOS_AIRES: 1, LIMA: 0}).where(
        "fault IS NOT NULL"
    )
    assert collect_sorted_rows(corrupted_df, "moneda_origen") == [("ARS",)] * 50
    with pytest.raises(ValueError, match="between 0 and 1"):
        inject_faults(df, {LIMA: 10})


@pytest.mark.parametrize("branch", BRANCHES, ids=lambda branch: branch.feed)
def test_generated_sales_are_valid_sequential_and_in_range(spark, configure, branch):
    profile = PROFILES[branch]
    sales = DEFAULT_CONTRACT.accepted(
        generate_sales(spark, branch, 3000, DAY)
    ).collect()
    assert [s.id_transaccion for s in sales] == [
        f"{profile.series}-{n:06}" for n in range(1, 3001)
    ]
    assert {sale.fecha_transaccion for sale in sales} == {
        str(day(-n)) for n in range(31)
    }
    low, high = profile.amounts
    assert all(low <= sale.monto <= high for sale in sales)
    assert_binomial(sum(sale.monto < (low + high) / 2 for sale in sales), 3000, 0.5)

    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert (
        DEFAULT_CONTRACT.accepted(generate_sales(spark, branch, 3000, DAY)).collect()
        == sales
    )
    assert generate_sales(spark, branch, 0, DAY).isEmpty()


def test_synthetic_sales_match_staged_row_counts_and_have_unique_ids(spark):
    sales = awkward_sales(1000)
    synthetic_df = DEFAULT_CONTRACT.accepted(
        generate_sales_like(staged(spark, sales), receipts_per_task=7)
    )
    known_currency_sales = [
        sale for sale in sales if sale.currency in ("CLP", "PEN", "ARS")
    ]
    delivery_keys = [(sale.proc_date, sale.currency) for sale in known_currency_sales]
    assert_same_rows(synthetic_df.select("proc_date", "moneda_origen"), delivery_keys)
    currency_counts = Counter(sale.currency for sale in known_currency_sales)
    expected_ids = [
        (f"{profile.series}-{n + 1:06}",)
        for branch, profile in PROFILES.items()
        for n in range(currency_counts[branch.currency])
    ]
    assert_same_rows(synthetic_df.select("id_transaccion"), expected_ids)
