"""Validate the fitted models against NumPy references and held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    Sale,
    assert_same_rows,
    day,
    create_df,
    collect_sorted_rows,
    run_sql,
    staged,
)
from tillbook.models.amount_limits import fit_sigma_clipped_limits
from tillbook.models.city_from_spelling import (
    CityModel,
    label_unknown_cities,
    split_labels,
)
from tillbook.models.currency_from_amount import currency_confusion
from tillbook.models.forecast import forecast_week
from tillbook.models.nowcast import nowcast
from tillbook.operators.frames import build_date_spine
from tillbook.operators.gold import current_sales
from tillbook.queries.cross_check import sql
from tillbook.queries.snapshot import CITY_LABELS_SCHEMA, Snapshot

REVENUE_SCHEMA = {"ciudad": "string", "sale_date": "date", "revenue_usd": "double"}


@pytest.fixture(scope="module")
def snapshot(spark, test_data):
    return Snapshot(spark, test_data / "sf0.01")


def clip_with_numpy(amounts):
    inliers, n_passes = np.log(amounts), 1
    while (
        is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers, n_passes = inliers[~is_outlier], n_passes + 1
    limits = [math.exp(inliers.mean() + k * inliers.std()) for k in (0, -3, 3)]
    return len(amounts), len(inliers), n_passes, *limits


def test_limits_match_numpy_on_staging_history(snapshot):
    amounts = run_sql(snapshot.location.path, sql("finite_amounts")).to_pandas()
    expected = [
        (currency, *clip_with_numpy(group.monto.to_numpy()))
        for currency, group in amounts.groupby("moneda_origen")
    ]
    assert_same_rows(fit_sigma_clipped_limits(snapshot.staged()), expected)


def test_limits_converge_on_edge_case_distributions(spark):
    amounts = {
        "ONE": [7.0],
        "SAME": [0.1] * 77,
        "LEFT": [1990.0] * 50 + [1e200],
        "SLOW": [1.0] * 200 + [math.exp(500 / 6**k) for k in range(8)],
    }
    sales = [
        Sale(amount=str(x), currency=code) for code, xs in amounts.items() for x in xs
    ]
    sales += [Sale(amount="inf", currency="ONE"), Sale(amount="NaN", currency="NONE")]
    expected = [(code, *clip_with_numpy(xs)) for code, xs in amounts.items()]
    assert_same_rows(fit_sigma_clipped_limits(staged(spark, sales)), expected)


def test_currency_prediction_is_independent_of_bin_width_and_breaks_ties_by_lowest_code(
    spark,
):
    amounts = {"B": "5", "A": "5", "C": "900", "D": "1e9", "E": "5"}
    df = staged(
        spark, [Sale(amount=amount, currency=code) for code, amount in amounts.items()]
    )
    expected = [("A", "A"), ("B", "A"), ("C", "C"), ("D", "D"), ("E", "A")]
    for bin_width in (2**-4, 32.0):
        assert (
            collect_sorted_rows(
                currency_confusion(df, bin_width), "moneda_origen", "predicted"
            )
            == expected
        )


def test_currency_prediction_matches_brute_force_for_hundreds_of_codes(spark):
    rng = np.random.default_rng(3)
    amounts = [
        rng.lognormal(rng.uniform(-5, 12), 1, rng.integers(1, 9)) for _ in range(300)
    ]
    log_amounts = list(map(np.log, amounts))
    mean, variance, size = (
        np.array(list(map(agg, log_amounts))) for agg in (np.mean, np.var, len)
    )
    variance += 1e-9
    expected = Counter(
        (code, int(np.argmin((x - mean) ** 2 / variance + np.log(variance / size**2))))
        for code, values in enumerate(log_amounts)
        for x in values
    )
    sales = [
        Sale(amount=str(x), currency=str(code))
        for code, xs in enumerate(amounts)
        for x in xs
    ]
    confusion_df = currency_confusion(staged(spark, sales))
    assert_same_rows(
        confusion_df.selectExpr("int(moneda_origen)", "int(predicted)", "n_rows"),
        [(*codes, count) for codes, count in expected.items()],
    )


@pytest.mark.parametrize("n_days", [13, 14, 31])
def test_forecast_matches_numpy_least_squares(spark, n_days):
    rng = random.Random(8)
    revenue = [
        rng.choice([0.0, -5.0, rng.uniform(1, 9000), 40.0]) for _ in range(n_days)
    ]
    design = np.array(
        [[t, *(t % 7 == k for k in range(7))] for t in range(n_days + 7)], float
    )
    coefficients, *_ = np.linalg.lstsq(
        design[:n_days], np.log1p(np.maximum(revenue, 0))
    )
    horizon = range(n_days, n_days + 7) if n_days >= 14 else ()
    expected = [
        ("Lima", day(t), n_days, math.expm1(design[t] @ coefficients)) for t in horizon
    ]
    history_df = create_df(
        spark, [("Lima", day(t), usd) for t, usd in enumerate(revenue)], REVENUE_SCHEMA
    )
    assert_same_rows(forecast_week(history_df), expected)


def test_nowcast_predicts_held_out_late_arriving_sales(spark, rates):
    delays = [0] * 5 + [1] * 3 + [2, 4]
    sales = [
        Sale(f"T{offset}-{n}", sold=str(day(offset)), proc_date=day(offset + delay))
        for offset in range(8)
        for n, delay in enumerate(delays * (offset + 1))
    ]
    observed_df = staged(spark, [sale for sale in sales if sale.proc_date <= day(7)])
    nowcast_df = nowcast(
        current_sales(observed_df, rates), build_date_spine(observed_df, "sale_date")
    )
    nowcast_df = nowcast_df.where("ciudad = 'Buenos Aires'")
    completeness = [1.0, 1.0, 1.0, 1.0, 0.9, 0.9, 0.8, 0.5]
    expected = [
        (day(offset), share, 10.0 * (offset + 1))
        for offset, share in enumerate(completeness)
    ]
    assert_same_rows(
        nowcast_df.select("sale_date", "completeness", "expected_usd"), expected
    )


def test_city_model_held_out_accuracy_is_at_least_90_percent(snapshot):
    train_df, held_out_df = split_labels(snapshot.city_labels())
    assert CityModel.train(train_df).accuracy(held_out_df) >= 0.9


def test_held_out_labels_do_not_leak_into_city_model(snapshot):
    labels_df = snapshot.city_labels()
    corrupted_df = labels_df.withColumn(
        "etiqueta", expr("if(etiqueta_id % 5 = 0, 'otra', etiqueta)")
    )
    results = [
        label_unknown_cities(snapshot.staged(), df) for df in (labels_df, corrupted_df)
    ]
    assert_same_rows(*results)
    assert results[0].where("NOT confidence BETWEEN 0 AND 1").isEmpty()


def test_held_out_accuracy_is_logged_and_stored_in_column_metadata(spark, caplog):
    labels = [
        (1, "Lma", "Lima"),
        (2, "Cusco", "otra"),
        (5, "Lma", "Lima"),
        (10, "Lma", "otra"),
    ]
    labelled_df = label_unknown_cities(
        staged(spark, []), create_df(spark, labels, CITY_LABELS_SCHEMA)
    )
    assert labelled_df.schema["predicted"].metadata == {"held_out_accuracy": 0.5}
    assert "held-out labels is 0.5" in caplog.text


def test_city_labelling_ignores_case_and_padding_and_handles_edge_cases(
    spark, snapshot
):
    cities = ["limaa", " LIMAA\t", "", "\n", "nota " * 2000, None, "Lima"]
    df = staged(spark, [Sale(city=city) for city in cities])
    labelled_df = label_unknown_cities(df, snapshot.city_labels()).where("n_rows > 0")
    results = {city: rest for city, *rest in collect_sorted_rows(labelled_df)}
    assert set(results) == set(cities[:5])
    assert results["limaa"] == results[" LIMAA\t"]
    assert results["limaa"][1] == "Lima"


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], "otra"), ([(1, "Lma", "Lima")], "Lima")]
)
def test_city_model_handles_zero_or_one_label(spark, labels, predicted):
    df = staged(spark, [Sale(city="Lma")])
    labelled_df = label_unknown_cities(df, create_df(spark, labels, CITY_LABELS_SCHEMA))
    assert collect_sorted_rows(labelled_df, "ciudad", "n_rows", "predicted") == [
        ("Lma", 1, predicted)
    ]
