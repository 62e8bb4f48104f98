"""Tests for validation, deduplication and currency conversion on hand-picked rows."""

import math

import pytest

from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    day,
    create_df,
    collect_sorted_rows,
    staged,
)
from tillbook import schemas
from tillbook.operators.contract import (
    FINITE_ONLY_CONTRACT,
    DEFAULT_CONTRACT,
    Contract,
    Rule,
)
from tillbook.operators.currency import historic_rates
from tillbook.operators.gold import current_sales, gold_rows

INVALID_AMOUNT_REASON = "Monto no corresponde a un formato numerico valido (float/int)"
NEGATIVE_AMOUNT_REASON = "monto menor a cero"
INVALID_CITY_REASON = "Ciudad no autorizada en contrato regional"


def get_rejection_reasons(spark, sales, contract=DEFAULT_CONTRACT):
    numbered_sales = [sale._replace(id=f"{i:03}") for i, sale in enumerate(sales)]
    validated_df = contract.check(staged(spark, numbered_sales))
    return [
        reason
        for _, reason in collect_sorted_rows(
            validated_df, "id_transaccion", "motivo_rechazo"
        )
    ]


def test_each_rule_reports_its_rejection_reason(spark):
    cases = {
        Sale(): None,
        Sale(sold="not-a-date", currency="XXX"): None,
        Sale(amount="NaN"): None,
        Sale(amount="1e999"): None,
        Sale(amount="0"): NEGATIVE_AMOUNT_REASON,
        Sale(amount="1e-999"): NEGATIVE_AMOUNT_REASON,
        Sale(amount="-inf"): NEGATIVE_AMOUNT_REASON,
        Sale(amount=""): INVALID_AMOUNT_REASON,
        Sale(city=None): INVALID_CITY_REASON,
        Sale(city="lima"): INVALID_CITY_REASON,
        Sale(city=" Lima"): INVALID_CITY_REASON,
        Sale(
            amount="abc", city="Cordoba"
        ): f"{INVALID_AMOUNT_REASON} o {INVALID_CITY_REASON}",
        Sale(amount="-1", city=""): f"{NEGATIVE_AMOUNT_REASON} o {INVALID_CITY_REASON}",
    }
    assert get_rejection_reasons(spark, cases) == list(cases.values())


def test_finite_only_contract_rejects_non_finite_amounts(spark):
    sales = [Sale(amount=amount) for amount in ("NaN", "inf", "-inf", "1e999", "5")]
    assert get_rejection_reasons(spark, sales, FINITE_ONLY_CONTRACT) == [
        INVALID_AMOUNT_REASON
    ] * 4 + [None]


def test_contract_supports_custom_rules(spark):
    max_amount_rule = Rule(
        "too_large", "monto IS NULL OR monto <= 5000", "monto excesivo"
    )
    custom_contract = Contract((*DEFAULT_CONTRACT.rules, max_amount_rule))
    sales = [Sale(amount="5001", city="x"), Sale(amount="?"), Sale()]
    assert get_rejection_reasons(spark, sales, custom_contract) == [
        f"{INVALID_CITY_REASON} o monto excesivo",
        INVALID_AMOUNT_REASON,
        None,
    ]


def test_deduplication_keeps_first_valid_row_in_sort_order(spark, rates):
    sales = [
        Sale("A", "-1", sold="2026-01-01"),
        Sale("A", "9000", "Lima", sold="2026-06-01"),
        Sale("A", "1000", sold="2026-06-02"),
        Sale("A", "3000", proc_date=day(1)),
        Sale("B", "NaN"),
        Sale("B", "inf"),
        Sale(None, "2000", sold=None),
        Sale("None", "4000", sold=None),
    ]
    gold_df = gold_rows(staged(spark, sales), rates).select("proc_date", *schemas.GOLD)
    assert_same_rows(
        gold_df,
        [
            (DAY, "A", "Lima", 9.0, "2026-06-01"),
            (day(1), "A", "Buenos Aires", 3.0, "2026-06-10"),
            (DAY, "B", "Buenos Aires", math.inf, "2026-06-10"),
            (DAY, "None", "Buenos Aires", 2.0, "None"),
        ],
    )


def test_usd_conversion_uses_feed_currency_and_rounds_binary_value(spark, rates):
    sales = [
        Sale("1", "5105", "Lima", "CLP"),
        Sale("2", "5055", currency="CLP"),
        Sale("3", "10.35", currency="PEN"),
        Sale("4", "10.45", currency="PEN"),
        Sale("5", "0.1"),
    ]
    rows = collect_sorted_rows(
        gold_rows(staged(spark, sales), rates), "id_transaccion", "monto_usd"
    )
    assert [usd for _, usd in rows] == [5.615, 5.561, 2.795, 2.821, 0.0]


def test_missing_rate_raises_even_on_count(spark, rates):
    with pytest.raises(Exception, match="no exchange rate for currency ars"):
        gold_rows(staged(spark, [Sale(currency="ars")]), rates).count()


def test_rejected_rows_and_dropped_duplicates_do_not_require_rate(spark, rates):
    sales = [Sale(), Sale(currency="XXX"), Sale("B", "-1", currency="XXX")]
    assert gold_rows(staged(spark, sales), rates).count() == 1


def test_current_sales_do_not_fall_back_when_latest_amount_is_nan(spark, rates):
    sales = [Sale("A"), Sale("A", "NaN", proc_date=day(1))]
    sales += [Sale("B"), Sale("B", "-1", proc_date=day(1))]
    assert collect_sorted_rows(
        current_sales(staged(spark, sales), rates), "id_transaccion"
    ) == [("B",)]


def test_historic_rates_are_forward_filled_per_currency(spark):
    rate_rows = [
        (day(-5), 2, "CLP", None, 1.0),
        (day(1), 2, "ARS", None, 7.0),
        (day(2), 3, "CLP", None, 3.0),
        (day(2), 2, "CLP", None, 2.0),
        (day(9), 2, "CLP", None, 4.0),
    ]
    rate_versions_df = create_df(
        spark, rate_rows, {"valid_from": "date", **schemas.RATE_LINES}
    )
    assert_same_rows(
        historic_rates(rate_versions_df, DAY, day(2)),
        [
            ("CLP", DAY, day(-5), 1.0),
            ("CLP", day(1), day(-5), 1.0),
            ("CLP", day(2), day(2), 3.0),
            ("ARS", day(1), day(1), 7.0),
            ("ARS", day(2), day(1), 7.0),
        ],
    )
