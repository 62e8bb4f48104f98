"""Test reports on small synthetic datasets against hand-calculated results.

Each sale defaults to 1000 ARS, which the rate table converts to 2 USD.
"""

import math
from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.support import DAY, Sale, assert_same_rows, day, collect_sorted_rows
from tillbook.operators.contract import BAD_CITY_REASON
from tillbook.queries.catalog import QUERIES
from tillbook.reports.feeds import infer_types, json_key_census
from tillbook.sources.deliveries import InboxSource

CITY = "Buenos Aires"


def with_proc_date(offset, *sales):
    return [sale._replace(proc_date=day(offset)) for sale in sales]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, sales: QUERIES[name](spark, write_tables(tmp_path, sales))


@pytest.fixture
def json_inbox(folder, tmp_path):
    def write_deliveries(*deliveries):
        for offset, lines in enumerate(deliveries):
            partition_dir = (
                tmp_path / "ventas_buenos_aires" / f"proc_date={day(offset)}"
            )
            partition_dir.mkdir(parents=True)
            (partition_dir / "sales.json").write_text("\n".join(lines))
        return InboxSource(folder)

    return write_deliveries


def test_revenue_uses_latest_delivery_without_falling_back_to_older_versions(report):
    sales = with_proc_date(0, Sale("A"), Sale("A"), Sale("B"), Sale("C"), Sale("D"))
    sales += with_proc_date(
        3,
        Sale("B", "4000"),
        Sale("C", "NaN"),
        Sale("D", sold="2026-6-10"),
        Sale("A", "0"),
    )
    assert_same_rows(
        report("daily_city_revenue", sales), [(DAY, CITY, 2, 10.0, 5.0, 8.0)]
    )


def test_rollup_has_subtotals_and_null_share_for_zero_total(report):
    sales = [
        Sale("A", "3000"),
        Sale("B", city="Lima"),
        Sale("C", "0.01", sold="2026-07-01"),
    ]
    assert_same_rows(
        report("revenue_rollup", sales),
        [
            *[("2026-06", CITY, 1, 6.0, 0.75), ("2026-06", "Lima", 1, 2.0, 0.25)],
            *[("2026-06", "ALL", 2, 8.0, 1.0), ("ALL", "ALL", 3, 8.0, 1.0)],
            *[("2026-07", CITY, 1, 0.0, None), ("2026-07", "ALL", 1, 0.0, None)],
            *[("ALL", CITY, 2, 6.0, 0.75), ("ALL", "Lima", 1, 2.0, 0.25)],
        ],
    )


def test_trend_uses_seven_day_window_and_resets_month_to_date(report):
    amounts = {13: "9000", 14: "1000", 21: "3000", 22: "500"}
    sales = [Sale(f"A-{n}", amount, sold=str(day(n))) for n, amount in amounts.items()]
    trend_df = report(
        "revenue_trend", with_proc_date(14, *sales[:2]) + with_proc_date(22, *sales[2:])
    )
    assert trend_df.count() == 3 * 9
    assert_same_rows(
        trend_df.where(f"ciudad = '{CITY}' AND sale_date >= '2026-06-30'").drop(
            "ciudad"
        ),
        [
            (date(2026, 6, 30), 0.0, 2.0, 2.0, None),
            (date(2026, 7, 1), 6.0, 6.0, 6.0, 3.0),
            (date(2026, 7, 2), 1.0, 7.0, 7.0, None),
        ],
    )


def test_revisions_remove_sale_from_previous_date_and_ignore_resends(report):
    sales = (
        with_proc_date(0, Sale())
        + with_proc_date(1, Sale())
        + with_proc_date(2, Sale(amount="2000", sold=str(day(1))))
    )
    assert_same_rows(
        report("revenue_revisions", sales + with_proc_date(3, Sale(amount="inf"))),
        [
            *[(DAY, DAY, CITY, 1, 0, 2.0, 0.0), (day(2), DAY, CITY, 0, 1, 0.0, 2.0)],
            *[
                (day(2), day(1), CITY, 1, 0, 4.0, 0.0),
                (day(3), day(1), CITY, 0, 1, 0.0, 4.0),
            ],
        ],
    )


def test_top_sales_breaks_ties_by_lowest_id_code_point(report):
    sales = [
        Sale("a"),
        Sale("Z"),
        *[Sale(str(n), f"{n}001") for n in range(1, 10)],
        Sale("x", "inf"),
    ]
    top_rows = sorted(
        collect_sorted_rows(report("top_sales", sales), "sale_rank", "id_transaccion")
    )
    assert top_rows == list(enumerate("987654321Z", start=1))


def test_undated_sales_recovers_only_unambiguous_dates(report):
    sales = [
        Sale("A", sold="9/6/2026"),
        Sale("B", sold="2026-02-30"),
        Sale("C", "NaN", sold=""),
    ]
    undated_df = report(
        "undated_sales", [*sales, Sale("D", sold=None), *with_proc_date(1, Sale("D"))]
    )
    expected = [("A", 2.0, day(-1)), ("B", 2.0, None)]
    assert (
        collect_sorted_rows(undated_df, "id_transaccion", "monto_usd", "sale_date")
        == expected
    )


def test_rate_is_missing_only_if_required_by_valid_row(report):
    sales = [
        Sale(),
        Sale(amount="0"),
        Sale(currency="ars"),
        Sale(amount="x", currency="EUR"),
    ]
    assert_same_rows(
        report("fx_rate_coverage", sales).where(
            "codigo_moneda IN ('ARS', 'ars', 'EUR', 'PEN')"
        ),
        [
            *[("ARS", 2, 0.002, 2, 1, "ok"), ("ars", 0, None, 1, 1, "missing")],
            *[("EUR", 0, None, 1, 0, "unused"), ("PEN", 1, 0.27, 0, 0, "unused")],
        ],
    )


def test_rate_applies_from_effective_date_inclusive(report):
    sales = (
        with_proc_date(-10, Sale())
        + with_proc_date(3, Sale(), Sale(), Sale("B", "inf"))
        + with_proc_date(4, Sale(), Sale("B"))
    )
    assert_same_rows(
        report("fx_restatement_impact", sales),
        [
            (day(-10), "ARS", 1, 1000.0, None, 0.002, None, 2.0),
            (day(3), "ARS", 1, 1000.0, 0.002, 0.002, 2.0, 2.0),
            (day(4), "ARS", 2, 2000.0, 0.0009, 0.002, 1.8, 4.0),
        ],
    )


def test_currency_city_mismatch_converts_amount_at_both_rates(report):
    sales = [
        Sale(),
        Sale(None, city="Lima"),
        Sale("B", currency="EUR"),
        Sale("C", "NaN", "Lima"),
    ]
    assert_same_rows(
        report("currency_city_mismatch", sales),
        [
            (DAY, None, "Lima", "ARS", "PEN", 1000.0, 2.0, 270.0),
            (DAY, "B", CITY, "EUR", "ARS", 1000.0, None, 2.0),
        ],
    )


def test_rejecting_non_finite_amounts_removes_row_or_keeps_another_duplicate(report):
    previous_day = str(day(-1))
    sales = [
        Sale("gone", "inf"),
        Sale("other", "NaN", sold=previous_day),
        Sale("other"),
    ]
    assert_same_rows(
        report("gold_change_preview", [*sales, Sale("same"), Sale("same", "NaN")]),
        [
            (DAY, "gone", "removed", CITY, math.inf, str(DAY), None, None, None),
            (
                DAY,
                "other",
                "changed",
                CITY,
                math.nan,
                previous_day,
                CITY,
                2.0,
                str(DAY),
            ),
        ],
    )


def test_row_with_two_rejection_reasons_counts_once(report):
    sales = [
        Sale(amount="NaN"),
        Sale(amount="0"),
        Sale(amount="x", city=None),
        Sale(city="lima"),
    ]
    assert_same_rows(
        report("dead_letter_summary", [*sales, Sale(currency="PEN")]),
        [(DAY, "ARS", 4, 1, 1, 2, 1, 3, 0.75), (DAY, "PEN", 1, 0, 0, 0, 0, 0, 0.0)],
    )


REJECTIONS = [
    *with_proc_date(
        0,
        Sale("before"),
        Sale("later", "x"),
        Sale(None, "x"),
        Sale("None"),
        Sale("never", "x"),
    ),
    *with_proc_date(2, Sale("before", "x"), Sale("before", "x"), Sale("later")),
    *with_proc_date(5, Sale("later", "x"), Sale("never", "x"), Sale("clean")),
]


def test_valid_row_before_first_rejection_does_not_resolve_dead_letter(report):
    assert_same_rows(
        report("dead_letter_resolution", REJECTIONS),
        [
            *[
                ("before", 2, day(2), day(2), None, 3),
                ("later", 2, DAY, day(5), day(2), 2),
            ],
            *[("None", 1, DAY, DAY, DAY, 0), ("never", 2, DAY, day(5), None, 5)],
        ],
    )


def test_later_rejection_reopens_resolved_dead_letter(report):
    assert_same_rows(
        report("stream_open_dead_letters", REJECTIONS),
        [
            ("before", 2, day(2), day(2), True),
            ("later", 1, day(5), day(5), True),
            ("never", 2, DAY, day(5), False),
        ],
    )


def test_amount_repair_skips_mismatched_currency_symbol(report):
    sales = [
        Sale("A", "$ 1.250,50"),
        Sale("B", "1,000", "x"),
        Sale("C", "$ 5", currency="PEN"),
    ]
    assert_same_rows(
        report("dead_letter_amount_repair", [*sales, Sale("D", "1.000")]),
        [
            (DAY, "A", "ARS", "$ 1.250,50", 1250.5, 2.501, None),
            (DAY, "B", "ARS", "1,000", 1000.0, 2.0, BAD_CITY_REASON),
        ],
    )


def test_row_violating_multiple_strict_rules_counts_once(report):
    sales = [
        Sale(),
        Sale("S/N", "inf"),
        Sale(None, sold=None),
        Sale(sold=str(day(1)), city="Lima"),
    ]
    impact_df = report(
        "strict_contract_impact", [*sales, Sale("s/n"), Sale("S/N", "-1")]
    )
    assert_same_rows(impact_df, [(DAY, "ARS", 5, 1, 2, 1, 1, 1, 3)])


def test_duplicate_conflicts_compare_parsed_values_not_raw_strings(report):
    matching = [Sale("A", "12"), Sale("A", "12.0"), Sale("B", "NaN"), Sale("B", "nan")]
    conflicting = [
        Sale("C"),
        Sale("C"),
        Sale("C", currency="CLP"),
        Sale("C", "7", sold=None),
    ]
    conflicts_df = report(
        "duplicate_conflicts", matching + conflicting + with_proc_date(1, Sale("A"))
    )
    assert_same_rows(conflicts_df, [(DAY, "C", 4, 3, 2, 2, 2)])


def test_dropped_duplicates_are_classified_by_cause(report):
    sales = [
        Sale(),
        Sale(),
        Sale(amount="3000"),
        Sale(currency="PEN"),
        *[Sale("S/N")] * 3,
    ]
    assert_same_rows(
        report("dedupe_loss", [*sales, Sale(amount="inf")]),
        [
            *[(DAY, "ARS", "exact_copy", 1, 2.0), (DAY, "ARS", "conflicting", 2, 6.0)],
            *[
                (DAY, "PEN", "other_feed", 1, 270.0),
                (DAY, "ARS", "placeholder_id", 2, 4.0),
            ],
        ],
    )


def test_overlap_ratio_is_relative_to_later_delivery_regardless_of_date_gap(report):
    sales = with_proc_date(0, Sale("A"), Sale("A"), Sale("B")) + with_proc_date(
        1, Sale("A", "x"), Sale("C")
    )
    overlap_df = report(
        "delivery_overlap", sales + with_proc_date(40, *map(Sale, "ABCD"))
    )
    assert_same_rows(
        overlap_df, [(DAY, day(40), 2, 4, 0.5), (day(1), day(40), 1, 4, 0.25)]
    )


def test_late_arrival_profile_includes_rejected_rows_and_future_dates(report):
    sales = [
        Sale(sold=str(day(1))),
        Sale(),
        Sale(amount="x"),
        Sale(sold=f"{DAY} "),
        *with_proc_date(9, Sale()),
    ]
    expected = [("ARS", -1, 1, 0.25), ("ARS", 0, 2, 0.75), ("ARS", 9, 1, 1.0)]
    assert_same_rows(report("late_arrival_profile", sales), expected)


def test_feed_completeness_distinguishes_missing_run_from_missing_feed(report):
    sales = (
        with_proc_date(0, *[Sale()] * 4)
        + with_proc_date(1, Sale())
        + with_proc_date(8, *[Sale()] * 2)
    )
    sales += with_proc_date(3, Sale(currency="EUR"))
    metrics_by_date = {
        row[0]: row[2:]
        for row in collect_sorted_rows(report("feed_completeness", sales))
        if row[1] == "ARS"
    }
    assert [metrics_by_date[day(offset)] for offset in (0, 1, 3, 7, 8)] == [
        (4, "ok", None, None),
        (1, "ok", 4.0, 0.25),
        (0, "no_feed", 2.5, 0.0),
        (0, "no_run", 2.5, 0.0),
        (2, "ok", 1.0, 2.0),
    ]


def test_till_scorecard_counts_distinct_receipt_numbers(report):
    sales = with_proc_date(
        0, Sale("A-62"), Sale("A-062", "x"), Sale("S/N")
    ) + with_proc_date(1, Sale("A-66"))
    assert_same_rows(
        report(
            "till_scorecard", sales + with_proc_date(4, Sale("B-1", sold=str(day(4))))
        ),
        [("A", 3, 1, 1, 2, 3, day(1), 3), ("B", 1, 0, 0, 1, 0, day(4), 0)],
    )


def test_amount_equal_to_iqr_threshold_is_not_an_outlier(report):
    # These nine amounts have Q1 = 10 and Q3 = 20, so the upper outlier threshold is 50.
    amounts = ["1", "2", "10", "11", "12", "13", "20", "50", "50.001"]
    outliers_df = report(
        "amount_outliers", [Sale(amount=text) for text in [*amounts, "inf", "-9"]]
    )
    assert_same_rows(outliers_df, [(DAY, "A-1", CITY, "ARS", 50.001, 50.0)])


def test_drift_distance_treats_tied_amounts_as_one_cdf_step(report):
    deliveries = {
        0: ["1", "2", "2", "3"],
        1: ["2.0", "2e0"],
        6: ["2", "NaN"],
        7: ["200"],
    }
    sales = [
        Sale(amount=text, proc_date=day(n))
        for n, amounts in deliveries.items()
        for text in amounts
    ]
    assert_same_rows(
        report("amount_drift", sales).drop("moneda_origen"),
        [
            *[(DAY, 4, None, None), (day(1), 2, DAY, 0.25)],
            *[(day(6), 1, day(1), 0.0), (day(7), 1, day(6), 1.0)],
        ],
    )


def test_likely_type_requires_strict_majority_of_values(json_inbox):
    format_line = (
        '{{"tx_id": {}, "sucursal": null, "total": {}, "timestamp": "{}"}}'.format
    )
    lines = [
        format_line('"7"', 1, DAY),
        format_line('"8"', 1.5, DAY),
        format_line('"x"', '"NaN"', "soon"),
    ]
    lines += [format_line('""', 2, "2026-02-30"), "cut"]
    assert_same_rows(
        infer_types(json_inbox(lines)).drop("feed", "proc_date"),
        [
            *[
                ("tx_id", 1, 2, 0, 0, 1, "string", "bigint"),
                ("total", 0, 2, 2, 0, 0, "double", "double"),
            ],
            ("sucursal", 4, 0, 0, 0, 0, "string", "string"),
            ("timestamp", 0, 0, 0, 2, 2, "string", "string"),
        ],
    )


def test_json_key_census_counts_top_level_keys_by_last_value(json_inbox):
    first_delivery = [
        '{"total": "1", "total": 1}',
        '{"pago": {"total": 1}}',
        "{}",
        '{"total": "1"}',
        "[1]",
    ]
    assert_same_rows(
        json_key_census(json_inbox(first_delivery, ['{"\\u0074otal": 2}'])),
        [
            (DAY, "total", "number", 1, 0.25, DAY, True),
            (DAY, "total", "string", 1, 0.25, DAY, True),
            (DAY, "pago", "object", 1, 0.25, DAY, False),
            (day(1), "total", "number", 1, 1.0, DAY, True),
        ],
    )


def test_value_patterns_collapse_consecutive_digits_and_letters(report):
    patterns_df = report(
        "value_shapes", list(map(Sale, ["WEB-17", "É-3", "CL01-5", None]))
    )
    assert_same_rows(
        patterns_df.where("column_name = 'id_transaccion'").select(
            "shape", "n_rows", "example"
        ),
        [("A-9", 2, "WEB-17"), ("A9-9", 1, "CL01-5"), (None, 1, None)],
    )


def test_window_end_is_exclusive(report):
    amounts_by_time = {
        "05:00:00": "1",
        "05:09:59.999999": "x",
        "05:10:00": "x",
        "25:00:00": "1",
    }
    sales = [
        Sale(amount=amount, ingested=f"{DAY}T{time}+00:00")
        for time, amount in amounts_by_time.items()
    ]
    assert_same_rows(
        report("stream_reject_rates", sales),
        [
            (datetime(2026, 6, 10, 5, 0), "ARS", 2, 1, 0.5),
            (datetime(2026, 6, 10, 5, 10), "ARS", 1, 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("amounts", "mean", "std", "q1"),
    [
        (["1e200", "1"], 5e199, 1e200 / math.sqrt(2), 2.5e199),
        (["1e308", "1e308"], 1e308, 0, 1e308),
        (["-1e308", "1e308"], 0, 1e308 * math.sqrt(2), -5e307),
        (["1e-200", "3e-200"], 2e-200, 1e-200 * math.sqrt(2), 1.5e-200),
    ],
)
def test_statistics_of_extreme_amounts_do_not_overflow_or_underflow(
    report, amounts, mean, std, q1
):
    stats_df = report("describe_amounts", [Sale(amount=text) for text in amounts])
    assert collect_sorted_rows(stats_df, "mean", "std", "q1") == [
        pytest.approx((mean, std, q1), 1e-12, 0)
    ]
