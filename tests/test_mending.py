"""Tests for column repairs and the contracts that use them. The malformed values are synthetic."""

import random
from dataclasses import replace

import pytest

from tests.awkward import awkward_sales, write_tables
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    staged,
)
from tillbook.branches import BRANCHES
from tillbook.operators.contract import BAD_CITY_REASON, Contract
from tillbook.operators.dedupe import Repeats
from tillbook.operators.mend import COLUMN_REPAIRS, mend_amounts, mend_days, mend_ids
from tillbook.plans.ingest import ingest_with_repair
from tillbook.plans.replay import replay_dead_letters
from tillbook.plans.transform import backfill
from tillbook.queries.cross_check import sql
from tillbook.queries.publish import gold_mended
from tillbook.reports.audit import diff_gold_by_contract, reconcile
from tillbook.reports.duplicates import find_id_variants
from tillbook.sources.deliveries import InboxSource

ALL_REPAIRS_CONTRACT = Contract(mends=tuple(COLUMN_REPAIRS.values()))
SWAP_SEPARATORS = str.maketrans(",.", ".,")


def run_repair(spark, repair, column, sales):
    df = staged(spark, sales)
    return dict(
        collect_sorted_rows(
            repair(df.withColumn("as_sent", df[column])), "as_sent", column
        )
    )


def test_amount_repair_handles_both_decimal_separators(spark):
    repairable = {
        "$ 9900": "9900",
        "$1.250": "1250",
        "12,5": "12.5",
        "93,944": "93944",
        "1.250.000,75 ARS": "1250000.75",
        "ARS 1,250,000.75": "1250000.75",
        "9\N{NO-BREAK SPACE}700": "9700",
        " -0,50\t": "-0.50",
    }
    unchanged = [
        "1.250",
        "1e3",
        "NaN",
        "",
        "$",
        "12d",
        "12 USD",
        "12 CLP",
        "S/ 12",
        "1$2",
    ]
    unchanged += ["0,125", "1,2345", "1,25,000", "1.250.5", "1,250,5", "1 2"]
    expected = repairable | {text: text for text in unchanged}
    sales = [Sale(amount=text) for text in expected]
    assert run_repair(spark, mend_amounts, "monto_original", sales) == expected


def test_amount_repair_requires_symbol_to_match_feed_currency(spark):
    expected = {"S/. 12,50": "12.50", "S/12": "12", "$ 12": "$ 12"}
    sales = [Sale(amount=text, currency="PEN") for text in expected]
    assert run_repair(spark, mend_amounts, "monto_original", sales) == expected


def test_date_repair_parses_day_before_month(spark):
    repairable = [
        "10/06/2026",
        "10/6/2026 08:15",
        "20260610",
        " 2026-6-10",
        "2026-06-10T23:59:59",
    ]
    unchanged = [
        None,
        "",
        "06/31/2026",
        "31/06/2026",
        "10/06/26",
        "2026-06",
        "0000-01-01",
    ]
    unchanged += ["2026-06-10T23:59:59-05:00", "1582-10-10"]
    expected = dict.fromkeys(repairable, "2026-06-10") | {
        text: text for text in unchanged
    }
    sales = [Sale(sold=text) for text in expected]
    assert run_repair(spark, mend_days, "fecha_transaccion", sales) == expected


def test_id_repair_normalizes_only_receipt_ids(spark):
    expected = {"a-1": "A-1", " A-01\t": "A-01", "s/n": "s/n", "a 1": "a 1", None: None}
    assert (
        run_repair(spark, mend_ids, "id_transaccion", map(Sale, expected)) == expected
    )


def test_repaired_sales_produce_same_gold_as_clean_sales(spark, tmp_path):
    rng = random.Random(9)
    clean_sales, malformed_sales = [], []
    for _ in range(600):
        branch = rng.choice(BRANCHES)
        sale_date = day(-rng.randrange(40))
        amount = rng.randrange(1, 10 ** rng.randint(2, 10)) / 100
        sale = Sale(
            f"T1-{rng.randrange(300)}", f"{amount:.2f}", branch.city, branch.currency
        )
        clean_sales.append(sale._replace(sold=str(sale_date)))
        formatted = f"{amount:,.2f}"
        amounts = [
            formatted,
            formatted.translate(SWAP_SEPARATORS),
            f"{amount} {branch.currency}",
        ]
        malformed_sales.append(
            sale._replace(
                id=rng.choice([sale.id, sale.id.lower(), f" {sale.id}"]),
                city=rng.choice([sale.city, sale.city.upper(), f"{sale.city}\t"]),
                amount=rng.choice(amounts),
                sold=sale_date.strftime(
                    rng.choice(["%d/%m/%Y", "%Y%m%d", "%Y-%m-%dT10:00:00"])
                ),
            )
        )
    for name, sales in (("sound", clean_sales), ("miswritten", malformed_sales)):
        (tmp_path / name).mkdir()
        write_tables(tmp_path / name, sales)
    expected = run_sql(tmp_path / "sound", sql("gold_backfill"))
    assert_same_rows(
        gold_mended(spark, str(tmp_path / "miswritten")), expected, tolerance=0
    )


def test_dead_letter_preserves_original_staged_values(spark):
    dead_letters_df = ALL_REPAIRS_CONTRACT.dead_letters(
        staged(spark, [Sale("a-1", "$ 5", "Cusco")])
    )
    columns = (
        "raw_record.id_transaccion",
        "raw_record.monto_original",
        "motivo_rechazo",
    )
    assert collect_sorted_rows(dead_letters_df, *columns) == [
        ("a-1", "$ 5", BAD_CITY_REASON)
    ]


def test_layers_reconcile_after_replay(spark, lake, rates):
    sales = [
        Sale(),
        Sale(amount="$ 7"),
        Sale("B-1", "2.000,00", "LIMA"),
        Sale("C-1", "12d"),
    ]
    lake.staging.replace(staged(spark, sales))
    backfill(lake, rates)
    added_df = replay_dead_letters(lake, rates, contract=ALL_REPAIRS_CONTRACT)
    assert collect_sorted_rows(added_df) == [(DAY, "B-1", "Lima", 2.0, "2026-06-10")]
    assert_same_rows(
        reconcile(lake, rates, ALL_REPAIRS_CONTRACT),
        [(DAY, 4, 1, 1, 2, True, 3.007, 3.0)],
    )


@pytest.mark.parametrize("repeats", Repeats)
def test_layers_reconcile_under_every_duplicate_policy(spark, lake, rates, repeats):
    lake.staging.replace(staged(spark, awkward_sales(200)))
    contract = replace(ALL_REPAIRS_CONTRACT, repeats=repeats)
    backfill(lake, rates, contract=contract)
    assert set(collect_sorted_rows(reconcile(lake, rates, contract), "balanced")) == {
        (True,)
    }


def test_replay_rejects_contract_that_keeps_duplicates(lake, rates):
    with pytest.raises(ValueError, match="cannot keep repeats"):
        replay_dead_letters(
            lake, rates, contract=Contract(repeats=Repeats.KEEP_UNNUMBERED)
        )


def test_find_id_variants_reports_overcounted_revenue(spark, rates):
    sales = [Sale("A-1"), Sale("a-1", "2000"), Sale(" A-1", "4000", proc_date=day(1))]
    sales += [Sale("b-1"), Sale("S/N"), Sale("s/n")]
    assert collect_sorted_rows(find_id_variants(staged(spark, sales), rates)) == [
        ("A-1", 3, 7.0, 3.0)
    ]


def test_ingest_repairs_only_unambiguous_lines(folder, lake, tmp_path):
    common_fields = '"sucursal": "Total", "timestamp": null'
    feeds = {
        "santiago": [
            "header",
            "S-1,Lima,1,x",
            "S-2;Lima;2,50;x",
            'S-3;"a;b";3;x',
            "S-4;Lima",
            "",
        ],
        "buenos_aires": [
            f'{{"TX_ID": 5, "Total" : 6, {common_fields}}}',
            f'{{"tx_id": 7, "total": 8, "Total": 0, {common_fields}}}',
            f'{{"tx_id": 1.5, "total": 9, {common_fields}}}',
            f'{{"tx_id": "B-4", "Total": 9, {common_fields}',
        ],
    }
    for feed, lines in feeds.items():
        partition_dir = tmp_path / f"ventas_{feed}" / f"proc_date={DAY}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "sales").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        assert ingest_with_repair(InboxSource(folder), lake).count() == 3
    assert collect_sorted_rows(
        lake.staging.read(), "id_transaccion", "ciudad", "monto_original"
    ) == [
        ("5", "Total", "6"),
        ("7", "Total", "8"),
        ("S-1", "Lima", "1"),
        ("S-2", "Lima", "2,50"),
    ]
    unrepaired = [*feeds["santiago"][3:], *feeds["buenos_aires"][2:]]
    assert_same_rows(
        lake.quarantine.read().select("raw_line"), [(line,) for line in unrepaired]
    )


def test_contract_diff_tracks_ids_normalized_by_new_contract(spark, rates):
    staged_df = staged(
        spark, [Sale("a-1"), Sale("b-1", "500"), Sale("B-1"), Sale("C-1")]
    )
    diff_df = diff_gold_by_contract(
        staged_df, rates, Contract(mends=(COLUMN_REPAIRS["ids"],))
    )
    assert collect_sorted_rows(
        diff_df, "id_transaccion", "change", "new_monto_usd"
    ) == [
        *[("A-1", "added", 1.0), ("B-1", "changed", 0.5)],
        *[("a-1", "removed", None), ("b-1", "removed", None)],
    ]
