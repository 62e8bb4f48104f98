"""Check that serving tables converge regardless of how Gold updates are batched or ordered."""

from dataclasses import replace

import pytest

from tests.awkward import awkward_sales
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    data_files,
    day,
    collect_sorted_rows,
    staged,
)
from tillbook.operators.gold import gold_rows
from tillbook.plans.serving import (
    CurrentGold,
    SalesByDay,
    VersionHistory,
    sync_serving_tables,
)
from tillbook.session import materialize
from tillbook.sources.tables import is_in_dates

OUT_OF_ORDER_BATCHES = [[8, 9], [0, 1, 2, 3], [17, 18, 19], [5, 8]]


@pytest.fixture(scope="module")
def gold(spark, rates):
    return materialize(gold_rows(staged(spark, awkward_sales(300)), rates))


def test_current_gold_merge_is_idempotent_and_order_independent(folder, gold):
    full_load = CurrentGold(folder / "a")
    incremental = CurrentGold(folder / "b")
    full_load.merge(gold)
    for offsets in OUT_OF_ORDER_BATCHES:
        incremental.merge(gold.where(is_in_dates(list(map(day, offsets)))))
    assert_same_rows(incremental.table.read(), full_load.table.read(), tolerance=0)


def test_sales_by_day_merge_is_idempotent_and_order_independent(folder, gold):
    full_load = SalesByDay(folder / "a")
    incremental = SalesByDay(folder / "b")
    full_load.merge(gold)
    for offsets in OUT_OF_ORDER_BATCHES:
        incremental.merge(gold.where(is_in_dates(list(map(day, offsets)))))
    assert_same_rows(incremental.table.read(), full_load.table.read(), tolerance=0)
    assert_same_rows(
        incremental.set_aside.read(), full_load.set_aside.read(), tolerance=0
    )


def test_merging_a_corrected_date_updates_its_values(spark, folder, rates):
    current = CurrentGold(folder)
    for amount in ("9000", "2000"):
        current.merge(gold_rows(staged(spark, [Sale(amount=amount)]), rates))
    assert collect_sorted_rows(current.table.read(), "monto_usd") == [(2.0,)]


def test_corrected_sale_changes_partition_without_rewriting_others(
    spark, folder, rates
):
    sales = SalesByDay(folder)
    initial_sales = [Sale("moved"), Sale("spoilt"), Sale("still", sold=str(day(-3)))]
    sales.merge(gold_rows(staged(spark, initial_sales), rates))
    files_before = data_files(sales.table.folder(day(-3)))
    updates = [Sale("moved", sold=str(day(-1))), Sale("spoilt", "NaN")]
    sales.merge(
        gold_rows(staged(spark, [s._replace(proc_date=day(1)) for s in updates]), rates)
    )
    stored = collect_sorted_rows(sales.table.read(), "id_transaccion", "sale_date")
    assert stored == [("moved", day(-1)), ("still", day(-3))]
    assert collect_sorted_rows(sales.set_aside.read(), "id_transaccion") == [
        ("spoilt",)
    ]
    assert data_files(sales.table.folder(day(-3))) == files_before


def test_new_version_is_created_only_when_values_change(spark, folder, rates):
    amounts = ["1000", "1000.0", "NaN", "nan", "1000"]
    sales = [Sale(amount=amount, proc_date=day(n)) for n, amount in enumerate(amounts)]
    history = VersionHistory(folder)
    history.rebuild(gold_rows(staged(spark, sales), rates))
    periods = collect_sorted_rows(
        history.table.read(), "version_no", "valid_from", "valid_to"
    )
    assert periods == [(1, DAY, day(2)), (2, day(2), day(4)), (3, day(4), None)]


def test_incremental_history_matches_full_rebuild(folder, lake, gold):
    incremental = VersionHistory(folder / "a")
    rebuilt = VersionHistory(folder / "b")
    for offsets in OUT_OF_ORDER_BATCHES:
        dates = list(map(day, offsets))
        lake.gold.replace(gold.where(is_in_dates(dates)), dates)
        incremental.revise(lake.gold, dates)
    corrected_df = gold.where(is_in_dates([day(3)])).where("ciudad = 'Lima'")
    lake.gold.replace(corrected_df, [day(3)])
    incremental.revise(lake.gold, [day(3)])
    rebuilt.rebuild(lake.gold.read())
    assert_same_rows(incremental.table.read(), rebuilt.table.read(), tolerance=0)


def serving_tables(root):
    by_day = SalesByDay(root / "by_sale_date")
    current = CurrentGold(root / "current")
    history = VersionHistory(root / "history")
    return [current.table, by_day.table, by_day.set_aside, history.table]


def test_ids_removed_by_correction_are_reverted_or_deleted(spark, folder, lake, rates):
    def publish(proc_date, *sales):
        df = staged(spark, [sale._replace(proc_date=proc_date) for sale in sales])
        lake.gold.replace(gold_rows(df, rates), [proc_date])
        sync_serving_tables(lake, [proc_date])

    publish(DAY, Sale("resent"))
    publish(day(1), Sale("resent", "NaN"), Sale("mistake"), Sale("kept", "2000"))
    publish(day(1), Sale("kept", "3000"))
    incremental = serving_tables(lake.root)
    assert collect_sorted_rows(
        incremental[0].read(), "id_transaccion", "monto_usd"
    ) == [("kept", 3), ("resent", 1)]
    sync_serving_tables(replace(lake, root=folder / "afresh"))
    for table, rebuilt in zip(
        incremental, serving_tables(folder / "afresh"), strict=True
    ):
        assert_same_rows(table.read(), rebuilt.read())
