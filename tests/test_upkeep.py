"""Tests for compaction, repair, delivery withdrawal and the audit trail, using simulated faults."""

import pytest

from tests.awkward import awkward_sales, write_tables
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    data_files,
    day,
    collect_sorted_rows,
    staged,
)
from tillbook.operators.contract import NOT_POSITIVE_REASON, DEFAULT_CONTRACT
from tillbook.plans import withdraw
from tillbook.plans.compact import compact_layers
from tillbook.plans.repair import repair_layers
from tillbook.plans.serving import (
    CurrentGold,
    SalesByDay,
    VersionHistory,
    sync_serving_tables,
)
from tillbook.plans.trail import write_audit_trail
from tillbook.plans.transform import backfill
from tillbook.queries.catalog import QUERIES
from tillbook.sources.deliveries import InboxSource
from tillbook.sources.lake import Lake
from tillbook.sources.storage import Location
from tillbook.sources.tables import MixedWriters


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends BaseException to bypass retry handlers."""


def inject_crash_on_move(patch, layer):
    original_move = Location.move_to

    def move_or_crash(file, target):
        if f"/{layer}/" in target.path:
            raise SimulatedCrash
        original_move(file, target)

    patch.setattr(Location, "move_to", move_or_crash)


@pytest.fixture
def scattered(spark, lake):
    """Append three batches to one partition and one file to another; return each table's rows."""
    sales = [sale._replace(proc_date=DAY) for sale in awkward_sales(600)]
    for batch in (
        sales[:200],
        sales[200:],
        [*sales[:50], Sale(amount="x", proc_date=day(1))],
    ):
        lake.staging.append(staged(spark, batch))
        lake.dead_letters.append(DEFAULT_CONTRACT.dead_letters(staged(spark, batch)))
    return [
        collect_sorted_rows(table.read()) for table in (lake.staging, lake.dead_letters)
    ]


def test_interrupted_compaction_resumes_without_data_loss_or_duplicates(
    lake, scattered, monkeypatch
):
    files_before = data_files(lake.staging.folder(day(1)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_move(patch, "psa")
        compact_layers(lake)
    report_df = compact_layers(lake).where(f"layer = 'staging' AND proc_date = '{DAY}'")
    assert collect_sorted_rows(report_df, "files_after", "n_rows", "n_distinct") == [
        (1, 710, len(set(scattered[0])) - 1)
    ]
    assert [
        collect_sorted_rows(table.read()) for table in (lake.staging, lake.dead_letters)
    ] == scattered
    assert len(data_files(lake.root)) == 4
    assert data_files(lake.staging.folder(day(1))) == files_before
    assert data_files(lake.staging.location / "_journal/rows") == {}


def test_compaction_respects_date_range_and_target_file_size(lake, scattered):
    files_before = data_files(lake.root)
    compact_layers(lake, first=day(1))
    assert data_files(lake.root) == files_before
    [(size,)] = collect_sorted_rows(lake.staging.file_sizes([DAY]), "bytes")
    report_df = compact_layers(lake, last=DAY, target_bytes=size - 1).where(
        "layer = 'staging'"
    )
    assert collect_sorted_rows(
        report_df, "files_before", "bytes_before", "files_after"
    ) == [(3, size, 2)]


def test_rewrites_are_rejected_when_staging_is_streaming_source(lake, scattered, rates):
    (lake.streams / "gold").write_marker()
    with pytest.raises(MixedWriters):
        compact_layers(lake)
    with pytest.raises(MixedWriters):
        withdraw.withdraw_delivery(lake, rates, DAY, "ARS")


def test_repair_rebuilds_only_mismatched_partitions(spark, lake, rates):
    sales = [Sale("A", "NaN"), Sale("B"), Sale(None, "x"), Sale(None, "x")]
    lake.staging.replace(
        staged(spark, [s._replace(proc_date=day(n)) for s in sales for n in range(3)])
    )
    backfill(lake, rates)
    published_rows = [
        collect_sorted_rows(table.read()) for table in (lake.gold, lake.dead_letters)
    ]
    lake.gold.rewrite(lake.gold.read([DAY]).replace(1.0, 3.0), [DAY])
    lake.gold.clear([day(1)])
    lake.dead_letters.append(lake.dead_letters.read([day(1)]).limit(1))
    intact_files = {
        name: mtime
        for name, mtime in data_files(lake.root).items()
        if str(day(2)) in name
    }
    assert_same_rows(
        repair_layers(lake, rates),
        [
            *[(DAY, "gold", 1, 1, True, 2, 1.0), (DAY, "errors", 0, 0, False, 2, None)],
            *[
                (day(1), "gold", 2, 0, True, 2, 1.0),
                (day(1), "errors", 0, 1, True, 2, None),
            ],
            *[
                (day(2), "gold", 0, 0, False, 2, 1.0),
                (day(2), "errors", 0, 0, False, 2, None),
            ],
        ],
    )
    assert intact_files.items() <= data_files(lake.root).items()
    for table, rows in zip((lake.gold, lake.dead_letters), published_rows, strict=True):
        assert_same_rows(table.read(), rows)
    assert repair_layers(lake, rates).where("rebuilt").isEmpty()


def test_repair_report_does_not_rescan_staging(spark, lake, rates):
    lake.staging.replace(staged(spark, [Sale(), Sale(amount="x")]))
    files = repair_layers(lake, rates).inputFiles()
    layers = {file.split("/")[-3] for file in files if lake.root.path in file}
    assert layers == {"gold", "errors"}


def test_repair_reports_empty_partition_only_if_it_had_stale_output(spark, lake, rates):
    sales = [Sale(None), Sale(None), Sale(city=None, proc_date=day(1))]
    lake.staging.replace(staged(spark, sales), [day(n) for n in range(4)])
    stale_df = staged(spark, [Sale(amount="", proc_date=day(2))])
    lake.dead_letters.append(DEFAULT_CONTRACT.dead_letters(stale_df))
    assert_same_rows(
        repair_layers(lake, rates),
        [
            *[(DAY, "gold", 1, 0, True, 1, 1.0), (DAY, "errors", 0, 0, False, 0, None)],
            *[
                (day(1), "gold", 0, 0, False, 0, 0.0),
                (day(1), "errors", 1, 0, True, 1, None),
            ],
            *[
                (day(2), "gold", 0, 0, False, 0, 0.0),
                (day(2), "errors", 0, 1, True, 0, None),
            ],
        ],
    )
    assert repair_layers(lake, rates, first=day(4)).isEmpty()


def all_tables(lake):
    current = CurrentGold(lake.root / "current")
    history = VersionHistory(lake.root / "history")
    by_day = SalesByDay(lake.root / "by_sale_date")
    return [
        lake.staging,
        lake.gold,
        lake.dead_letters,
        current.table,
        by_day.table,
        history.table,
    ]


def test_withdrawal_fully_reverts_delivery_after_two_crashes(
    spark, folder, lake, rates, monkeypatch
):
    withdrawn = [
        Sale(name, proc_date=day(1))
        for name in ("only", "only", "rival", "older", "newer")
    ]
    withdrawn += [Sale("rejected", "x", proc_date=day(1))]
    retained = [Sale("rival", currency="PEN", proc_date=day(1)), Sale("older", "7")]
    retained += [Sale("newer", "8", proc_date=day(2))]
    expected_lake = Lake.at(folder / "never")
    for target, sales in ((lake, withdrawn + retained), (expected_lake, retained)):
        target.staging.replace(staged(spark, sales))
        backfill(target, rates)
        sync_serving_tables(target)
    files_before = data_files(lake.gold.folder(DAY)), data_files(
        lake.staging.folder(day(2))
    )
    for layer in ("psa", "current"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash_on_move(patch, layer)
            withdraw.withdraw_delivery(lake, rates, day(1), "ARS")
    withdraw.withdraw_delivery(lake, rates, day(1), "ARS")
    for table, expected in zip(
        all_tables(lake), all_tables(expected_lake), strict=True
    ):
        assert_same_rows(table.read(), expected.read())
    assert_same_rows(lake.withdrawn.read(), staged(spark, withdrawn))
    assert (
        data_files(lake.gold.folder(DAY)),
        data_files(lake.staging.folder(day(2))),
    ) == files_before


def test_audit_trail_records_each_line_outcome_across_splits(
    folder, lake, rates, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    sales = ["A,Lima,9000", "A,Lima,1000", "A,Lima,1e3", "B,Lima,0"]
    well_formed_lines = ["h" * 5_000, *[f"{sale},x,{'note ' * 600}" for sale in sales]]
    for offset, lines in enumerate([well_formed_lines, ["h", "C,Lima,1,x", "cut"]]):
        partition_dir = tmp_path / "ventas_santiago" / f"proc_date={day(offset)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "sales.csv").write_text("\n".join(lines))
    write_audit_trail(InboxSource(folder), lake, rates)
    write_audit_trail(InboxSource(folder), lake, rates, [DAY])
    assert_same_rows(
        lake.trail.read().drop("feed", "file_id", "kept_feed", "kept_file_id"),
        [
            (DAY, 1, "header", None, None, None, None),
            (DAY, 2, "duplicate", "A", None, None, 3),
            (DAY, 3, "gold", "A", None, 1.1, 3),
            (DAY, 4, "duplicate", "A", None, None, 3),
            (DAY, 5, "dead_letter", "B", NOT_POSITIVE_REASON, None, None),
            (day(1), 1, "header", None, None, None, None),
            (day(1), 2, "blocked", "C", None, None, None),
            (day(1), 3, "malformed", None, None, None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["sf0.001", "awkward"])
def test_audit_trail_matches_daily_run_output(spark, test_data, tmp_path, tables):
    data_dir = (
        write_tables(tmp_path, []) if tables == "awkward" else str(test_data / tables)
    )
    trail_df = QUERIES["trace_feed_lines"](spark, data_dir).where(
        "fate IN ('gold', 'dead_letter')"
    )
    columns = ["proc_date", "id_transaccion", "monto_usd", "motivo_rechazo"]
    assert_same_rows(
        trail_df.select(*columns),
        QUERIES["refresh_day"](spark, data_dir).select(*columns),
    )
