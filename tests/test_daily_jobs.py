"""Tests for the batch jobs, from source files to lake layers, using synthetic deliveries."""

import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import awkward_sales
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    data_files,
    day,
    create_df,
    collect_sorted_rows,
    staged,
)
from tillbook.branches import BUENOS_AIRES, LIMA
from tillbook.functions.dates import today_utc
from tillbook.operators.contract import (
    BAD_CITY_REASON,
    NOT_NUMERIC_REASON,
    NOT_POSITIVE_REASON,
)
from tillbook.operators.currency import MissingRate
from tillbook.plans import ingest, transform
from tillbook.plans.refresh import RetryPolicy, refresh_day, rerun_day
from tillbook.plans.replay import replay_dead_letters
from tillbook.reports.audit import layer_sizes, reconcile
from tillbook.schemas import RATE_LINES
from tillbook.sources.deliveries import DropFolderSource, InboxSource
from tillbook.sources.feed_files import WrongLayout
from tillbook.sources.lake import Lake
from tillbook.sources.tables import DatedTable

EXPECTED_GOLD_ROWS = [
    ("B-1", 8.0),
    ("L-1", 32.535),
    ("L-2", 2.795),
    ("S-1", 33.0),
    ("S-2", 5.615),
]


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends ``BaseException`` to bypass retry handling."""


@pytest.fixture
def delivery(folder, tmp_path):
    """Write seven sales across three files. Two of the sales violate the contract."""
    (tmp_path / "ventas_santiago.csv").write_text(
        f"id_transaccion,ciudad,monto,fecha\nS-1,Santiago,30000,{DAY}\nS-2,Santiago,5105,{DAY}\n"
    )
    lima_columns = [["L-1", "L-2"], ["Lima"] * 2, [120.5, 10.35], [str(DAY)] * 2]
    pq.write_table(
        pa.table(lima_columns, names=LIMA.fields), tmp_path / "ventas_lima.parquet"
    )
    sales = [
        ("B-1", "Buenos Aires", 8000),
        ("B-2", "Córdoba", -70),
        (None, "Buenos Aires", "ERR"),
    ]
    records = [
        dict(zip(BUENOS_AIRES.fields, (*sale, str(DAY)), strict=True)) for sale in sales
    ]
    (tmp_path / "ventas_buenos_aires.json").write_text(
        "\n".join(map(json.dumps, records))
    )
    return DropFolderSource(folder, DAY)


def append_csv_line(tmp_path, line):
    with (tmp_path / "ventas_santiago.csv").open("a") as file:
        print(line, file=file)


def read_gold_rows(lake):
    return collect_sorted_rows(lake.gold.read(), "id_transaccion", "monto_usd")


def test_refresh_populates_all_layers_idempotently(delivery, lake, rates):
    for _ in range(2):
        report = refresh_day(delivery, lake, rates, str(DAY))
        assert (report.done, report.failed) == ([DAY], {})
        assert read_gold_rows(lake) == EXPECTED_GOLD_ROWS
        assert_same_rows(layer_sizes(lake), [(DAY, 7, 5, 2, 81.945)])


def test_output_files_match_published_schema(delivery, lake, rates, tmp_path):
    refresh_day(delivery, lake, rates, DAY)
    [gold_file] = tmp_path.glob(f"lake/gold/proc_date={DAY}/*.parquet")
    columns = pq.read_schema(gold_file).names
    assert columns == ["id_transaccion", "ciudad", "monto_usd", "fecha_compras"]

    text = "".join(
        file.read_text() for file in tmp_path.glob(f"lake/errors/*={DAY}/*.json")
    )
    assert "Córdoba" in text
    dead_letters = map(json.loads, text.splitlines())
    records_by_reason = {
        entry["motivo_rechazo"]: entry["raw_record"] for entry in dead_letters
    }
    assert set(records_by_reason) == {
        NOT_NUMERIC_REASON,
        f"{NOT_POSITIVE_REASON} o {BAD_CITY_REASON}",
    }
    assert records_by_reason[NOT_NUMERIC_REASON]["id_transaccion"] is None
    assert len(records_by_reason[NOT_NUMERIC_REASON]) == 6


def test_invalid_date_is_rejected_before_any_write(delivery, lake, rates):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        refresh_day(delivery, lake, rates, "../x")
    assert not lake.root.exists()


@pytest.mark.parametrize("line", ["S-3,Santiago", ""])
def test_malformed_line_fails_date_without_modifying_files(
    delivery, lake, rates, tmp_path, line
):
    refresh_day(delivery, lake, rates, DAY)
    files_before = data_files(lake.root)
    append_csv_line(tmp_path, line)
    report = refresh_day(delivery, lake, rates, DAY)
    assert (report.done, report.failed) == ([], {DAY: 1})
    with pytest.raises(ingest.MalformedDelivery, match="1 malformed"):
        ingest.ingest_day(delivery, lake, DAY)
    assert data_files(lake.root) == files_before


def test_empty_delivery_is_staged_as_empty_partition(folder, lake, rates, tmp_path):
    partition_dir = tmp_path / "ventas_santiago" / f"proc_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "sales.csv").write_text("id_transaccion,ciudad,monto,fecha\n")
    ingest.ingest_day(InboxSource(folder), lake, DAY)
    transform.transform_day(lake, rates, DAY)
    assert (lake.staging.dates(), read_gold_rows(lake)) == ([DAY], [])
    with pytest.raises(ingest.NotDelivered):
        ingest.ingest_day(InboxSource(folder), lake, day(1))


@pytest.mark.parametrize("ingest_again", [ingest.ingest, ingest.ingest_with_quarantine])
def test_corrected_delivery_clears_quarantine(delivery, lake, tmp_path, ingest_again):
    valid_csv = (tmp_path / "ventas_santiago.csv").read_text()
    append_csv_line(tmp_path, "S-3;Santiago;1;x")
    assert ingest.ingest_with_quarantine(delivery, lake).malformed_lines == {DAY: 1}
    [(file_id, *details)] = collect_sorted_rows(
        lake.quarantine.read(), "file_id", "line_no", "raw_line", "cause"
    )
    assert file_id.endswith("ventas_santiago.csv")
    assert details == [4, "S-3;Santiago;1;x", "short_row"]

    (tmp_path / "ventas_santiago.csv").write_text(valid_csv)
    ingest_again(delivery, lake)
    assert (lake.staging.read().count(), lake.quarantine.read().count()) == (7, 0)


def test_non_utf8_lines_are_quarantined(delivery, lake, tmp_path):
    json_file = tmp_path / "ventas_buenos_aires.json"
    json_file.write_bytes(
        json_file.read_text().replace("\\u00f3", "ó").encode("latin-1")
    )
    (tmp_path / "ventas_santiago.csv").write_bytes(
        "año\r\nS-1,Maipú,1,x\r\n".encode("latin-1")
    )
    assert ingest.ingest_with_quarantine(delivery, lake).malformed_lines == {DAY: 2}
    quarantined = collect_sorted_rows(
        lake.quarantine.read(), "line_no", "cause", "raw_line"
    )
    assert [row[:2] for row in quarantined] == [(2, "not_utf8")] * 2
    assert quarantined[0][2] == "S-1,Maip\N{REPLACEMENT CHARACTER},1,x"


def test_renamed_parquet_column_fails_ingestion(delivery, lake, tmp_path):
    file = tmp_path / "ventas_lima.parquet"
    pq.write_table(
        pq.read_table(file).rename_columns({"transaction_id": "folio"}), file
    )
    with pytest.raises(WrongLayout, match="lacks the fields transaction_id"):
        ingest.ingest_day(delivery, lake, DAY)
    assert not lake.root.exists()


def test_incremental_ingest_appends_only_new_or_changed_rows(delivery, lake, tmp_path):
    ingest.ingest_day(delivery, lake, DAY)
    files_before = data_files(lake.staging.folder(DAY))
    for line in ("S-1,Santiago,1,x", "S-1,Santiago,1,x", "S-9,Santiago,1,x", "cut"):
        append_csv_line(tmp_path, line)
    next_delivery = replace(delivery, proc_date=day(1))
    added_df = ingest.ingest_changes(next_delivery, lake)
    assert collect_sorted_rows(added_df, "id_transaccion", "known_id") == [
        ("S-1", True),
        ("S-9", False),
    ]
    assert ingest.ingest_changes(next_delivery, lake).isEmpty()
    assert lake.staging.read([day(1)]).count() == 2
    assert data_files(lake.staging.folder(DAY)) == files_before


@pytest.mark.parametrize("layer", ["psa", "gold", "errors"])
def test_refresh_recovers_from_crash_after_partial_write(
    delivery, lake, rates, monkeypatch, layer
):
    original_replace = DatedTable.replace

    def write_one_row_and_crash(table, df, *args, **kwargs):
        if not table.location.path.endswith(layer):
            return original_replace(table, df, *args, **kwargs)
        original_replace(table, df.limit(1), *args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "replace", write_one_row_and_crash)
        refresh_day(delivery, lake, rates, DAY, run_id="night")
    staging_files = data_files(lake.staging.location)
    refresh_day(delivery, lake, rates, DAY, run_id="night")
    assert_same_rows(layer_sizes(lake), [(DAY, 7, 5, 2, 81.945)])
    assert (data_files(lake.staging.location) == staging_files) == (layer != "psa")


def test_step_is_retried_at_most_three_times():
    def make_flaky_step(n_failures):
        divisors = iter([0] * n_failures + [1])
        return lambda: 1 / next(divisors)

    assert RetryPolicy().run("step", make_flaky_step(3)) == 1
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run("step", make_flaky_step(4))


def test_transform_rejects_unstaged_date(lake, rates):
    with pytest.raises(transform.NotStaged):
        transform.transform_day(lake, rates, DAY)


def test_missing_rate_leaves_published_layers_unchanged(spark, delivery, lake, rates):
    refresh_day(delivery, lake, rates, DAY)
    lake.staging.replace(staged(spark, [Sale(currency="XXX")]), [DAY])
    with pytest.raises(Exception, match="no exchange rate for currency XXX"):
        transform.transform_day(lake, rates, DAY)
    assert (read_gold_rows(lake), lake.dead_letters.read().count()) == (
        EXPECTED_GOLD_ROWS,
        2,
    )


@pytest.mark.parametrize("wave", [transform.ROWS_PER_WAVE, 1])
def test_missing_rate_on_later_date_fails_before_first_batch(
    spark, lake, rates, monkeypatch, wave
):
    monkeypatch.setattr(transform, "ROWS_PER_WAVE", wave)
    duplicate_sale, retained_sale = (
        Sale(currency="XXX", proc_date=proc_date) for proc_date in (DAY, day(1))
    )
    lake.staging.replace(
        staged(spark, [Sale(), Sale("B", "-1"), duplicate_sale, retained_sale])
    )
    with pytest.raises(MissingRate, match="XXX"):
        transform.backfill(lake, rates)
    assert lake.gold.dates() == lake.dead_letters.dates() == []
    assert transform.backfill(lake, rates, last=DAY) == [DAY]


def test_rate_not_yet_effective_fails_before_any_write(spark, lake):
    sales = [Sale(), Sale("B", "-1"), Sale(proc_date=day(1))]
    lake.staging.replace(staged(spark, sales))
    rate_versions_df = create_df(
        spark, [(day(1), 2, "ARS", None, 1.0)], {"valid_from": "date", **RATE_LINES}
    )
    with pytest.raises(Exception, match="no exchange rate for currency ARS"):
        transform.backfill_at_historic_rates(lake, rate_versions_df)
    assert lake.gold.dates() == lake.dead_letters.dates() == []


def test_transform_keeping_duplicates_defaults_to_today(spark, lake, rates):
    lake.staging.replace(staged(spark, [Sale(proc_date=today_utc())] * 2 + [Sale("B")]))
    transform.transform_keeping_duplicates(lake, rates)
    assert read_gold_rows(lake) == [("A-1", 1.0)] * 2


def test_batch_dates_groups_small_partitions_and_isolates_large_ones():
    row_counts = {
        day(offset): count for offset, count in enumerate([4, 6, 1, 99, 0, 3])
    }
    expected_offsets = [[0, 1], [2], [3], [4, 5]]
    assert list(transform.batch_dates(row_counts, 10)) == [
        list(map(day, batch)) for batch in expected_offsets
    ]


@pytest.mark.parametrize("wave", [transform.ROWS_PER_WAVE, 1])
def test_backfill_matches_daily_runs_over_same_range(
    spark, folder, lake, rates, monkeypatch, wave
):
    monkeypatch.setattr(transform, "ROWS_PER_WAVE", wave)
    lake.staging.replace(staged(spark, awkward_sales(300)))
    daily_lake = replace(Lake.at(folder / "daily"), staging=lake.staging)
    dates = transform.backfill(lake, rates, day(2), day(6))
    assert dates == [day(2), day(3), day(5)]
    for proc_date in dates:
        transform.transform_day(daily_lake, rates, proc_date)
    assert_same_rows(lake.gold.read(), daily_lake.gold.read(), tolerance=0)
    assert_same_rows(lake.dead_letters.read(), daily_lake.dead_letters.read())


def test_corrected_rerun_clears_dead_letters_and_preserves_other_partitions(
    spark, lake, rates
):
    sales = [
        Sale(amount=amount, proc_date=proc_date)
        for amount in ("1000", "-1")
        for proc_date in (DAY, day(1))
    ]
    lake.staging.replace(staged(spark, sales))
    transform.backfill(lake, rates)
    files_before = {
        path: mtime for path, mtime in data_files(lake.root).items() if str(DAY) in path
    }
    for _ in range(2):
        rerun_day(
            lake,
            rates,
            day(1),
            lake.staging.read([day(1)]).where("monto_original != '-1'"),
        )
        assert_same_rows(
            layer_sizes(lake), [(DAY, 2, 1, 1, 1.0), (day(1), 1, 1, 0, 1.0)]
        )
    assert files_before.items() <= data_files(lake.root).items()


def test_reconciliation_detects_missing_rows(spark, lake, rates):
    lake.staging.replace(
        staged(spark, [Sale(), Sale(), Sale("B", "x"), Sale(proc_date=day(1))])
    )
    transform.backfill(lake, rates)
    lake.gold.replace(lake.gold.read([]), [day(1)])
    expected = [
        (DAY, 3, 1, 1, 1, True, 2.0, 1.0),
        (day(1), 1, 0, 0, 0, False, 1.0, 0.0),
    ]
    assert_same_rows(reconcile(lake, rates), expected)


@pytest.mark.parametrize("killed_midway", [False, True])
def test_replay_moves_corrected_rows_to_gold_exactly_once(
    spark, lake, rates, monkeypatch, killed_midway
):
    sales = [
        Sale("known"),
        Sale("known", "500", " LIMA"),
        Sale("new", "3000", "lima\t"),
        Sale("new", "2000", "SANTIAGO"),
        Sale("amount", "-1", "lima"),
        Sale("typo", city="Limaa"),
        Sale("alone", city="buenos aires", proc_date=day(1)),
    ]
    lake.staging.replace(staged(spark, sales))
    transform.backfill(lake, rates)

    def simulate_crash(*_):
        raise SimulatedCrash

    if killed_midway:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(DatedTable, "rewrite", simulate_crash)
            replay_dead_letters(lake, rates)
    assert replay_dead_letters(lake, rates).count() == (0 if killed_midway else 2)
    assert replay_dead_letters(lake, rates).isEmpty()
    assert read_gold_rows(lake) == [("alone", 1.0), ("known", 1.0), ("new", 2.0)]
    assert collect_sorted_rows(
        lake.dead_letters.read(), "raw_record.ciudad", "motivo_rechazo"
    ) == [
        ("Limaa", BAD_CITY_REASON),
        ("lima", f"{NOT_POSITIVE_REASON} o {BAD_CITY_REASON}"),
    ]
