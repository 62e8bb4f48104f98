"""Tests for Parquet deliveries with schema drift between files. The files are synthetic."""

from datetime import datetime, time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import DAY, assert_same_rows, data_files, day, collect_sorted_rows
from tillbook.plans.ingest import ingest, ingest_with_quarantine
from tillbook.plans.refresh import refresh
from tillbook.reports.feeds import validate_deliveries, describe_files, profile_files
from tillbook.sources.deliveries import InboxSource

DEFAULT_COLUMNS = {
    "transaction_id": ["L-1"],
    "city": ["Lima"],
    "local_value": [12.0],
    "sales_date": ["x"],
}


@pytest.fixture
def deliver(tmp_path):
    def write_file(name, proc_date=DAY, **overrides):
        partition_dir = tmp_path / "ventas_lima" / f"proc_date={proc_date}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        columns = {
            field: values
            for field, values in (DEFAULT_COLUMNS | overrides).items()
            if values is not None
        }
        pq.write_table(pa.table(columns), partition_dir / f"{name}.parquet")

    return write_file


@pytest.mark.parametrize("wrong", "abc")
def test_missing_field_in_any_file_fails_only_its_date(
    deliver, folder, lake, rates, wrong
):
    for name in "abc":
        deliver(name)
    refresh(InboxSource(folder), lake, rates)
    files_before = data_files(lake.root)
    deliver(wrong, transaction_id=None, txn=["L-2"])
    deliver("a", day(1))
    assert (
        ingest(InboxSource(folder), lake)
        .wrong_files[DAY]
        .endswith(f"/{wrong}.parquet lacks the fields transaction_id")
    )
    report = refresh(InboxSource(folder), lake, rates)
    assert (report.done, report.failed, lake.gold.dates()) == (
        [day(1)],
        {DAY: 1},
        [DAY, day(1)],
    )
    assert files_before.items() <= data_files(lake.root).items()


def test_empty_file_with_missing_fields_fails_validation_and_is_quarantined(
    deliver, folder, lake
):
    deliver("sound")
    deliver("empty", **dict.fromkeys(DEFAULT_COLUMNS), other=pa.array([], pa.int8()))
    assert validate_deliveries(InboxSource(folder)).where("accepted").isEmpty()
    ingest_with_quarantine(InboxSource(folder), lake)
    assert (
        lake.staging.read().count(),
        collect_sorted_rows(lake.quarantine.read(), "cause"),
    ) == (
        1,
        [("missing_field",)],
    )


@pytest.mark.parametrize("end", [-20, 0])
def test_truncated_file_fails_only_its_date(deliver, folder, lake, tmp_path, end):
    deliver("sound")
    deliver("cut", day(1))
    [file] = tmp_path.rglob("cut.parquet")
    file.write_bytes(file.read_bytes()[:end])
    report = ingest(InboxSource(folder), lake)
    assert (report.staged, list(report.wrong_files)) == ([DAY], [day(1)])


def test_each_file_is_cast_to_strings_using_its_own_schema(deliver, folder, lake):
    deliver("usual")
    deliver(
        "whole [1] {a,b} 50% é+%41",
        transaction_id=[7],
        local_value=[2**53 + 1],
        extra=[True],
    )
    deliver("float", local_value=pa.array([0.1], pa.float32()), sales_date=[DAY])
    deliver("decimal", local_value=[Decimal("1.50")], city=[True])
    deliver(
        "nulls", transaction_id=pa.array([None], pa.string()), local_value=pa.nulls(1)
    )
    noon = pa.array([datetime(2026, 6, 10, 12)], pa.timestamp("ns"))
    deliver("nanoseconds", sales_date=noon, printed_at=[time(12, 1)])
    assert ingest(InboxSource(folder), lake).staged == [DAY]
    assert_same_rows(
        lake.staging.read().drop("proc_date", "moneda_origen", "ingestado_at"),
        [
            ("L-1", "Lima", "12.0", "x"),
            ("7", "Lima", "9007199254740993", "x"),
            ("L-1", "Lima", "0.10000000149011612", "2026-06-10"),
            ("L-1", "True", "1.50", "x"),
            ("None", "Lima", "None", "x"),
            ("L-1", "Lima", "12.0", "2026-06-10 12:00:00"),
        ],
    )


def test_profiling_includes_columns_from_every_file(deliver, folder):
    deliver("a", transaction_id=None, txn=[1], local_value=[3])
    deliver("b", sales_date=[DAY])
    deliver("c", sales_date=[day(2)], local_value=[float("nan")])
    assert_same_rows(
        profile_files(InboxSource(folder)).select(
            "column_name", "data_type", "non_null"
        ),
        [
            *[
                ("transaction_id", "string", 2),
                ("txn", "bigint", 1),
                ("city", "string", 3),
            ],
            *[("local_value", "double", 2), ("sales_date", "string", 3)],
        ],
    )
    stats_df = describe_files(InboxSource(folder)).where("kind != 'text'")
    assert_same_rows(
        stats_df.select("column_name", "kind", "n_values", "n_typed", "mean"),
        [
            ("txn", "number", 1, 1, 1.0),
            ("local_value", "number", 2, 2, 7.5),
            ("sales_date", "date", 3, 2, 20615.0),
        ],
    )
