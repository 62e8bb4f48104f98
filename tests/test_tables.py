"""Tests for overwriting and updating date partitions, including recovery from interrupted writes."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import DAY, assert_same_rows, data_files, day, create_df
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable, MixedWriters
from tillbook.streaming.runner import StreamRunner, await_all

SCHEMA = {"key": "string", "value": "bigint"}
STORED_ROWS = [(DAY, "a", 1), (DAY, "b", 2), (day(1), "c", 3), (day(2), "d", 4)]


@pytest.fixture
def rows(spark):
    return lambda values: create_df(spark, values, {"proc_date": "date", **SCHEMA})


@pytest.fixture(params=["parquet", "json"])
def table(request, folder, rows):
    dated_table = DatedTable(folder / "table", SCHEMA, request.param)
    dated_table.replace(rows(STORED_ROWS))
    return dated_table


def test_new_table_reads_with_declared_schema(folder):
    table = DatedTable(folder / "absent", SCHEMA)
    assert table.is_new()
    assert table.read().dtypes == [("proc_date", "date"), *SCHEMA.items()]


def test_replace_overwrites_or_clears_only_requested_partitions(table, rows):
    files_before = data_files(table.folder(day(2)))
    table.replace(rows([(DAY, "z", 9)]), [DAY, day(1), day(7)])
    assert_same_rows(table.read(), [(DAY, "z", 9), (day(2), "d", 4)])
    assert data_files(table.folder(day(2))) == files_before
    assert day(7) not in table.dates()


@pytest.mark.parametrize("write", [DatedTable.replace, DatedTable.rewrite])
def test_empty_partition_can_be_marked(table, rows, write):
    write(replace(table, marks_empty_dates=True), rows([]), [day(7)])
    assert day(7) in table.dates()
    assert table.read([day(7)]).isEmpty()


def test_failed_replace_leaves_files_unchanged(table, rows):
    files_before = data_files(table.location)
    failing_df = (
        rows(STORED_ROWS)
        .repartition(2)
        .withColumn("value", raise_error("no").cast("bigint"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, [DAY, day(1)])
    assert data_files(table.location) == files_before


def test_update_rewrites_only_changed_partitions(table, rows):
    files_before = data_files(table.folder(day(2)))
    existing_df = table.lookup(rows([(DAY, key, 0) for key in "acdx"]).select("key"))
    table.update(
        ["key"], existing_df, rows([(day(5), "a", 1), (day(2), "d", 4), (DAY, "x", 0)])
    )
    expected = [(day(5), "a", 1), (DAY, "b", 2), (day(2), "d", 4), (DAY, "x", 0)]
    assert_same_rows(table.read(), expected)
    assert data_files(table.folder(day(2))) == files_before


def test_update_appends_to_insert_only_partition_and_clears_journal(table, rows):
    files_before = data_files(table.folder(DAY))
    table.update(["key"], rows(STORED_ROWS[2:3]), rows([(DAY, "c", 3), (DAY, "x", 0)]))
    assert_same_rows(
        table.read(), [*STORED_ROWS[:2], (DAY, "c", 3), (DAY, "x", 0), STORED_ROWS[3]]
    )
    assert files_before.items() < data_files(table.folder(DAY)).items()
    assert data_files(table.location / "_journal/rows") == {}


@pytest.mark.parametrize("n_moved", [0, 1])
def test_rewrite_recovers_from_interrupted_file_swap(table, monkeypatch, n_moved):
    original_move = Location.move_to
    completed_moves = []

    def fail_after_n_moves(file, target):
        if len(completed_moves) == n_moved:
            raise ConnectionError
        completed_moves.append(original_move(file, target))

    doubled_df = (
        table.read([DAY])
        .repartitionByRange(2, "key")
        .withColumn("value", col("value") * 2)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", fail_after_n_moves)
        table.rewrite(doubled_df, [DAY])
    table.recover()
    assert_same_rows(table.read(), [(DAY, "a", 2), (DAY, "b", 4), *STORED_ROWS[2:]])


def test_recover_does_not_replay_completed_rewrite(table, rows):
    table.rewrite(table.read([DAY]).where("key = 'a'"), [DAY])
    table.replace(rows([(DAY, "z", 9)]), [DAY])
    table.recover()
    assert_same_rows(table.read([DAY]), [(DAY, "z", 9)])


def test_append_ignores_task_output_from_killed_job(table, rows):
    new_rows = [(day(5), "e", 5)]
    stale_task_dir = table.location / "_temporary/0/task_202606100500_0001_m_000000"
    replace(table, location=stale_task_dir).replace(rows(new_rows))
    table.append(rows(new_rows))
    assert_same_rows(table.read(), STORED_ROWS + new_rows)


def test_table_rejects_mixed_batch_and_streaming_writers(table, folder, rows):
    with pytest.raises(MixedWriters):
        table.sink(table.stream())
    sink_table = replace(table, location=folder / "streamed")
    await_all(
        [StreamRunner(folder / "state").start("copy", sink_table.sink(table.stream()))]
    )
    for write in (
        sink_table.append,
        sink_table.replace,
        partial(sink_table.rewrite, dates=[DAY]),
    ):
        with pytest.raises(MixedWriters):
            write(rows(STORED_ROWS[:1]))
    assert_same_rows(sink_table.read(), STORED_ROWS)
