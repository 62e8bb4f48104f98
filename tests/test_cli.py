"""End-to-end CLI tests, from a generated delivery to all output tables."""

import shlex

import pytest

from tests.support import DAY, assert_same_rows, data_files, day, collect_sorted_rows
from tillbook.cli import main
from tillbook.operators.contract import DEFAULT_CONTRACT
from tillbook.reports.audit import layer_sizes
from tillbook.sources.deliveries import InboxSource


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that replaces HERE with ``tmp_path`` and returns the exit code."""
    return lambda command: main(shlex.split(command.replace("HERE", str(tmp_path))))


@pytest.fixture
def delivered(run):
    assert (
        run(f"generate --to HERE/in --proc-date {DAY} --lima-sales 50 --lima-faults 1")
        == 0
    )


LAKE_ARG = "--lake HERE/lake"
RATES_ARG = "--rates HERE/in/tipo_cambio.csv"


def test_daily_pipeline_end_to_end(run, delivered, lake, spark):
    for command in (
        "gate --inbox HERE/in",
        f"refresh --inbox HERE/in {LAKE_ARG} {RATES_ARG} --proc_date {DAY}",
        f"reconcile {LAKE_ARG} {RATES_ARG}",
        f"reconcile {LAKE_ARG} {RATES_ARG} --proc-date {DAY}",
        f"replay {LAKE_ARG} {RATES_ARG}",
        f"consolidate {LAKE_ARG} --proc-date {DAY}",
        f"export {LAKE_ARG} --to HERE/out",
    ):
        assert run(command) == 0, command
    gold_count = lake.gold.read().count()
    assert gold_count + lake.dead_letters.read().count() == 2050
    assert lake.gold.read().where("ciudad = 'Lima'").isEmpty()
    assert spark.read.parquet((lake.root / "current").path).count() == gold_count


def test_lake_maintenance_commands(run, delivered, lake):
    for command in (
        f"ingest --inbox HERE/in {LAKE_ARG} --proc-date {DAY}",
        f"trace --inbox HERE/in {LAKE_ARG} {RATES_ARG}",
        f"repair {LAKE_ARG} {RATES_ARG}",
        f"compact {LAKE_ARG} --first {DAY} --target-mb 1",
        f"withdraw {LAKE_ARG} {RATES_ARG} --proc-date {DAY} --currency PEN",
        f"reconcile {LAKE_ARG} {RATES_ARG}",
    ):
        assert run(command) == 0, command
    counts = [table.read().count() for table in (lake.staging, lake.withdrawn)]
    assert (counts, lake.trail.read().where("fate != 'header'").count()) == (
        [2000, 50],
        2050,
    )


def test_failures_return_nonzero_exit_code(run, delivered, tmp_path):
    assert run(f"transform {LAKE_ARG} {RATES_ARG}") == 1
    assert run(f"transform {LAKE_ARG} {RATES_ARG} --proc-date {day(1)}") == 1
    # Add a synthetic file with a truncated line.
    (tmp_path / f"in/ventas_santiago/proc_date={DAY}/late.csv").write_text(
        "header\nS-1,Sant"
    )
    assert run("gate --inbox HERE/in") == 1
    ingest_cmd = f"ingest --inbox HERE/in {LAKE_ARG} --proc-date {DAY}"
    assert run(ingest_cmd) == 1
    assert run(f"{ingest_cmd} --mode quarantine") == 0
    assert run(f"reconcile {LAKE_ARG} {RATES_ARG}") == 1
    assert run(f"backfill {LAKE_ARG} {RATES_ARG}") == 0
    assert run(f"reconcile {LAKE_ARG} {RATES_ARG}") == 0


def test_wrong_path_or_date_fails_without_modifying_files(run, delivered, folder):
    assert run(f"refresh --inbox HERE/in {LAKE_ARG} {RATES_ARG} --proc-date {DAY}") == 0
    files_before = data_files(folder)
    for command in (
        f"refresh --inbox HERE/typo {LAKE_ARG} {RATES_ARG} --proc-date {DAY} --retries 0",
        f"ingest --inbox HERE/typo {LAKE_ARG} --proc-date {DAY} --mode quarantine",
        f"ingest --drop-folder HERE/typo {LAKE_ARG} --proc-date {DAY}",
        f"ingest --inbox HERE/in {LAKE_ARG} --proc-date {day(1)}",
        f"transform {LAKE_ARG} --rates HERE/typo.csv --proc-date {DAY}",
        f"backfill --lake HERE/typo {RATES_ARG}",
        f"reconcile --lake HERE/typo {RATES_ARG}",
        f"export --lake HERE/typo --to HERE/in --proc-date {DAY}",
        f"generate --to HERE/in --proc-date {DAY}",
        "gate --inbox HERE/typo",
        "query dead_letter_summary --data HERE/typo",
    ):
        assert run(command) == 1, command
    assert data_files(folder) == files_before


def test_query_on_lake_matches_published_gold(run, delivered, spark, tmp_path):
    assert (
        run(f"refresh --inbox HERE/in --lake HERE/in {RATES_ARG} --proc-date {DAY}")
        == 0
    )
    assert run("query staging_to_gold --data HERE/in --output HERE/dry-run") == 0
    gold_df, dry_run_df = (
        spark.read.parquet(str(tmp_path / p)) for p in ("in/gold", "dry-run")
    )
    assert_same_rows(dry_run_df.select(*gold_df.columns), gold_df)


def test_rejects_path_traversal_in_proc_date(run):
    with pytest.raises(SystemExit):
        run(f"ingest --inbox HERE {LAKE_ARG} --proc-date ../x")


def test_stream_transform_processes_staged_rows(run, delivered, lake):
    assert (
        run(f"ingest --inbox HERE/in {LAKE_ARG} --proc-date {DAY} --mode changes") == 0
    )
    assert run(f"stream transform {LAKE_ARG} {RATES_ARG}") == 0
    assert run(f"reconcile {LAKE_ARG} {RATES_ARG}") == 0


def test_explore_prints_types_and_statistics(run, delivered, capsys):
    assert (
        run("explore HERE/in/ventas_lima --format parquet --date-column sales_date")
        == 0
    )
    output = capsys.readouterr().out
    assert all(
        word in output for word in ("local_value", "median", "first_date", "top_value")
    )


def test_query_writes_result_to_output_path(run, spark, test_data, tmp_path):
    assert (
        run(f"query preview_feeds --data {test_data / 'sf0.001'} --output HERE/result")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 30


def test_restores_archive_and_backfills_with_lenient_contract(run, test_data, folder):
    restore_cmd = f"restore --archive {test_data / 'sf0.001'} --to HERE/in"
    assert [run(restore_cmd), run(restore_cmd)] == [0, 1]
    assert run(f"generate --to HERE/in --proc-date {DAY}") == 0
    first_date = InboxSource(folder / "in").dates()[0]
    assert (
        run(
            f"ingest --inbox HERE/in {LAKE_ARG} --proc-date {first_date} --mode quarantine"
        )
        == 0
    )
    contract_args = "--mend cities amounts --repeats keep-unnumbered"
    assert run(f"backfill {LAKE_ARG} {RATES_ARG} {contract_args}") == 0
    assert run(f"reconcile {LAKE_ARG} {RATES_ARG} {contract_args}") == 0
    assert run(f"reconcile {LAKE_ARG} {RATES_ARG}") == 1


def test_rerun_replaces_partition_with_corrected_rows(run, delivered, lake, tmp_path):
    assert run(f"refresh --inbox HERE/in {LAKE_ARG} {RATES_ARG} --proc-date {DAY}") == 0
    gold_count = lake.gold.read().count()
    DEFAULT_CONTRACT.accepted(lake.staging.read()).write.parquet(
        str(tmp_path / "corrected")
    )
    assert (
        run(
            f"rerun {LAKE_ARG} {RATES_ARG} --proc-date {DAY} --corrected HERE/corrected"
        )
        == 0
    )
    row_counts = collect_sorted_rows(
        layer_sizes(lake), "staged_rows", "gold_rows", "dead_letter_rows"
    )
    assert row_counts == [(gold_count, gold_count, 0)]
