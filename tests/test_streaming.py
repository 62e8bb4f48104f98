"""Test that streaming matches batch results regardless of arrival order, restarts and replays."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import awkward_sales, write_tables
from tests.support import (
    DAY,
    Sale,
    assert_same_rows,
    data_files,
    collect_sorted_rows,
    run_sql,
    staged,
)
from tillbook.branches import BRANCHES
from tillbook.operators.currency import MissingRate
from tillbook.operators.gold import gold_rows
from tillbook.queries.cross_check import sql
from tillbook.queries.snapshot import Snapshot
from tillbook.streaming.layers import stream_ingest, stream_transform
from tillbook.streaming.rejections import OpenDeadLetters, RejectRates
from tillbook.streaming.revenue import StreamingRevenue
from tillbook.streaming.runner import StreamRunner, await_all

N_INCREMENTS = 5


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Return a snapshot of the complete input tables."""
    return Snapshot(
        spark, write_tables(tmp_path_factory.mktemp("whole"), awkward_sales(400, 7))
    )


@pytest.fixture
def growing(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return Snapshot(spark, tmp_path / "growing")


@pytest.fixture
def runner(folder):
    return StreamRunner(folder / "state")


def delete_last_commits(runner):
    """Delete each checkpoint's last commit to force a replay, as after a crash following a sink write."""
    for commits_dir in Path(runner.state.path).glob("*/checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(
    full_snapshot, partial_snapshot, runner, start_streams, tables=("psa_ventas",)
):
    """Write the tables' rows in shuffled increments, restarting the streams after each one."""
    for increment in range(N_INCREMENTS):
        for name in tables:
            rows = pq.read_table(f"{full_snapshot.location.path}/{name}.parquet")
            order = random.Random(0).sample(range(len(rows)), len(rows))
            target = Path(partial_snapshot.location.path, f"{name}.parquet")
            target.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                rows.take(order[increment::N_INCREMENTS]),
                target / f"wave-{increment}.parquet",
            )
        await_all(start_streams())
        if increment in (1, 2):
            delete_last_commits(runner)


def compute_expected_result(snapshot, query_name):
    return run_sql(snapshot.location.path, sql(query_name))


def test_feeds_are_staged_exactly_once_and_loaded_to_gold(whole, growing, runner, lake):
    feeds = [branch.dataset for branch in BRANCHES]
    archive = growing.archive
    run_incrementally(
        whole, growing, runner, lambda: stream_ingest(archive, lake, runner), feeds
    )
    assert_same_rows(
        lake.staging.read().drop("ingestado_at"),
        compute_expected_result(whole, "readable_records"),
    )
    columns = ["feed", "line_no", "raw_line", "cause"]
    expected_quarantine = compute_expected_result(
        whole, "ingest_with_quarantine"
    ).select(columns)
    assert_same_rows(lake.quarantine.read().select(*columns), expected_quarantine)

    await_all(stream_transform(lake, whole.rates(), runner))
    batch_gold_df = gold_rows(lake.staging.read(), whole.rates()).select(
        *lake.gold.columns
    )
    assert_same_rows(lake.gold.read(), batch_gold_df)


def test_gold_and_dead_letters_match_batch_transform(whole, growing, runner, lake):
    lake, rates = replace(lake, staging=growing.staging), whole.rates()
    run_incrementally(
        whole, growing, runner, lambda: stream_transform(lake, rates, runner)
    )
    assert_same_rows(
        lake.gold.read(), compute_expected_result(whole, "gold_backfill"), tolerance=0
    )
    dead_letters_df = lake.dead_letters.read().select(
        "proc_date", "raw_record.*", "motivo_rechazo"
    )
    assert_same_rows(
        dead_letters_df, compute_expected_result(whole, "staging_to_dead_letters")
    )


def test_reject_rates_count_every_row_once(whole, growing, runner, folder):
    job = RejectRates(folder / "rates")
    run_incrementally(
        whole, growing, runner, lambda: job.start(growing.staging.stream(), runner)
    )
    assert_same_rows(
        job.table.read().drop("window_date"),
        compute_expected_result(whole, "stream_reject_rates"),
    )


def test_revenue_retracts_superseded_sales(whole, growing, runner, folder):
    job = StreamingRevenue(folder / "revenue", whole.rates())
    run_incrementally(
        whole, growing, runner, lambda: job.start(growing.staging.stream(), runner)
    )
    assert_same_rows(job.read(), compute_expected_result(whole, "stream_daily_revenue"))


def test_open_dead_letters_close_and_reopen(whole, growing, runner, folder):
    job = OpenDeadLetters(folder / "letters")
    run_incrementally(
        whole, growing, runner, lambda: job.start(growing.staging.stream(), runner)
    )
    expected = compute_expected_result(whole, "stream_open_dead_letters")
    assert_same_rows(job.table.read().select(*expected.column_names), expected)


@pytest.fixture
def arrive(spark, lake, runner, rates, configure):
    """Return a function that stages sales, runs a streaming job and collects its totals."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def stage_and_process(job, *sales, rates=rates):
        lake.staging.append(staged(spark, sales))
        if job == "gold":
            await_all(stream_transform(lake, rates, runner))
            return collect_sorted_rows(
                lake.gold.read().selectExpr("count(*)", "sum(monto_usd)")
            )
        revenue = StreamingRevenue(lake.root / "revenue", rates)
        await_all(revenue.start(lake.staging.stream(), runner))
        return collect_sorted_rows(revenue.read(), "n_sales", "revenue_usd")

    return stage_and_process


def test_retracting_large_amounts_leaves_no_rounding_error(arrive):
    arrive(
        "revenue",
        Sale("A", "1e300"),
        Sale("B", "3e22"),
        Sale("C", "1"),
        Sale("D", sold="2026-06-11"),
    )
    assert arrive("revenue", Sale("A", "2"), Sale("B", "4"), Sale("D", "1")) == [
        (4, 0.008)
    ]


def test_batch_of_new_ids_does_not_read_existing_sales(arrive, lake):
    arrive("revenue", Sale("A"))
    for file in Path(lake.root.path).glob("revenue/counted/*/*.parquet"):
        file.write_text("made unreadable for the test")
    assert arrive("revenue", Sale("B")) == [(2, 2.0)]


def test_new_id_and_discarded_duplicate_do_not_rewrite_partition(arrive, lake):
    arrive("gold", Sale("A"))
    files_before = data_files(lake.gold.location)
    assert arrive("gold", Sale("B"), Sale("A", "9000")) == [(2, 2.0)]
    assert files_before.items() < data_files(lake.gold.location).items()


@pytest.mark.parametrize("job", ["gold", "revenue"])
def test_stream_fails_only_while_deduplicated_sale_has_no_rate(arrive, job):
    for sales in ([Sale("A", currency="XXX"), Sale("B")], []):
        with pytest.raises(MissingRate, match="XXX"):
            arrive(job, *sales)
    assert arrive(job, Sale("A"), Sale("B", currency="XXX")) == [(2, 2.0)]


@pytest.mark.parametrize("job", ["gold", "revenue"])
def test_sale_is_counted_after_rate_is_added_and_can_be_superseded(
    spark, arrive, rates, job
):
    with pytest.raises(MissingRate):
        arrive(job, Sale(currency="XXX"))
    extended_rates_df = rates.union(spark.sql("SELECT 'XXX', 0.5D"))
    assert arrive(job, rates=extended_rates_df) == [(1, 500.0)]
    assert arrive(job, Sale(), rates=extended_rates_df) == [(1, 1.0)]


def test_missing_rate_stops_all_streams(spark, lake, rates, runner):
    lake.staging.replace(staged(spark, [Sale(currency="XXX")]))
    with pytest.raises(Exception, match="no exchange rate for currency XXX"):
        await_all(stream_transform(lake, rates, replace(runner, every="1 second")))
    assert spark.streams.active == []


def test_stream_started_before_first_ingest_processes_new_data(
    spark, lake, rates, runner
):
    Path(lake.staging.location.path).mkdir(parents=True)
    streams = stream_transform(lake, rates, replace(runner, every="1 second"))
    try:
        for sales in ([Sale(amount="9000"), Sale("B", "-1")], [Sale()]):
            lake.staging.append(staged(spark, sales))
            for stream in streams:
                stream.query.processAllAvailable()
    finally:
        for stream in streams:
            stream.query.stop()
    assert_same_rows(
        lake.gold.read(), [(DAY, "A-1", "Buenos Aires", 1.0, "2026-06-10")]
    )
    assert lake.dead_letters.read().count() == 1
