"""Tests for the execution plan properties required to run at scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from tests.support import (
    DAY,
    Sale,
    data_files,
    day,
    executed_plan,
    create_df,
    collect_sorted_rows,
    staged,
)
from tillbook.operators.conform import (
    conform_feeds,
    add_ingestion_timestamp,
    filter_well_formed,
)
from tillbook.operators.contract import FINITE_ONLY_CONTRACT
from tillbook.operators.frames import materialize_lookup, bloom_semi_join, skew_join
from tillbook.operators.gold import gold_rows
from tillbook.plans.ingest import find_new_records
from tillbook.plans.serving import CurrentGold
from tillbook.plans.transform import publish_dead_letters
from tillbook.queries.catalog import QUERIES
from tillbook.queries.snapshot import Snapshot
from tillbook.reports import describe
from tillbook.reports.audit import diff_gold_by_contract
from tillbook.reports.feeds import preview
from tillbook.session import (
    materialized,
    overridden,
    create_scratch_folder,
    get_shared_folder,
)
from tillbook.sources.deliveries import InboxSource
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def snapshot(spark, test_data):
    return Snapshot(spark, test_data / "sf0.001")


def test_conform_feeds_uses_no_shuffle_or_python_udf(snapshot):
    plan = executed_plan(
        add_ingestion_timestamp(filter_well_formed(conform_feeds(snapshot.archive.raw)))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("from_json") == 1


def test_delivered_files_are_scanned_once_and_not_shuffled(spark, snapshot):
    plan = executed_plan(
        add_ingestion_timestamp(filter_well_formed(conform_feeds(snapshot.inbox().raw)))
    )
    assert plan.count("FileScan text") == 2
    assert "Exchange" not in plan
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_contract_diff_uses_one_scan_and_one_shuffle(spark, snapshot):
    plan = executed_plan(QUERIES["gold_change_preview"](spark, snapshot.location.path))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_history_ids_are_filtered_before_any_shuffle(snapshot, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    records_df = filter_well_formed(conform_feeds(snapshot.archive.raw))
    plan = executed_plan(find_new_records(records_df, snapshot.staged()))
    _, filter_subplan = plan.split("BroadcastHashJoin [bloom_word")
    between_filter_and_scan, scan = filter_subplan.split("FileScan")[:2]
    assert "Exchange" not in between_filter_and_scan
    assert "psa_ventas" in scan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = bloom_semi_join(spark.range(300_000), spark.range(0, 300_000, 3))
    assert candidates_df.where("id % 3 = 0").count() == 100_000
    assert candidates_df.count() < 100_200


def test_dead_letters_from_unpartitioned_table_get_one_file_per_date(
    spark, snapshot, tmp_path
):
    snapshot.staged().repartition(16).write.parquet(
        str(tmp_path / "psa_ventas.parquet")
    )
    lake = Snapshot(spark, tmp_path).lake()
    publish_dead_letters(lake, lake.staging.read())
    assert collect_sorted_rows(
        lake.dead_letters.file_sizes().select("files").distinct()
    ) == [(1,)]


def test_transform_shuffles_once_after_partial_aggregation_and_parses_once(
    snapshot, configure
):
    configure({**NO_AUTOMATIC_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(gold_rows(snapshot.staged(), snapshot.rates()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_min")
    assert "BroadcastHashJoin" in plan
    assert plan.count("inf|infinity|nan") == 1
    assert "In(ciudad" in plan
    assert "ingestado_at" not in plan


@pytest.mark.parametrize("name", ["top_sales", "dead_letter_sample"])
def test_top_n_applies_partial_limit_before_shuffle(spark, snapshot, name):
    plan = executed_plan(QUERIES[name](spark, snapshot.location.path))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, configure, n_rows, is_broadcast
):
    configure(NO_AUTOMATIC_BROADCAST)
    joined_df = spark.range(100).join(
        materialize_lookup(spark.range(n_rows), max_rows=10), "id"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == n_rows


def test_skew_join_splits_hot_key_when_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, folder, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    offset = expr("int(if(id % 100 = 0, 1, 0))")
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "proc_date", date_add(lit(DAY), offset)
    )
    table = DatedTable(folder, {"id": "bigint"})
    table.replace(df)
    assert len(data_files(table.folder(DAY))) > 4


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first.path != second.path
    assert first.path.startswith(spark.sparkContext.getCheckpointDir())


def test_materialized_cleans_up_only_its_own_folder(spark):
    create_scratch_folder(spark)
    shared_folder = Location(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    with materialized(spark.range(5)) as df:
        assert df.count() == 5
        assert len(set(shared_folder.names()) - names_before) == 1
    assert set(shared_folder.names()) == names_before


def test_overridden_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", **NO_AUTOMATIC_BROADCAST}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_preview_skips_later_deliveries_once_limit_is_reached(folder, tmp_path):
    for proc_date, name in ((DAY, "sales.csv"), (day(1), "unreadable.csv.gz")):
        partition_dir = tmp_path / "ventas_santiago" / f"proc_date={proc_date}"
        partition_dir.mkdir(parents=True)
        (partition_dir / name).write_text("header\n" + "S-1,Santiago,1,x\n" * 10)
    assert preview(InboxSource(folder)).count() == 10


def sum_shuffle_metric(df, metric):
    """Execute the DataFrame and sum the given metric across all shuffles in its plan."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    total, nodes = 0, [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
    return total


def test_update_does_not_shuffle_unchanged_rows(spark, folder, monkeypatch):
    table = DatedTable(folder, {"id": "bigint"})
    rewrite = DatedTable.rewrite
    shuffle_counts = []
    df = spark.range(5_000).withColumn(
        "proc_date", date_add(lit(DAY), expr("int(id % 3)"))
    )
    table.replace(df)

    def rewrite_spy(self, df, dates):
        shuffle_counts.append(sum_shuffle_metric(df, "shuffleRecordsWritten"))
        rewrite(self, df, dates)

    monkeypatch.setattr(DatedTable, "rewrite", rewrite_spy)
    table.update(
        ["id"], df.where("id < 9"), df.where("id < 3").withColumn("id", -col("id"))
    )
    assert collect_sorted_rows(table.read(), "id") == collect_sorted_rows(
        [(n,) for n in [0, -1, -2, *range(9, 5_000)]]
    )
    assert shuffle_counts[0] < 50


def test_lookup_scans_once_and_shuffles_only_candidate_matches(
    spark, folder, configure
):
    configure(NO_AUTOMATIC_BROADCAST)
    table = DatedTable(folder, {"id": "bigint"})
    context = spark.sparkContext
    table.replace(spark.range(5_000).withColumn("proc_date", lit(DAY)))
    context.setLocalProperty("spark.jobGroup.id", "planning")
    matched_df = table.lookup(spark.range(9))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert context.statusTracker().getJobIdsForGroup("planning") == []
    assert executed_plan(matched_df).count("FileScan") == 1
    assert sum_shuffle_metric(matched_df, "shuffleRecordsWritten") < 50


@pytest.mark.parametrize(
    ("keys", "found"),
    [([], []), ([None], []), (["A", "A", "", None, "C"], ["", "A", "A"])],
)
def test_lookup_preserves_stored_duplicates_and_never_matches_null(
    spark, folder, keys, found
):
    table = DatedTable(folder, {"id": "string"})
    table.replace(
        create_df(
            spark, [(DAY, key) for key in ("A", "A", "a", "", None)], table.columns
        )
    )
    matched_df = table.lookup(create_df(spark, [(key,) for key in keys], table.schema))
    assert collect_sorted_rows(matched_df) == [(key, DAY) for key in found]


def test_id_lookup_by_date_prunes_partitions_and_pushes_filters(
    spark, folder, rates, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    offsets = {
        "before": [0],
        "last": [0, 1],
        "around": [0, 1, 2],
        "first": [1, 2],
        "after": [2],
    }
    sales = [Sale(name, proc_date=day(n)) for name in offsets for n in offsets[name]]
    current = CurrentGold(folder)
    current.merge(gold_rows(staged(spark, sales), rates))
    ids_df = current.ids_resting_on([day(1)])
    assert collect_sorted_rows(ids_df) == [("first",), ("last",)]
    assert current.ids_resting_on([DAY, day(2)]).count() == 5
    assert current.ids_resting_on([]).isEmpty()
    partition_filters, pushed_filters = (
        executed_plan(ids_df).split("PartitionFilters")[1].split("PushedFilters")
    )
    assert f"<= {day(1)}" in partition_filters
    assert f"GreaterThanOrEqual(last_proc_date,{day(1)})" in pushed_filters


def test_load_shuffles_only_dates_spread_across_input_partitions(
    spark, folder, monkeypatch
):
    table = DatedTable(folder, {"id": "bigint"})
    regrouped = DatedTable.regrouped
    calls = []
    monkeypatch.setattr(
        DatedTable, "regrouped", lambda *args: calls.append(1) or regrouped(*args)
    )
    for offset, expected_shuffles in (("id DIV 100", 0), ("id % 4", 1)):
        proc_date = date_add(lit(DAY), expr(f"int({offset})"))
        table.load(spark.range(400, numPartitions=4).withColumn("proc_date", proc_date))
        assert (len(calls), table.read().count()) == (expected_shuffles, 400)
        assert collect_sorted_rows(table.file_sizes(), "files") == [(1,)] * 4


@pytest.fixture
def rows_with_task(spark, folder, configure):
    """Read files that Spark estimates at 96 MB in total, tagging each row with its scan task."""
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "4m",
        }
    )
    spark.range(24, numPartitions=24).write.parquet(folder.path, mode="append")
    return spark.read.parquet(folder.path).selectExpr(
        "string(id) AS id", "string(spark_partition_id()) AS task"
    )


def test_value_pattern_profiling_limits_partition_size(spark, rows_with_task):
    patterns_df = describe.value_shapes(rows_with_task, ["task"], ["id"])
    row_counts = [row.n_rows for row in patterns_df.collect()]
    assert (sum(row_counts), max(row_counts)) == (24, 4)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_describe_text_limits_partition_size(rows_with_task):
    task_stats_df = describe.describe_text(rows_with_task, [], ["task"])
    assert collect_sorted_rows(task_stats_df, "n_values", "n_unique", "top_count") == [
        (24, 6, 4)
    ]


def test_contract_diff_shuffles_unchanged_sales_once_and_skips_rejected_rows(
    spark, rates
):
    sales = [
        Sale(f"A-{n}", amount) for n, amount in enumerate(["5", "-5"] * 500 + ["NaN"])
    ]
    diff_df = diff_gold_by_contract(staged(spark, sales), rates, FINITE_ONLY_CONTRACT)
    assert collect_sorted_rows(diff_df, "id_transaccion", "change") == [
        ("A-1000", "removed")
    ]
    assert sum_shuffle_metric(diff_df, "shuffleRecordsWritten") == 501
    assert sum_shuffle_metric(diff_df, "dataSize") < 501 * 160
