"""Tests for per-task data volume during compaction, using synthetic sales."""

import math
import re

import pyarrow.parquet as pq

from tests.support import DAY, Sale, day, executed_plan, collect_sorted_rows, staged
from tillbook.plans import compact
from tillbook.session import materialize
from tillbook.sources.tables import DatedTable


def stage_twice(spark, lake, sales):
    for _ in range(2):
        lake.staging.append(staged(spark, sales))


def test_compacted_files_are_written_without_sort(spark, lake, monkeypatch):
    stage_twice(spark, lake, [Sale(), Sale(proc_date=day(1))])
    original_rewrite = DatedTable.rewrite
    plans = []
    conf_before = spark.conf.getAll

    def rewrite_spy(self, df, dates):
        target_df = spark.read.parquet(self.location.path)
        explain_sql = "EXPLAIN INSERT INTO {target} SELECT * FROM {rows}"
        plans.append(
            spark.sql(
                explain_sql, target=target_df, rows=df.select(target_df.columns)
            ).first()[0]
        )
        original_rewrite(self, df, dates)

    monkeypatch.setattr(DatedTable, "rewrite", rewrite_spy)
    assert collect_sorted_rows(compact.compact_layers(lake), "files_after") == [
        (1,),
        (1,),
    ]
    [plan] = plans
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert spark.conf.getAll == conf_before


def test_row_count_parallelism_scales_with_partition_size(spark, lake, monkeypatch):
    stage_twice(spark, lake, [Sale(f"A-{n}", str(n**3)) for n in range(6_000)])
    bytes_per_task, plans = 4_096, []

    def materialize_spy(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(compact, "BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(compact, "materialize", materialize_spy)
    [report] = compact.compact_layers(lake).collect()
    assert (report.files_after, report.n_rows, report.n_distinct) == (1, 12_000, 6_000)
    [file] = lake.staging.folder(DAY).data_files()
    assert pq.read_metadata(file.path).num_row_groups > 8
    [n_tasks] = re.findall(
        r"hashpartitioning\(.*ingestado_at#\d+, (\d+)\)", "\n".join(plans)
    )
    assert int(n_tasks) == math.ceil(report.bytes_before / bytes_per_task) > 8


def test_batching_preserves_counts_with_nulls_duplicates_and_empty_partitions(
    spark, lake, monkeypatch
):
    sales = [Sale(sale_id) for sale_id in (None, None, "", "None", "a", "A")]
    lake.staging.replace(staged(spark, []), [day(2)])
    stage_twice(spark, lake, [*sales, Sale(city=None, sold=None, proc_date=day(1))])
    expected = [(DAY, 12, 5), (day(1), 2, 1)]
    assert (
        collect_sorted_rows(
            compact.compact_layers(lake), "proc_date", "n_rows", "n_distinct"
        )
        == expected
    )
    monkeypatch.setattr(compact, "BYTES_PER_COUNT", 1)
    assert (
        collect_sorted_rows(
            compact.compact_layers(lake), "proc_date", "n_rows", "n_distinct"
        )
        == expected
    )
