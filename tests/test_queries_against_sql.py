"""Check that every query with a SQL equivalent returns the same result as DuckDB."""

import pytest

from tests.awkward import awkward_sales, write_tables
from tests.support import assert_same_rows, day, run_sql
from tillbook.queries.catalog import QUERIES
from tillbook.queries.cross_check import has_sql, sql

UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$"


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def data_dir(request, spark, test_data, tmp_path_factory):
    if request.param == "awkward":
        return write_tables(tmp_path_factory.mktemp("awkward"), awkward_sales(1500))
    return str(test_data / request.param)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [], with_deliveries=False)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, sql(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("name", "records"),
    [
        ("ingest_to_staging", "accepted_deliveries"),
        ("stream_ingest_to_staging", "readable_records"),
    ],
)
def test_staging_matches_sql_except_for_ingestion_timestamp(
    spark, data_dir, name, records
):
    staged_df = QUERIES[name](spark, data_dir)
    assert_same_rows(staged_df.drop("ingestado_at"), run_sql(data_dir, sql(records)))
    assert staged_df.where(
        ~staged_df.ingestado_at.rlike(UTC_TIMESTAMP_PATTERN)
    ).isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    n_rows = 12 if name == "profile_feed_columns" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == n_rows


@pytest.mark.parametrize(
    ("name", "n_lines"),
    [
        ("read_santiago_csv", 3),
        ("read_buenos_aires_jsonl", 5),
        ("ingest_only_changes", 8),
    ],
)
def test_malformed_line_count_is_logged(spark, tmp_path, caplog, name, n_lines):
    QUERIES[name](spark, write_tables(tmp_path, []))
    assert f"the delivery of {day(22)} has {n_lines} malformed lines" in caplog.messages
