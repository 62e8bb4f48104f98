"""Tests for file sources: deliveries, the exchange rate file and schema inference."""

import gzip
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tests.awkward import write_tables
from tests.support import DAY, assert_same_rows, day, create_df, collect_sorted_rows
from tillbook import schemas
from tillbook.branches import BRANCHES, SANTIAGO
from tillbook.operators.conform import conform
from tillbook.operators.currency import current_rates
from tillbook.reports.describe import describe_table, profile_columns
from tillbook.reports.feeds import describe_files, profile_files
from tillbook.sources.deliveries import ArchiveSource, InboxSource
from tillbook.sources.inferred import read_inferred
from tillbook.sources.rate_file import read_rate_file, write_rate_file
from tillbook.sources.text_files import with_line_numbers


def write_delivery(root, proc_date, name, content: bytes):
    path = root / "ventas_santiago" / f"proc_date={proc_date}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.mark.parametrize("lines_per_batch", ["7", "10000"])
def test_lines_are_numbered_across_splits(folder, tmp_path, configure, lines_per_batch):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch})
    line_counts = {"a.csv": 900, "b.csv": 3, "c.csv": 2, "d.csv.gz": 400}
    expected = []
    for name, n_lines in line_counts.items():
        lines = [f"{name},{n}" if n % 7 else "" for n in range(1, n_lines + 1)]
        content = "\r\n".join(lines).encode()
        write_delivery(
            tmp_path,
            DAY,
            name,
            gzip.compress(content) if name.endswith(".gz") else content,
        )
        expected += enumerate(lines, start=1)
    raw_df = InboxSource(folder).raw(SANTIAGO)
    assert_same_rows(
        with_line_numbers(raw_df, lit(True)).select("line_no", "raw_line"), expected
    )
    blank_df = with_line_numbers(raw_df, col("raw_line") == "").select(
        "line_no", "raw_line"
    )
    assert_same_rows(blank_df, [line for line in expected if not line[1]])


def test_inbox_reads_only_requested_partitions(folder, tmp_path):
    write_delivery(tmp_path, DAY, "a.csv", b"header\nfirst\n")
    write_delivery(tmp_path, day(1), "a.csv", b"header\nsecond\n")
    inbox = InboxSource(folder)
    assert inbox.dates() == [DAY, day(1)]
    assert len(inbox.raw(SANTIAGO, [day(1)]).inputFiles()) == 1
    assert inbox.raw(SANTIAGO, [day(2)]).isEmpty()


@pytest.mark.parametrize("branch", BRANCHES, ids=lambda branch: branch.feed)
def test_restored_part_files_match_archive(folder, tmp_path, branch):
    write_tables(tmp_path, [])
    archive = ArchiveSource(folder)
    inbox = InboxSource(folder / "inbox")
    inbox.restore(archive, [branch], lines_per_part=2)
    columns = ["proc_date", "raw_line", "cause", *schemas.SALE_COLUMNS]
    restored_df, archived_df = (
        conform(branch, source.raw(branch)) for source in (inbox, archive)
    )
    assert_same_rows(restored_df.select(*columns), archived_df.select(*columns))


def test_current_rates_uses_last_line_per_currency(folder, tmp_path):
    (tmp_path / "rates.csv").write_text(
        'a,b,c\nARS,x,1\nCLP,"y, z",2e-3,extra\nARS,, 3 \n'
    )
    rates_df = current_rates(read_rate_file(folder / "rates.csv"))
    assert collect_sorted_rows(rates_df) == [("ARS", 3.0), ("CLP", 0.002)]


def test_rates_can_be_read_by_header_names(folder, tmp_path):
    (tmp_path / "rates.csv").write_text("factor_usd,codigo_moneda\n0.27,PEN\n")
    rates_df = current_rates(read_rate_file(folder / "rates.csv", by_name=True))
    assert collect_sorted_rows(rates_df) == [("PEN", 0.27)]


def test_non_numeric_rate_raises_even_if_superseded(folder, tmp_path):
    (tmp_path / "rates.csv").write_text("a,b,c\nPEN,Peru,0;27\nPEN,Peru,0.27\n")
    with pytest.raises(Exception, match="no number for currency PEN"):
        current_rates(read_rate_file(folder / "rates.csv"))


def test_multipart_rate_file_preserves_line_order(spark, folder, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [(n, f" C{n % 3}", None, n / 7) for n in range(300, 0, -1)]
    write_rate_file(create_df(spark, lines, schemas.RATE_LINES), folder / "rates.csv")
    rates_df = current_rates(read_rate_file(folder / "rates.csv"))
    assert collect_sorted_rows(rates_df) == [
        (" C0", 300 / 7),
        (" C1", 298 / 7),
        (" C2", 299 / 7),
    ]


def test_csv_schema_is_inferred_and_columns_are_profiled(folder, tmp_path):
    (tmp_path / "new.csv").write_text(
        "id,net.amount,day\na,25000,2026-06-10\na,42000,soon\nb,,\n"
    )
    df = read_inferred(folder / "new.csv", date_columns=["day"])
    assert collect_sorted_rows(profile_columns(df)) == [
        ("day", 3, "date", 3, 1),
        ("id", 1, "string", 3, 3),
        ("net.amount", 2, "int", 3, 2),
    ]
    summaries = describe_table(df)
    assert collect_sorted_rows(summaries["numbers"], "q1", "median", "q3") == [
        (29250, 33500, 37750)
    ]
    assert collect_sorted_rows(summaries["dates"], "first_date", "n_other") == [
        (date(2026, 6, 10), 2)
    ]
    assert collect_sorted_rows(summaries["text"]) == [("id", 3, 2, "a", 2)]


def test_json_schema_is_inferred_from_all_rows(folder, tmp_path):
    (tmp_path / "new.json").write_text('{"a": 1, "b": 1}\n{"a": 2.5, "b": "error"}\n')
    assert read_inferred(folder / "new.json").dtypes == [
        ("a", "double"),
        ("b", "string"),
    ]
    with pytest.raises(ValueError, match="csv, json, parquet"):
        read_inferred(folder / "new.xlsx")


def test_json_keys_are_case_sensitive_without_changing_session_config(
    spark, folder, tmp_path
):
    (tmp_path / "new.json").write_text('{"total": 1}\n{"total": 2}\n{"Total": 3}\n')
    profile_df = profile_columns(read_inferred(folder / "new.json"))
    assert collect_sorted_rows(profile_df, "column_name", "non_null") == [
        ("Total", 1),
        ("total", 2),
    ]
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.caseSensitive") == "false"
    )


def test_profile_files_includes_columns_unused_by_jobs(folder, tmp_path):
    write_delivery(
        tmp_path,
        DAY,
        "a.csv",
        b"folio,ciudad,monto,fecha,caja\nA,Lima,1,2026-06-10,7\n",
    )
    write_delivery(
        tmp_path,
        day(1),
        "a.csv",
        b"folio,ciudad,monto,fecha,caja\nB,,2.5,2026-06-11,\n",
    )
    assert_same_rows(
        profile_files(InboxSource(folder)).drop("n_unreadable"),
        [
            ("santiago", "folio", 1, "string", 2, 2),
            ("santiago", "ciudad", 2, "string", 2, 1),
            ("santiago", "monto", 3, "double", 2, 2),
            ("santiago", "fecha", 4, "date", 2, 2),
            ("santiago", "caja", 5, "int", 2, 1),
        ],
    )


@pytest.fixture
def uneven(folder, tmp_path):
    """Return an inbox of synthetic files with mixed headers, extra fields and malformed lines."""
    write_delivery(tmp_path, DAY, "a.csv", b"id,monto\nA,1\nB,2,,x\n\nC\n")
    write_delivery(
        tmp_path, DAY, "b.csv", '\ufeffFOLIO,monto,,monto\nD,"4",y,no\n'.encode()
    )
    partition_dir = tmp_path / "ventas_buenos_aires" / f"proc_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        '{"total": 1.50, "x": null}\n{"total": "e"}\n{"cut": \n\n[{"in_array": 1}]'
    )
    return InboxSource(folder)


def test_profile_files_merges_headers_and_counts_malformed_lines(uneven):
    assert_same_rows(
        profile_files(uneven).select(
            "column_name", "n_rows", "non_null", "n_unreadable"
        ),
        [
            *[
                ("id", 5, 3, 0),
                ("FOLIO", 5, 1, 0),
                ("monto", 5, 3, 0),
                ("monto_4", 5, 1, 0),
            ],
            *[
                ("field_3", 5, 1, 0),
                ("field_4", 5, 1, 0),
                ("total", 2, 2, 3),
                ("x", 2, 0, 3),
            ],
        ],
    )


def test_describe_files_infers_type_from_majority_of_values(uneven):
    assert_same_rows(
        describe_files(uneven).select(
            "column_name", "kind", "n_values", "n_typed", "q3"
        ),
        [
            *[("id", "text", 3, 0, None), ("FOLIO", "text", 1, 0, None)],
            *[("field_3", "text", 1, 0, None), ("field_4", "text", 1, 0, None)],
            *[("monto", "number", 4, 3, 3.0), ("total", "text", 2, 0, None)],
        ],
    )


def test_restored_part_files_preserve_source_header(folder, tmp_path):
    write_tables(tmp_path, [])
    unsplit_inbox = InboxSource(folder / "whole")
    split_inbox = InboxSource(folder / "parts")
    unsplit_inbox.restore(ArchiveSource(folder), [SANTIAGO])
    split_inbox.restore(ArchiveSource(folder), [SANTIAGO], lines_per_part=2)
    assert_same_rows(describe_files(split_inbox), describe_files(unsplit_inbox))
