"""Export sales in each branch's feed format, so deliveries can be returned or replayed."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from tillbook.branches import BRANCHES, Branch
from tillbook.functions.numbers import is_finite, parse_amount
from tillbook.operators.conform import read_fields
from tillbook.operators.contract import with_amount
from tillbook.operators.frames import union_all
from tillbook.operators.synthetic import generate_sales, inject_faults
from tillbook.session import run_concurrently
from tillbook.sources.deliveries import InboxSource
from tillbook.sources.lake import JSON_LINES_OPTIONS
from tillbook.sources.rate_file import LOSSLESS_CSV_OPTIONS
from tillbook.sources.tables import DatedTable

_WRITE_OPTIONS = {
    "csv": {**LOSSLESS_CSV_OPTIONS, "emptyValue": ""},
    "json": JSON_LINES_OPTIONS,
    "parquet": {},
}


def to_feed_schema(branch: Branch, sales: DataFrame) -> DataFrame:
    """Select the sales in the branch's currency as ``proc_date`` plus the feed's four fields."""
    branch_df = sales.where(col("moneda_origen") == branch.currency)
    fields = [
        col(n)
        for n in ("id_transaccion", "ciudad", "monto_original", "fecha_transaccion")
    ]
    if branch.file_format == "csv":
        fields = [_replace_newlines(field) for field in fields]
    else:
        branch_df = with_amount(branch_df)
        fields[2] = col("monto") if branch.file_format == "parquet" else _json_amount()
    return branch_df.select("proc_date", *fields).toDF("proc_date", *branch.fields)


def _replace_newlines(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), "[\r\n]", " ")


def _json_amount() -> Column:
    """Encode finite amounts as JSON numbers, preserving integers; keep others as staged strings."""
    raw_amount = col("monto_original")
    return (
        when(
            raw_amount.rlike(r"\A-?[1-9][0-9]{0,14}\z"),
            raw_amount.try_cast("bigint").cast("variant"),
        )
        .when(is_finite("monto"), col("monto").cast("variant"))
        .otherwise(raw_amount.cast("variant"))
    )


def _write_feed(
    branch: Branch,
    sales: DataFrame,
    inbox: InboxSource,
    dates: Collection[date],
    regroup: bool,
) -> None:
    feed_df = to_feed_schema(branch, sales)
    schema = dict(feed_df.drop("proc_date").dtypes)
    options = _WRITE_OPTIONS[branch.file_format]
    feed_table = DatedTable(
        inbox.feed(branch).location, schema, branch.file_format, options=options
    )
    feed_table.replace(feed_df, dates, regroup=regroup)


def export_feeds(
    sales: DataFrame,
    inbox: InboxSource,
    dates: Collection[date] = (),
    *,
    regroup: bool = True
) -> None:
    """Write sales as ingestible deliveries, skipping currencies that no branch uses.

    For each of ``dates``, previously exported files are deleted if the branch has no sales.
    ``regroup=False`` avoids a shuffle when the input is already partitioned by date.
    """
    jobs = [
        partial(_write_feed, branch, sales, inbox, dates, regroup)
        for branch in BRANCHES
    ]
    run_concurrently(sales.sparkSession, jobs)


def read_exported_records(inbox: InboxSource) -> DataFrame:
    """Read exported records, with each amount in ``amount_number`` or ``amount_text`` by type."""

    def read_branch_records(branch: Branch) -> DataFrame:
        sale_id, city, amount, sale_date = map(col, branch.fields)
        amount_text, amount_number = amount, lit(None)
        if branch.file_format == "parquet":
            amount_text, amount_number = lit(None), amount
        elif branch.file_format == "json":
            is_number = col("amount_type") == "number"
            amount_text = when(~is_number, amount)
            amount_number = when(is_number, parse_amount(amount))
        return read_fields(branch, inbox.raw(branch)).select(
            lit(branch.feed).alias("feed"),
            "proc_date",
            sale_id.alias("id_transaccion"),
            city.alias("ciudad"),
            amount_text.cast("string").alias("amount_text"),
            amount_number.cast("double").alias("amount_number"),
            sale_date.alias("fecha"),
        )

    return union_all(map(read_branch_records, BRANCHES))


def generate_delivery(
    inbox: InboxSource,
    proc_date: date,
    row_counts: Mapping[Branch, int],
    fault_rates: Mapping[Branch, float],
    seed: int = 0,
) -> None:
    """Write a synthetic delivery with the given row count and fault rate per branch."""
    spark = inbox.location.spark
    valid_df = union_all(
        generate_sales(spark, branch, n_sales, proc_date, seed)
        for branch, n_sales in row_counts.items()
    )
    export_feeds(
        inject_faults(valid_df, fault_rates, seed, distinct=True), inbox, [proc_date]
    )
