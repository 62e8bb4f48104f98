"""Validation and profiling of deliveries before ingestion."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from tillbook.branches import BRANCHES, BUENOS_AIRES, TEXT_BRANCHES, Branch
from tillbook.functions import json_lines
from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import parse_amount
from tillbook.functions.text import MISSING
from tillbook.operators.conform import conform, read_fields, filter_well_formed
from tillbook.operators.frames import evaluate_once, materialize_lookup, union_all
from tillbook.reports.describe import (
    COLUMN_PROFILE_SCHEMA,
    describe_cells,
    profile_columns,
)
from tillbook.schemas import SALE_COLUMNS
from tillbook.session import materialize
from tillbook.sources.cells import CELL_READERS, CELLS_TYPE
from tillbook.sources.deliveries import DeliverySource, InboxSource
from tillbook.sources.inferred import count_malformed_lines, read_inferred
from tillbook.sources.tables import create_empty_df

_LINEAGE_COLUMNS = ("proc_date", "file_id", "split", "line_in_split", "line_no")
_VALUE_CLASSES = ("n_missing", "n_integer", "n_decimal", "n_date", "n_text")


def validate_deliveries(
    deliveries: DeliverySource, dates: Collection[date] | None = None
) -> DataFrame:
    """Files, records and malformed lines per date and feed, and whether ingest would accept it."""

    def compute_counts(branch: Branch) -> DataFrame:
        lines_df = read_fields(branch, deliveries.raw(branch, dates), keep_headers=True)
        cause = col("cause")
        return lines_df.groupBy("proc_date").agg(
            lit(branch.feed).alias("sender"),
            count_distinct("file_id").alias("n_files"),
            count_if(cause.isNull()).alias("n_records"),
            count_if(cause != "header").alias("n_malformed"),
        )

    all_feeds = explode(lit([branch.feed for branch in BRANCHES])).alias("feed")
    is_same_feed = col("sender") == col("feed")
    count_exprs = [
        F.sum(when(is_same_feed, col(name)).otherwise(0)).alias(name)
        for name in ("n_files", "n_records", "n_malformed")
    ]
    return (
        union_all(map(compute_counts, BRANCHES))
        .select("*", all_feeds)
        .groupBy("proc_date", "feed")
        .agg(*count_exprs)
        .withColumn(
            "accepted", F.sum("n_malformed").over(Window.partitionBy("proc_date")) == 0
        )
    )


def preview(deliveries: DeliverySource, n_records: int = 10) -> DataFrame:
    """Return each feed's first well-formed records in the staging schema, to check the mapping."""
    dates = deliveries.dates()
    preview_df = union_all(
        _read_first_records(deliveries, branch, dates, n_records) for branch in BRANCHES
    )
    return preview_df.select("feed", "record_no", *SALE_COLUMNS)


def _read_first_records(
    deliveries: DeliverySource, branch: Branch, dates: Sequence[date], n_records: int
) -> DataFrame:
    """Read the first ``n_records``, doubling the number of dates scanned until enough are found."""
    n_dates = 1
    while True:
        records_df = filter_well_formed(
            conform(branch, deliveries.raw(branch, dates[:n_dates]))
        )
        order_cols = [name for name in _LINEAGE_COLUMNS if name in records_df.columns]
        feed_window = Window.partitionBy("feed").orderBy(*order_cols)
        record_no = row_number().over(feed_window).alias("record_no")
        head_df = (
            records_df.orderBy(*order_cols)
            .limit(n_records)
            .select("feed", record_no, *SALE_COLUMNS)
        )
        if (arrow_table := head_df.toArrow()).num_rows == n_records or n_dates >= len(
            dates
        ):
            return records_df.sparkSession.createDataFrame(arrow_table, head_df.schema)
        n_dates *= 2


def _read_well_formed_records(deliveries: DeliverySource, branch: Branch) -> DataFrame:
    return filter_well_formed(read_fields(branch, deliveries.raw(branch)))


def profile_feeds(deliveries: DeliverySource) -> DataFrame:
    """Profile field types and non-null counts per feed. CSV has no null, so empty means null."""

    def profile_feed(branch: Branch) -> DataFrame:
        fields_df = _read_well_formed_records(deliveries, branch).select(*branch.fields)
        if branch.file_format == "csv":
            fields_df = fields_df.replace("", None)
        return profile_columns(fields_df).select(lit(branch.feed).alias("feed"), "*")

    return union_all(map(profile_feed, BRANCHES))


def profile_files(inbox: InboxSource) -> DataFrame:
    """Profile the columns of each feed's files using schema inference.

    Unlike ``profile_feeds`` it shows inferred types, and columns that the jobs ignore or that only
    some files have. ``n_unreadable`` counts the feed's malformed lines, which are not profiled.
    """
    schema = {"feed": "string", **COLUMN_PROFILE_SCHEMA, "n_unreadable": "bigint"}
    profile_dfs = [create_empty_df(inbox.location.spark, schema)]
    for branch in _branches_with_deliveries(inbox):
        read_args = inbox.feed(branch).location, branch.file_format
        metadata = {
            "feed": lit(branch.feed),
            "n_unreadable": lit(count_malformed_lines(*read_args)),
        }
        profile_dfs.append(
            materialize(profile_columns(read_inferred(*read_args))).withColumns(
                metadata
            )
        )
    return union_all(profile_dfs)


def describe_files(inbox: InboxSource) -> DataFrame:
    """Compute summary statistics per feed and date for every column populated in any file."""
    feed_dfs = [
        create_empty_df(
            inbox.location.spark,
            {"feed": "string", "proc_date": "date", "cells": CELLS_TYPE},
        )
    ]
    for branch in _branches_with_deliveries(inbox):
        feed_df = CELL_READERS[branch.file_format](inbox.feed(branch).location)
        feed_dfs.append(
            feed_df.select(lit(branch.feed).alias("feed"), "proc_date", "cells")
        )
    cells_df = union_all(feed_dfs).select("feed", "proc_date", inline_outer("cells"))
    return describe_cells(cells_df, ["feed", "proc_date", "column_name"])


def _branches_with_deliveries(inbox: InboxSource) -> list[Branch]:
    return [branch for branch in BRANCHES if inbox.feed(branch).dates()]


def _classify_value(text: Column) -> Column:
    return (
        when(text.isNull() | text.isin("", MISSING), "n_missing")
        .when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), "n_integer")
        .when(parse_day(text).isNotNull(), "n_date")
        .when(parse_amount(text).isNotNull(), "n_decimal")
        .otherwise("n_text")
    )


def _narrowest_type(threshold: Column) -> Column:
    """Return the narrowest type that fits more than ``threshold`` values."""
    return (
        when(col("n_integer") > threshold, "bigint")
        .when(col("n_integer") + col("n_decimal") > threshold, "double")
        .when(col("n_date") > threshold, "date")
        .otherwise("string")
    )


def infer_types(deliveries: DeliverySource) -> DataFrame:
    """Infer the types that fit all and most values, with counts, per text feed, date and field."""
    cells_df = union_all(
        _read_well_formed_records(deliveries, branch)
        .withColumn("feed", lit(branch.feed))
        .unpivot(["feed", "proc_date"], list(branch.fields), "field", "text")
        for branch in TEXT_BRANCHES
    )
    counts_df = (
        evaluate_once(cells_df, "value_class", _classify_value(col("text")))
        .groupBy("feed", "proc_date", "field")
        .agg(
            *[
                count_if(col("value_class") == name).alias(name)
                for name in _VALUE_CLASSES
            ]
        )
    )
    n_present = expr("n_integer + n_decimal + n_date + n_text")
    return counts_df.select(
        "*",
        _narrowest_type(greatest(n_present - 1, lit(0))).alias("inferred_type"),
        _narrowest_type(n_present / 2).alias("likely_type"),
    )


def json_key_census(
    deliveries: DeliverySource, branch: Branch = BUENOS_AIRES
) -> DataFrame:
    """Profile a JSON feed's top-level keys: value types, frequency and first-seen date."""
    lines_by_outline = deliveries.raw(branch).groupBy(
        "proc_date", json_lines.outline(col("raw_line")).alias("outline")
    )
    parsed = col("parsed")
    keys_df = (
        evaluate_once(
            lines_by_outline.count(), "parsed", json_lines.parse_line(col("outline"))
        )
        .where(json_lines.is_object(parsed))
        .select(
            "*", posexplode_outer(json_lines.get_key_types(parsed)).alias("nth", "key")
        )
    )
    # Count each object once: at its first key, or at the null row emitted for an empty object.
    counts_df = materialize(
        keys_df.groupBy("proc_date", "key.json_key", "key.value_type").agg(
            F.sum("count").alias("n_lines"),
            expr("sum(if(nth > 0, 0, count)) AS n_opened"),
        )
    )
    object_counts_df = counts_df.groupBy("proc_date").agg(
        F.sum("n_opened").alias("n_objects")
    )
    first_seen = F.min("proc_date").over(Window.partitionBy("json_key", "value_type"))
    return (
        counts_df.where(col("json_key").isNotNull())
        .join(materialize_lookup(object_counts_df), "proc_date")
        .select(
            "proc_date",
            "json_key",
            "value_type",
            "n_lines",
            (col("n_lines") / col("n_objects")).alias("share"),
            first_seen.alias("first_seen"),
            col("json_key").isin(*branch.fields).alias("required"),
        )
    )
