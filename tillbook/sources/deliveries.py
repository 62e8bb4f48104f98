"""Delivery sources. A delivery is the set of files for one processing date.

Every source returns the same raw record columns: ``proc_date``, ``file_id``, ``line_no``, and
either ``raw_line`` or, for a Parquet feed, its typed fields. Lines read from files may lack
``line_no`` until ``with_line_numbers`` is applied.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    raise_error,
    row_number,
    when,
)

from tillbook.branches import BRANCHES, Branch
from tillbook.functions.dates import date_literal
from tillbook.functions.text import BYTE_ORDER_MARK
from tillbook.operators.frames import materialize_lookup, skew_join
from tillbook.session import run_concurrently
from tillbook.sources.feed_files import get_record_schema, read_raw_records
from tillbook.sources.rate_file import RATE_FILE_NAME
from tillbook.sources.storage import Location
from tillbook.sources.tables import (
    DatedTable,
    FlatTable,
    collect_distinct_dates,
    create_empty_df,
)

# Longer files are restored in parts so that no single task has to write the whole file.
LINES_PER_PART = 1_000_000

type Dates = Collection[date] | None

_LINEAGE_SCHEMA = {"proc_date": "date", "file_id": "string", "line_no": "bigint"}


class DeliverySource(Protocol):
    """Interface that jobs use to read deliveries."""

    # Whether one input partition may contain rows from multiple dates.
    mixes_dates: bool

    def dates(self) -> list[date]:
        """Return the sorted processing dates that have a delivery from any branch."""

    def raw(
        self, branch: Branch, dates: Dates = None, *, placed: bool = False
    ) -> DataFrame:
        """Read a branch's raw records for ``dates`` (or all). ``placed`` requests line numbers."""


@dataclass(frozen=True)
class ArchiveSource:
    """Deliveries archived as one Parquet table per feed, with one row per delivered line."""

    location: Location
    mixes_dates = True

    def _table(self, branch: Branch) -> FlatTable:
        position_column = "row_no" if branch.file_format == "parquet" else "line_no"
        schema = {
            "file_id": "bigint",
            position_column: "bigint",
            **get_record_schema(branch),
        }
        return FlatTable(self.location / f"{branch.dataset}.parquet", schema)

    def dates(self) -> list[date]:
        date_dfs = [self.raw(branch).select("proc_date") for branch in BRANCHES]
        return collect_distinct_dates(reduce(DataFrame.union, date_dfs))

    def raw(
        self, branch: Branch, dates: Dates = None, *, placed: bool = False
    ) -> DataFrame:
        return self._table(branch).read(dates).withColumnRenamed("row_no", "line_no")

    def stream(self, branch: Branch) -> DataFrame:
        """Stream a branch's raw records, picking up new ones as they are archived."""
        return self._table(branch).stream().withColumnRenamed("row_no", "line_no")


@dataclass(frozen=True)
class DropFolderSource:
    """One undated delivery: a folder with ``ventas_santiago.csv`` and the other branches' files.

    ``proc_date`` only labels the records. All the files have to be there.
    """

    location: Location
    proc_date: date
    mixes_dates = False

    def dates(self) -> list[date]:
        return [self.proc_date]

    def raw(
        self, branch: Branch, dates: Dates = None, *, placed: bool = False
    ) -> DataFrame:
        file = self.location / f"{branch.dataset}.{branch.file_format}"
        records_df = read_raw_records(branch, [file], placed=placed)
        is_requested = dates is None or self.proc_date in dates
        return records_df.withColumn("proc_date", date_literal(self.proc_date)).where(
            lit(is_requested)
        )


@dataclass(frozen=True)
class InboxSource:
    """Delivered files partitioned by date, such as ``ventas_lima/proc_date=2026-06-10``."""

    location: Location
    mixes_dates = False

    @property
    def rate_file(self) -> Location:
        """The location of the exchange-rate file for these deliveries."""
        return self.location / RATE_FILE_NAME

    def feed(self, branch: Branch) -> DatedTable:
        """Return a branch's feed as a date-partitioned table."""
        return DatedTable(self.location / branch.dataset, get_record_schema(branch))

    def dates(self) -> list[date]:
        return sorted(
            {
                proc_date
                for branch in BRANCHES
                for proc_date in self.feed(branch).dates()
            }
        )

    def raw(
        self, branch: Branch, dates: Dates = None, *, placed: bool = False
    ) -> DataFrame:
        feed = self.feed(branch)
        if partition_folders := feed.folders(dates):
            return read_raw_records(branch, partition_folders, feed.location, placed)
        return create_empty_df(feed.spark, {**_LINEAGE_SCHEMA, **feed.schema})

    def restore(
        self,
        archive: ArchiveSource,
        branches: Sequence[Branch] = BRANCHES,
        lines_per_part: int = LINES_PER_PART,
    ) -> None:
        """Restore archived deliveries to files, including malformed lines."""
        jobs = [
            partial(self._restore, archive, branch, lines_per_part)
            for branch in branches
        ]
        run_concurrently(self.location.spark, jobs)

    def _restore(
        self, archive: ArchiveSource, branch: Branch, lines_per_part: int
    ) -> None:
        feed = self.feed(branch)
        if branch.file_format == "parquet":
            feed.replace(archive.raw(branch))
            return
        part_id = concat_ws(
            "-", "file_id", floor((col("line_no") - 1) / lines_per_part)
        )
        lines_df = archive.raw(branch).withColumn("part", part_id)
        if branch.file_format == "csv":
            file_keys = ["proc_date", "file_id"]
            header = F.min("raw_line").alias("header")
            headers_df = lines_df.where("line_no = 1").groupBy(*file_keys).agg(header)
            lines_df = skew_join(
                lines_df, materialize_lookup(headers_df), file_keys, "left"
            )
        part_window = Window.partitionBy("proc_date", "part").orderBy("line_no")
        (
            lines_df.withColumn("opens_part", row_number().over(part_window) == 1)
            .sortWithinPartitions("proc_date", "part", "line_no")
            .select("proc_date", "part", _serialize_line(branch))
            .write.partitionBy("proc_date", "part")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .text(feed.location.path)
        )


def _serialize_line(branch: Branch) -> Column:
    """Serialize ``raw_line`` so that it round-trips unchanged.

    The file's header is prepended to any CSV part that does not start with it. Readers strip a
    byte order mark at the start of a file and a carriage return at the end of a line, so these
    are doubled when they are part of the line's content.
    """
    line = col("raw_line")
    prefix = when(line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    if branch.file_format == "csv":
        header = concat_ws("", "header", lit("\n"))
        prefix = when(col("line_no") != 1, header).otherwise(prefix)
    newline_error = raise_error(lit("an archived line holds a line feed"))
    suffix = when(line.contains("\n"), newline_error).when(line.endswith("\r"), "\r")
    return concat_ws("", when(col("opens_part"), prefix), line, suffix).alias(
        "raw_line"
    )
