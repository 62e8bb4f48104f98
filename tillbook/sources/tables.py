"""Date-partitioned tables with one directory per date, such as ``gold/proc_date=2026-06-10``."""

import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    lit,
    regexp_extract,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.frames import (
    broadcast_if_small,
    bloom_semi_join,
    bloom_anti_join,
)
from tillbook.schemas import Schema, to_ddl
from tillbook.session import materialized, run_concurrently, small_input_partitions
from tillbook.sources.storage import Location

# Maximum input size per streaming micro-batch; remaining files are deferred to the next batch.
BYTES_PER_BATCH = 256 * 2**30
# Files with this many rows are large enough that compacting them is not worth a shuffle.
ROWS_PER_FILE = 20_000

_END_OF_JOURNAL = "end"
_ATTEMPT_ID = "mapreduce.job.application.attempt.id"


class MixedWriters(RuntimeError):
    """Raised when batch and streaming writers target the same table.

    Readers of a streaming sink only see files in its metadata log, so they would miss batch output.
    """


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def collect_distinct_dates(df: DataFrame, column: str = "proc_date") -> list[date]:
    """Return the sorted distinct dates in ``column``. Low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def is_in_dates(dates: Collection[date], column: str = "proc_date") -> Column:
    """Build a predicate that checks whether ``column`` is in ``dates``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if dates else lit(False)


@dataclass(frozen=True)
class FlatTable:
    """A read-only, unpartitioned Parquet file or directory with a ``proc_date`` column."""

    location: Location
    schema: Schema
    # Whether a single read task may receive rows from many dates.
    mixes_dates = True

    @property
    def _ddl(self) -> str:
        return to_ddl({"proc_date": "date", **self.schema})

    def dates(self) -> list[date]:
        """Return the sorted distinct dates in the table."""
        return collect_distinct_dates(self.read())

    def has(self, day: date) -> bool:
        """Return whether any rows exist for the given date."""
        return not self.read([day]).isEmpty()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``."""
        df = self.location.spark.read.schema(self._ddl).parquet(self.location.path)
        return df if dates is None else df.where(is_in_dates(dates))

    def stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        # The file source requires a directory or a glob, and a glob can also match a single file.
        parent, slash, name = self.location.path.rpartition("/")
        reader = self.location.spark.readStream.option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return reader.schema(self._ddl).parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by a single date column. Concurrent writers are not supported."""

    location: Location
    schema: Schema
    file_format: str = "parquet"
    date_column: str = "proc_date"
    options: Mapping[str, str] = field(default_factory=dict)
    # Whether to write an empty partition for a processed date that has no rows.
    marks_empty_dates: bool = False
    mixes_dates = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the table."""
        return self.location.spark

    @property
    def columns(self) -> Schema:
        """The full schema: the partition column followed by the data columns."""
        return {self.date_column: "date", **self.schema}

    def folder(self, day: date) -> Location:
        """Return the partition directory for the given date."""
        return self.location / f"{self.date_column}={day.isoformat()}"

    def dates(self) -> list[date]:
        """Return the sorted dates of all existing partitions."""
        prefix = f"{self.date_column}="
        names = [name for name in self.location.names() if name.startswith(prefix)]
        return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in names)

    def has(self, day: date) -> bool:
        """Return whether a partition exists for the given date."""
        return self.folder(day).exists()

    def folders(self, dates: Collection[date] | None = None) -> list[Location]:
        """List existing partition directories, optionally filtered to ``dates``."""
        if dates is not None and len(dates) <= 1:
            return [self.folder(day) for day in dates if self.has(day)]
        return [
            self.folder(day) for day in self.dates() if dates is None or day in dates
        ]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all) without listing files in the others."""
        if dates is None and self.location.any_data_file():
            df = self._reader().load(self.location.path)
        elif dates and self._fed_by_stream():
            # Only the streaming metadata log at the table root records which files are committed.
            df = self.read().where(is_in_dates(dates, self.date_column))
        elif paths := [folder.path for folder in self.folders(dates)]:
            df = self._reader().option("basePath", self.location.path).load(paths)
        else:
            df = create_empty_df(self.spark, self.columns)
        return df.select(*self.columns)

    def file_sizes(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per partition."""
        if not (paths := [folder.path for folder in self.folders(dates)]):
            return create_empty_df(
                self.spark,
                {self.date_column: "date", "files": "bigint", "bytes": "bigint"},
            )
        files_df = self.spark.read.load(
            paths, "binaryFile", basePath=self.location.path
        )
        day = regexp_extract("path", rf"/{self.date_column}=([^/]+)/[^/]+$", 1).cast(
            "date"
        )
        return files_df.groupBy(day.alias(self.date_column)).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up new files."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # Spark puts the partition column last, but can only discover it once partitions exist.
        schema = to_ddl({**self.schema, self.date_column: "date"})
        return reader.format(self.file_format).schema(schema).load(self.location.path)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the table with exactly-once semantics."""
        if self.dates() and not self._fed_by_stream():
            raise MixedWriters(f"{self.location.path} is written by batch jobs")
        writer = self._typed(df).writeStream.format(self.file_format)
        return writer.options(path=self.location.path, **self.options).partitionBy(
            self.date_column
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions without modifying existing files."""
        self.prepare_write()
        writer = self._writer(self._typed(self.regrouped(df))).partitionBy(
            self.date_column
        )
        # With the default attempt ID, the commit would include task output from a killed append.
        writer.option(_ATTEMPT_ID, secrets.randbits(31)).mode("append").save(
            self.location.path
        )

    def replace(
        self, df: DataFrame, dates: Collection[date] = (), *, regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``dates``.

        Old files are kept until the new ones are complete, so a failed job changes nothing.
        Pass ``regroup=False`` to skip the shuffle if each task already holds only a few dates.
        """
        self.prepare_write()
        self._replace(self.regrouped(df, dates) if regroup else df, dates)

    def load(self, source_df: DataFrame) -> None:
        """Overwrite partitions like ``replace``, for input whose partitioning is unknown.

        The input is scanned twice, so it should be cheap to read. It is shuffled only if writing
        it as is would produce many small files.
        """
        with small_input_partitions(self.spark):
            files_df = source_df.groupBy(spark_partition_id(), self.date_column).count()
            n_files, n_dates, n_rows = files_df.agg(
                count("*"), count_distinct(self.date_column), zeroifnull(F.sum("count"))
            ).first()
            self.replace(source_df, regroup=n_files > n_dates + n_rows // ROWS_PER_FILE)

    def regrouped(self, df: DataFrame, dates: Collection[date] = ()) -> DataFrame:
        """Rebalance by date, splitting large dates, so each task writes to few partitions."""
        df = df.select(*self.columns)
        return df if len(dates) == 1 else df.hint("rebalance", self.date_column)

    def clear(self, dates: Collection[date]) -> None:
        """Truncate the existing partitions for ``dates``."""
        if folders := self.folders(dates):
            self.prepare_write()
            run_concurrently(
                self.spark, [partial(self._write_no_rows, folder) for folder in folders]
            )

    def rewrite(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df`` and append rows for any other date.

        ``df`` may be derived from the partitions being overwritten. Swapping files is not atomic,
        so an interruption could lose the only copy of some rows. To prevent this, ``df`` is written
        once to a journal, without repartitioning. The files are then moved into place, a step that
        ``recover`` can always resume.
        """
        self.prepare_write()
        writer = self._writer(self._typed(df)).partitionBy(self.date_column)
        writer.save(
            self._journal.location.path,
            mode="overwrite",
            partitionOverwriteMode="static",
        )
        self._journal_dates.write_marker(" ".join([*map(str, dates), _END_OF_JOURNAL]))
        self.recover()

    def prepare_write(self) -> None:
        """Raise if the table is a streaming sink; otherwise recover any interrupted rewrite."""
        if self._fed_by_stream():
            raise MixedWriters(f"{self.location.path} is written by a stream")
        self.recover()

    def recover(self) -> None:
        """Complete a pending rewrite from the journal, if there is one."""
        tokens = self._journal_dates.read_marker().split()
        if tokens[-1:] != [_END_OF_JOURNAL]:
            return
        overwrite_dates = {date.fromisoformat(token) for token in tokens[:-1]}
        dates = overwrite_dates | set(self._journal.dates())
        run_concurrently(
            self.spark,
            [partial(self._swap_in, day, day in overwrite_dates) for day in dates],
        )
        self._journal_dates.write_marker()

    def is_new(self) -> bool:
        """Recover any interrupted rewrite, then return whether the table has no data files."""
        self.recover()
        return self.location.any_data_file() is None

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on all its columns, for use in ``update``.

        Scans the full table once and shuffles only candidate matches.
        """
        if self.is_new():
            return create_empty_df(self.spark, self.columns)
        # Catalyst would push a semi join below the Bloom filter, which would shuffle every row.
        return bloom_semi_join(self.read(), keys_df).join(
            keys_df.distinct(), keys_df.columns
        )

    def update(
        self, key_columns: Sequence[str], old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, both unique on ``key_columns``.

        Only partitions with deleted or changed rows are rewritten; insert-only partitions keep
        their files. Retained rows are read by partition, so only delete candidates are shuffled.
        """
        if self.is_new():
            self.replace(new_df)
            return
        retractions_df = old_df.select(*self.columns, lit(-1).alias("change"))
        additions_df = new_df.select(*self.columns, lit(1).alias("change"))
        net_df = (
            retractions_df.union(additions_df)
            .groupBy(*self.columns)
            .agg(F.sum("change").alias("change"))
        )
        with materialized(net_df.where("change != 0")) as changes_df:
            deletes_df, inserts_df = changes_df.where("change < 0"), changes_df.where(
                "change > 0"
            ).drop("change")
            dates = collect_distinct_dates(deletes_df, self.date_column)
            existing_df, deletes_df = self.read(dates), deletes_df.select(*key_columns)
            candidates_df = bloom_semi_join(existing_df, deletes_df)
            false_positives_df = candidates_df.join(
                broadcast_if_small(deletes_df), list(key_columns), "left_anti"
            )
            rebalanced_df = self.regrouped(false_positives_df.unionByName(inserts_df))
            self.rewrite(
                bloom_anti_join(existing_df, deletes_df).unionByName(rebalanced_df),
                dates,
            )

    @property
    def _journal(self) -> "DatedTable":
        return replace(self, location=self.location / "_journal" / "rows")

    @property
    def _journal_dates(self) -> Location:
        return self.location / "_journal" / "dates"

    def _fed_by_stream(self) -> bool:
        return (self.location / "_spark_metadata").exists()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.columns))
        return reader.options(**self.options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        codec = {"compression": "zstd"} if self.file_format == "parquet" else {}
        return df.write.format(self.file_format).options(**{**codec, **self.options})

    def _typed(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def _replace(self, df: DataFrame, dates: Collection[date]) -> None:
        old_files = {folder: folder.any_data_file() for folder in self.folders(dates)}
        writer = self._writer(self._typed(df)).partitionBy(self.date_column)
        writer.save(
            self.location.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions with no new rows, leaving their old files in place.
        to_truncate = {
            folder for folder, file in old_files.items() if file and file.exists()
        }
        if self.marks_empty_dates:
            to_truncate |= {self.folder(day) for day in set(dates) - set(self.dates())}
        run_concurrently(
            self.spark, [partial(self._write_no_rows, folder) for folder in to_truncate]
        )

    def _swap_in(self, day: date, overwrite: bool) -> None:
        """Move one partition's files from the journal into the table. This is idempotent."""
        source = self._journal.folder(day)
        target = self.folder(day)
        truncated_marker = self._journal.location / f"_emptied-{day}"
        if overwrite and not truncated_marker.exists():
            if target.exists() or self.marks_empty_dates:
                self._write_no_rows(target, with_file=not source.exists())
            truncated_marker.write_marker()
        for file in source.data_files():
            file.move_to(target / file.name)

    def _write_no_rows(self, folder: Location, with_file: bool = True) -> None:
        """Truncate a partition. ``with_file`` leaves a zero-row file so readers get the schema."""
        writer = self._writer(
            create_empty_df(self.spark, self.schema if with_file else self.columns)
        )
        partition_columns = [] if with_file else [self.date_column]
        writer.save(
            folder.path,
            mode="overwrite",
            partitionBy=partition_columns,
            partitionOverwriteMode="static",
        )
