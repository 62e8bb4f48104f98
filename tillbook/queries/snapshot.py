"""Access to the directory of Parquet tables that the queries read."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.branches import BRANCHES, Branch
from tillbook.operators.currency import current_rates
from tillbook.schemas import RATE_LINES, STAGING, Schema, to_ddl
from tillbook.session import create_scratch_folder
from tillbook.sources.deliveries import ArchiveSource, InboxSource
from tillbook.sources.lake import Lake
from tillbook.sources.rate_file import RATE_FILE_NAME, read_rate_file, write_rate_file
from tillbook.sources.storage import Location
from tillbook.sources.tables import FlatTable

CITY_LABELS_SCHEMA = {"etiqueta_id": "bigint", "ciudad": "string", "etiqueta": "string"}


class Snapshot:
    """Staging history, archived deliveries, rates and labels, each stored as ``NAME.parquet``.

    If the directory is a lake root, its staging layer is used as the history. If the rate file
    ``tipo_cambio.csv`` exists, it takes precedence over the Parquet table of the same name.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.location = Location(spark, str(data_dir))
        lake_staging = Lake.at(self.location).staging
        flat_staging = FlatTable(self.location / "psa_ventas.parquet", STAGING)
        self.staging = lake_staging if lake_staging.location.exists() else flat_staging
        self._rate_file = self.location / RATE_FILE_NAME
        self.archive = ArchiveSource(self.location)

    def _table(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            (self.location / f"{name}.parquet").path
        )

    def staged(self) -> DataFrame:
        """Read the full staging history."""
        return self.staging.read()

    def rate_lines(self) -> DataFrame:
        """Read the lines of the current rate file."""
        if self._rate_file.exists():
            return read_rate_file(self._rate_file)
        return self._table("tipo_cambio", RATE_LINES)

    def rate_versions(self) -> DataFrame:
        """Read the lines of every dated version of the rate file."""
        return self._table(
            "tipo_cambio_versiones", {"valid_from": "date", **RATE_LINES}
        )

    def city_labels(self) -> DataFrame:
        """Read the manually labelled city spellings."""
        return self._table("ciudad_etiquetas", CITY_LABELS_SCHEMA)

    def rates(self) -> DataFrame:
        """Return the current exchange rate for each currency."""
        return current_rates(self.rate_lines())

    def rates_from_file(self, by_name: bool = False) -> DataFrame:
        """Read the current rates from CSV like the daily jobs, writing a scratch file if missing."""
        rate_file = self._rate_file
        if not rate_file.exists():
            rate_file = create_scratch_folder(self.spark) / RATE_FILE_NAME
            write_rate_file(self.rate_lines(), rate_file)
        return current_rates(read_rate_file(rate_file, by_name=by_name))

    def inbox(self, *branches: Branch) -> InboxSource:
        """Restore archived deliveries for ``branches`` (default: all) as files in a scratch inbox."""
        inbox = InboxSource(create_scratch_folder(self.spark))
        inbox.restore(self.archive, branches or BRANCHES)
        return inbox

    def empty_lake(self) -> Lake:
        """Create an empty scratch lake."""
        return Lake.at(create_scratch_folder(self.spark))

    def lake(self) -> Lake:
        """Create a scratch lake that reads the staging history in place."""
        return replace(self.empty_lake(), staging=self.staging)

    def writable_lake(self) -> Lake:
        """Create a scratch lake with its own copy of the staging history."""
        lake = self.empty_lake()
        lake.staging.load(self.staged())
        return lake
