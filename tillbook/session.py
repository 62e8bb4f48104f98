"""Spark session configuration and shared storage for intermediate results."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.storage import Location, ScratchFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

# Rows expand to roughly 20x their compressed size in a sort or a hash table.
_SMALL_PARTITION_BYTES = 16 * 2**20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each job's shuffle files as soon as the job ends.

    Otherwise cleanup waits for the next garbage collection, and the files accumulate across jobs.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def small_input_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input partition size so each task can sort or count in memory."""
    key = "spark.sql.files.maxPartitionBytes"
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )
    )
    return overridden(
        spark,
        (
            {key: str(_SMALL_PARTITION_BYTES)}
            if current_bytes > _SMALL_PARTITION_BYTES
            else {}
        ),
    )


def limit_partition_size(
    spark: SparkSession, input_bytes: int, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap partitions at ``max_bytes`` for input files totaling ``input_bytes``.

    The cap also applies after a shuffle, so more data means more tasks rather than larger ones.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), max_bytes)) for key in size_keys
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = str(
        max(int(spark.conf.get(partitions_key)), math.ceil(input_bytes / max_bytes))
    )
    return overridden(spark, settings)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return ScratchFolder(Location(spark, get_shared_folder(spark)))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result to shared storage to survive executor loss.

    The result is stored as Parquet, so later steps get column pruning and accurate size statistics.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Persist ``rows`` like ``materialize``, but delete the files when the block exits.

    If ``spark`` is given, the result is read back in that session. This moves a micro-batch out
    of its stateful stream's session, where adaptive query execution is disabled.
    """
    with create_scratch_folder(spark or rows.sparkSession) as folder:
        yield _stored(rows, folder)


def _stored(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
