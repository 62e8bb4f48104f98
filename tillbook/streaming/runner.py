"""Start streaming queries and await their termination."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import overridden
from tillbook.sources.storage import Location

# Each state store partition commits files on every batch, so use few partitions for small state.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Per-transaction state is too large for the heap. RocksDB stores it on disk and checkpoints only
# the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Stream:
    """A running query with an optional check that raises if its output so far is incomplete.

    A failed micro-batch is replayed before any later batch, so later rows could never fix it.
    Errors they can fix, such as a sale with no exchange rate, are therefore deferred to ``verify``.
    """

    query: StreamingQuery
    is_polling: bool
    verify: Callable[[], None] | None = None

    def has_ended(self, timeout: float) -> bool:
        """Wait up to ``timeout`` seconds and return whether the query has terminated.

        Propagates any exception from the query or from ``verify``.
        """
        terminated = self.query.awaitTermination(timeout)
        if self.verify and (
            terminated or (self.is_polling and self.query.lastProgress)
        ):
            self.verify()
        return terminated


@dataclass(frozen=True)
class StreamRunner:
    """A launcher for streaming queries that checkpoint under ``state`` and resume from there.

    ``every`` sets a processing-time trigger interval, such as ``"10 minutes"``. If it is unset,
    queries process all available input and then stop.
    """

    state: Location
    every: str | None = None

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
        verify: Callable[[], None] | None = None,
    ) -> Stream:
        """Start or resume the named query, applying ``settings`` to that query only."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.state / name / "checkpoint"
        # A streaming query copies the session configuration when it starts.
        with overridden(self.state.spark, settings or {}):
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        return Stream(query, bool(self.every), verify)


def await_all(streams: Sequence[Stream]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and propagate its error."""
    try:
        running = list(streams)
        while running:
            running = [stream for stream in running if not stream.has_ended(1)]
    finally:
        for stream in streams:
            stream.query.stop()
