"""The layers of the sales data lake and their paths under its root."""

from dataclasses import dataclass
from typing import Self

from tillbook import schemas
from tillbook.sources.storage import Location
from tillbook.sources.tables import DatedTable, FlatTable, MixedWriters

JSON_LINES_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}


@dataclass(frozen=True)
class Lake:
    """The staging, Gold, dead-letter and audit tables, partitioned by processing date.

    Jobs that only read staging also accept an unpartitioned staging table.
    """

    root: Location
    staging: DatedTable | FlatTable
    gold: DatedTable
    dead_letters: DatedTable
    quarantine: DatedTable
    withdrawn: DatedTable
    trail: DatedTable

    @classmethod
    def at(cls, root: Location) -> Self:
        """Return a lake with the standard layout under ``root``."""
        return cls(
            root=root,
            staging=DatedTable(root / "psa", schemas.STAGING, marks_empty_dates=True),
            gold=DatedTable(root / "gold", schemas.GOLD),
            dead_letters=DatedTable(
                root / "errors",
                schemas.DEAD_LETTERS,
                "json",
                options=JSON_LINES_OPTIONS,
            ),
            quarantine=DatedTable(root / "quarantine", schemas.QUARANTINE),
            withdrawn=DatedTable(root / "withdrawn", schemas.STAGING),
            trail=DatedTable(root / "trail", schemas.AUDIT_TRAIL),
        )

    @property
    def streams(self) -> Location:
        """The checkpoint root for streaming queries on this lake."""
        return self.root / "_streams"

    def require_no_streams(self, job_name: str) -> None:
        """Reject a staging rewrite if the lake has streams, which would treat the rows as new."""
        if self.streams.exists():
            raise MixedWriters(
                f"{job_name} cannot rewrite {self.root.path}, which streams follow"
            )
