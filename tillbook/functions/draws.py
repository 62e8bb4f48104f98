"""Deterministic pseudorandom values.

Each value is derived from a hash of the seed, row key and salt. Unlike ``rand``, it is independent
of partitioning and row order, so reruns and task retries produce the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import get, isnull, lit, pmod, shiftrightunsigned, xxhash64


@dataclass(frozen=True)
class RandomDraws:
    """A per-row pseudorandom generator. Different salts produce independent values."""

    state: Column

    @classmethod
    def seeded(cls, seed: int, *key_cols: Column | str) -> Self:
        """Create a generator from the seed and the row's ``key_cols``."""
        # xxhash64 skips nulls, so (null, 'a') and ('a', null) would collide without these flags.
        null_flags = [isnull(column) for column in key_cols]
        return cls(xxhash64(lit(seed), *key_cols, *null_flags))

    def _bits(self, salt: Column | str) -> Column:
        return xxhash64(self.state, lit(salt))

    def uniform(self, salt: Column | str) -> Column:
        """A double strictly between 0 and 1."""
        return (shiftrightunsigned(self._bits(salt), 12) + 0.5) / float(2**52)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return pmod(self._bits(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return get(
            lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )
