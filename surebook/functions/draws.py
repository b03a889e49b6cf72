"""Deterministic pseudorandom values.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand``, the result does not depend on
row order, partitioning or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    get,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from surebook.functions.quoting import Scalar


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator keyed on the column ``key``. Different salts give independent values."""

    key: str
    seed: int

    def bits(self, salt: str) -> Column:
        """Return 64 random bits. XXH64 permutes the 64-bit integers, so distinct integer keys never collide."""
        return xxhash64(lit(f"{self.seed}:{salt}"), self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed number in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 11) / float(2**53)

    def index(self, salt: str, count: int) -> Column:
        """Return a random integer from 0 to ``count - 1``."""
        return pmod(self.bits(salt), lit(count)).cast("int")

    def one_of(self, salt: str, options: Sequence[Column | Scalar]) -> Column:
        """Choose one of ``options`` uniformly at random."""
        return get(array(*map(lit, options)), self.index(salt, len(options)))

    def weighted(self, salt: str, weights: Mapping[Scalar, float]) -> Column:
        """Choose a key of ``weights`` with probability proportional to its weight."""
        *values, last_value = weights
        *thresholds, total_weight = accumulate(weights.values())
        draw = self.uniform(salt) * total_weight
        return coalesce(
            *(
                when(draw < threshold, value)
                for value, threshold in zip(values, thresholds)
            ),
            lit(last_value),
        )

    def day(self, salt: str, start: date, end: date) -> Column:
        """Return a random date from ``start`` to ``end``, inclusive."""
        return date_add(lit(start), self.index(salt, (end - start).days + 1))

    def surrogate_key(self, salt: str, prefix: str) -> Column:
        """Return ``prefix`` followed by 16 uppercase hex digits, unique for each integer key."""
        return concat(lit(prefix), lpad(F.hex(self.bits(salt)), 16, "0"))
