"""Deterministic per-row random numbers, independent of partitioning and row order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from driftwell.schema import SEED

MANTISSA_BITS = 53


@dataclass(frozen=True)
class HashRandom:
    """Seeded random number generator that hashes a row's key columns.

    ``rand(seed)`` depends on partitioning and row order, so a retried task can produce different values.
    Hash-based values are stable across retries. Different salts produce independent values.
    """

    keys: Sequence[str]
    seed: int = SEED

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.keys)

    def unit(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return (
            shiftrightunsigned(self.bits(salt), 64 - MANTISSA_BITS)
            * 2.0**-MANTISSA_BITS
        )

    def uniform(self, salt: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return self.unit(salt) * float(high - low) + float(low)

    def position(self, salt: str, size: Column | int) -> Column:
        """Sample an integer uniformly from 1 to ``size``, inclusive."""
        return floor(self.unit(salt) * size) + 1

    def normal(self, salt: str, mean: float = 0.0, deviation: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(log1p(-self.unit(f"{salt}:radius")) * -2.0)
        angle = self.unit(f"{salt}:angle") * math.tau
        return radius * cos(angle) * float(deviation) + float(mean)
