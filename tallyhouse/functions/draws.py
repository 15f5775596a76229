"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning. Hashing the key instead makes the values reproducible
across clusters and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName

_FRACTION_BITS = 52


class SeededRandom:
    """Random column generator for a seed and key. Samples with different names are independent."""

    def __init__(self, seed: int, *key: ColumnOrName) -> None:
        self._seed = seed
        self._key = key

    def bits(self, name: str) -> Column:
        """Return 64 random bits, usable as a sort key for random ordering."""
        return xxhash64(lit(f"{self._seed}:{name}"), *self._key)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a uniform double between ``low`` and ``high``, by default strictly in (0, 1)."""
        fraction_bits = shiftrightunsigned(self.bits(name), 64 - _FRACTION_BITS)
        return low + (fraction_bits + 0.5) / float(2**_FRACTION_BITS) * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a bigint from ``low`` to ``high``, inclusive."""
        return low + pmod(self.bits(name), lit(high - low + 1))

    def choice(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        cum_weights = list(accumulate(weights.values()))
        sample = self.uniform(name, high=cum_weights[-1])
        index = sum(
            ((sample >= bound).cast("int") for bound in cum_weights[:-1]), lit(0)
        )
        return get(lit(list(weights)), index)

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample a normally distributed double using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{name}:radius")))
        angle = self.uniform(f"{name}:angle", high=math.tau)
        return mean + stddev * radius * cos(angle)

    def poisson(self, name: str, mean: float) -> Column:
        """Sample a Poisson count for a small mean, truncating where the tail is below 1e-15."""
        counts = range(math.ceil(mean + 8 * math.sqrt(mean)) + 10)
        return self.choice(name, {k: mean**k / math.factorial(k) for k in counts})
