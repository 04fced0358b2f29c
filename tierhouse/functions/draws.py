"""Deterministic pseudo-random values derived from a row's key.

`rand(seed)` depends on partitioning, so its results vary between clusters and when a task is retried on
reordered input. Hashing the key, the seed and the draw name keeps results reproducible.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column
from tierhouse.functions.dates import SECONDS_PER_DAY, timestamp_ntz_literal
from tierhouse.functions.scoring import first_match

_FRACTION_STEPS = 2**53


class RandomDraws:
    """Generate deterministic random values per `key`. Draws with different names are independent."""

    def __init__(self, *key: Expr, seed: int = 42):
        self._key = [column(part) for part in key]
        self._seed = seed

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from [`low`, `high`]."""
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self._seed}/{name}"), *self._key), high - low + 1
            )
            + low
        )

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        return self.integer(name, 0, _FRACTION_STEPS - 1) / _FRACTION_STEPS

    def chance(self, name: str, probability: float) -> Column:
        return self.fraction(name) < probability

    def power_law_rank(self, name: str, size: int, exponent: float) -> Column:
        """Sample a rank from 1 to `size`, where P(rank <= r) = (r / size) ** `exponent`."""
        return F.least(
            F.floor(F.pow(self.fraction(name), 1 / exponent) * size) + 1, F.lit(size)
        )

    def choice(self, name: str, values: Sequence[Any]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        sample = self.fraction(name) * sum(weights.values())
        cases = [
            (sample < threshold, value)
            for value, threshold in zip(weights, accumulate(weights.values()))
        ]
        return first_match(cases, list(weights)[-1])

    def skewed_id(self, name: str, num_ids: int, hot_fraction: float) -> Column:
        """Return the hot key 0 with probability `hot_fraction`, otherwise a uniform ID in [1, `num_ids`)."""
        return F.when(self.chance(f"{name}/hot", hot_fraction), 0).otherwise(
            self.integer(name, 1, num_ids - 1)
        )

    def amount(self, name: str, low: Decimal, high: Decimal) -> Column:
        """Sample an amount uniformly from [`low`, `high`] in whole cents."""
        return (
            self.integer(name, int(low * 100), int(high * 100)) * Decimal("0.01")
        ).cast("decimal(18,2)")

    def timestamp(self, name: str, start: date, end: date) -> Column:
        """Sample a timestamp uniformly from [`start`, `end`) in whole seconds."""
        seconds = self.integer(name, 0, (end - start).days * SECONDS_PER_DAY - 1)
        return timestamp_ntz_literal(start) + seconds * F.expr("INTERVAL 1 SECOND")
