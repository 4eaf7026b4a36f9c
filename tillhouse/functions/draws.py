"""Deterministic random values, hashed from a seed, a label and the row key so they are independent of partitioning."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    make_dt_interval,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.dates import timestamp_literal


class DeterministicRandom:
    """Generate independent random values per row, keyed by `key_cols`. The same label yields the same value."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._seed = seed
        self._identity = key_cols

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between `low` and `high`, inclusive."""
        row_hash = xxhash64(lit(f"{self._seed}:{label}"), *self._identity)
        return pmod(row_hash, lit(high - low + 1)) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Sample one of `options` uniformly."""
        return get(
            lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        draw = self.integer(label, 1, sum(weights.values()))
        cumulative_weights = accumulate(weights.values())
        return coalesce(
            *(
                when(draw <= limit, option)
                for option, limit in zip(weights, cumulative_weights)
            )
        )

    def moment(self, label: str, start: datetime, end: datetime) -> Column:
        """Sample a timestamp uniformly from [`start`, `end`) in one-second steps, or return `start` if they are equal."""
        seconds = self.integer(label, 0, max(int((end - start).total_seconds()) - 1, 0))
        return timestamp_literal(start) + make_dt_interval(secs=seconds)
