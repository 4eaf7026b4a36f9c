"""Key-based filtering to find the rows affected by a change in a large table."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lit

from tillhouse.functions.dates import literal
from tillhouse.functions.ranges import any_of, merge_ranges
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizes import is_small

# Number of equal-width buckets between the minimum and maximum key. Each non-empty bucket yields one range.
NUM_RANGE_BUCKETS = 64


class KeySet:
    """The values of `key` in `rows`, a materialized DataFrame of any size with few rows per key.

    Only a few ranges covering the keys are collected to the driver. They are pushed down to every scan, enabling data
    skipping on tables sorted by `key` or a correlated column. A single outlier key does not widen the scan.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.values = rows.select(key)

    @cached_property
    def ends(self) -> Row:
        """The minimum and maximum key, both null if the set is empty."""
        return self.values.agg(F.min(self.key), F.max(self.key)).first()

    @property
    def is_empty(self) -> bool:
        return self.ends[0] is None

    @property
    def is_small(self) -> bool:
        """Whether the set is small enough for Spark to broadcast, so joining to it needs no shuffle."""
        return is_small(self.values)

    @cached_property
    def ranges(self) -> list[tuple]:
        """Inclusive (min, max) ranges covering the keys. Types other than integers and dates yield a single range."""
        low, high = self.ends
        if self.is_empty or type(low) not in (int, date) or low == high:
            return [] if self.is_empty else [(low, high)]
        key = col(self.key)
        is_date = isinstance(low, date)
        scaled_key = (
            datediff(key, lit(low)) / (high - low).days
            if is_date
            else (key - float(low)) / float(high - low)
        )
        buckets = (
            self.values.dropna()
            .groupBy(floor(scaled_key * NUM_RANGE_BUCKETS))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        return merge_ranges(
            (bucket[1:] for bucket in buckets), (high - low) / NUM_RANGE_BUCKETS
        )

    @property
    def in_range(self) -> Column:
        """A predicate matching keys within any of the `ranges`. Never true for a null key."""
        return any_of(
            [col(self.key).between(*map(literal, bounds)) for bounds in self.ranges]
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is in the set."""
        return skew_join(rows.filter(self.in_range), self.values, self.key, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is null or not in the set."""
        return (
            rows
            if self.is_empty
            else skew_join(rows, self.values, self.key, "left_anti").select(
                *rows.columns
            )
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` to a superset of `matching` without a shuffle. A later join must remove false positives."""
        return self.matching(rows) if self.is_small else rows.filter(self.in_range)
