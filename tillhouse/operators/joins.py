"""Salted equi-joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which excludes the common
case of joining to an aggregate. These joins detect hot keys and salt only those, falling back to a plain join if there
are none. They never force a broadcast: Spark automatically broadcasts a side below its size threshold.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.dates import literal
from tillhouse.functions.scatter import deterministic_salt
from tillhouse.operators.sizes import (
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
)

# Target sample size and minimum sampling fraction for estimating key frequencies.
SAMPLE_BYTES = 1 << 18
MIN_SAMPLE_FRACTION = 0.001
# Keys with fewer occurrences are treated as sampling noise.
MIN_SAMPLE_OCCURRENCES = 30
# Each salt bucket of a hot key holds about a quarter of an average task's rows.
SALT_BUCKETS_PER_TASK = 4


def hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Map each value of `key` that would overload a task, including null, to its number of salt buckets.

    Frequencies are estimated by sampling the key column. They affect only partitioning, never join results, so they
    are cached to avoid rescanning the same column.
    """
    keys_df = df.select(col(key).alias("key"))
    spark = df.sparkSession
    cache_key = (
        spark.sparkContext.applicationId,
        keys_df.semanticHash(),
        keys_df.dtypes[0],
    )
    return dict(
        _sample_hot_keys(
            _SampledColumn(cache_key, keys_df), get_shuffle_partitions(spark)
        )
    )


@dataclass(frozen=True)
class _SampledColumn:
    identity: tuple
    values: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _sample_hot_keys(column: _SampledColumn, tasks: int) -> dict[object, int]:
    keys_df = column.values
    fraction = min(
        1.0,
        max(SAMPLE_BYTES / max(estimate_size_bytes(keys_df), 1), MIN_SAMPLE_FRACTION),
    )
    counts = (
        keys_df.sample(fraction, seed=0)
        .rollup("key")
        .agg(grouping("key").alias("is_total"), F.count("*").alias("sightings"))
        .orderBy(desc("is_total"), desc("sightings"))
        # At most 2 * tasks keys can each exceed half of an average task's rows. The extra row is the grand total.
        .take(2 * tasks + 1)
    )
    buckets_by_key = {}
    for value, _, occurrences in counts[1:]:
        load_factor = tasks * occurrences / counts[0].sightings
        if occurrences >= MIN_SAMPLE_OCCURRENCES and load_factor > 0.5:
            buckets_by_key[value] = math.ceil(SALT_BUCKETS_PER_TASK * load_factor)
    return buckets_by_key


def _hot_keys_from_counts(counts: DataFrame) -> dict[object, int]:
    """Compute `hot_keys` from precomputed `counts`, which has one (key, row count) row per key."""
    tasks = get_shuffle_partitions(counts.sparkSession)
    count_column = counts[1]
    total_rows, max_count = counts.agg(F.sum(count_column), F.max(count_column)).first()
    threshold = max(MIN_SAMPLE_OCCURRENCES, (total_rows or 0) // (2 * tasks) + 1)
    hot_counts = (
        counts.filter(count_column >= threshold).collect()
        if total_rows and max_count >= threshold
        else []
    )
    return {
        value: math.ceil(SALT_BUCKETS_PER_TASK * tasks * count / total_rows)
        for value, count in hot_counts
    }


@dataclass(frozen=True)
class Salting:
    """Salts the `hot` values of `key`, storing the bucket ID in the `salt` column. A no-op without hot keys."""

    key: str
    hot: Mapping[object, int]
    salt: str = "_salt"

    @property
    def columns(self) -> list[str]:
        """The salt columns added by `split` and `repeat`, which must be included in the join keys."""
        return [self.salt] if self.hot else []

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return (
            df.withColumn(
                self.salt, pmod(deterministic_salt(df), self._pieces()).cast("int")
            )
            if self.hot
            else df
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return (
            df.withColumn(self.salt, explode(sequence(lit(0), self._pieces() - 1)))
            if self.hot
            else df
        )

    def _pieces(self) -> Column:
        key = col(self.key)
        return coalesce(
            *(when(key.eqNullSafe(literal(value)), n) for value, n in self.hot.items()),
            lit(1),
        )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, which may be skewed on `key`, to a `lookup` with few rows per key.

    `how` must be inner, left, left_semi or left_anti. If `facts` is expensive to compute, pass a cheaper DataFrame with
    the same hot keys as `keys_like`. If row counts per key are already materialized, pass `key_counts` to skip sampling.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
    if is_small(lookup):
        return facts.join(lookup, key, how)
    sample_source = facts if keys_like is None else keys_like
    salting = Salting(
        key,
        (
            hot_keys(sample_source, key)
            if key_counts is None
            else _hot_keys_from_counts(key_counts)
        ),
    )
    return (
        salting.split(facts)
        .join(salting.repeat(lookup), [key, *salting.columns], how)
        .drop(salting.salt)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides. If given, `keys_like` is sampled instead of `left`."""
    if is_small(right) or is_small(left):
        return left.join(right, key)
    left_salting = Salting(
        key, hot_keys(left if keys_like is None else keys_like, key), "_left_salt"
    )
    right_salting = Salting(key, hot_keys(right, key), "_right_salt")
    left = right_salting.repeat(left_salting.split(left))
    right = left_salting.repeat(right_salting.split(right))
    return left.join(right, [key, *left_salting.columns, *right_salting.columns]).drop(
        left_salting.salt, right_salting.salt
    )
