"""Fixed-size, mergeable sketches for computing estimates without shuffling the raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers: 16 KB per sketch at most, and a standard error of 0.8%.
HLL_PRECISION = 14
NUM_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values. Hashing first supports any type, as well as empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from the union of a group's sketches."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def merge_group_key() -> Column:
    """Return a key for merging sketches in two stages, so that no task receives one from every input partition."""
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
