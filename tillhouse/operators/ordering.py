"""Global row numbers and running totals.

An unpartitioned window would sort all rows in a single task. Instead, rows are range-partitioned, each range is
processed independently, and the totals of the preceding ranges are added as an offset. The ranges are materialized
first because Spark would otherwise sample different boundaries for each consumer.
"""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tillhouse.functions.scatter import deterministic_salt
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.joins import hot_keys, skew_join
from tillhouse.schemas import MONEY
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

RANGE_COLUMN = "_range"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

SortOrder = Sequence[Column | str]


def split_into_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Materialize similarly sized ranges along `order_by`, identified by `RANGE_COLUMN`. Ties can span ranges."""
    return materialize(_range_partition(df, order_by))


def repartition_by_range_id(ranges: DataFrame) -> DataFrame:
    """Repartition `split_into_ranges` output for windows over `RANGE_COLUMN`, with one range per partition.

    Hash partitioning would assign multiple ranges to some tasks.
    """
    # Each range was materialized as one file.
    return ranges.repartitionById(max(len(ranges.inputFiles()), 1), RANGE_COLUMN)


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str = "list_position"
) -> DataFrame:
    """Add a gapless, 1-based row number ordered by `order_by`, using one shuffle. Ties get consecutive numbers."""
    local_row_number = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    numbered = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", local_row_number)
    )
    with_offset = numbered.join(
        _range_offsets(count_occurrences(numbered, RANGE_COLUMN, name=name)),
        RANGE_COLUMN,
    )
    return with_offset.withColumn(name, col(name) + col("_place")).drop(
        RANGE_COLUMN, "_place"
    )


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a running total for each of `amounts`, ordered by `order_by`. Totals exclude the current row and start at 0."""
    ranges = split_into_ranges(df, order_by)
    totals = ranges.groupBy(RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: col(name) + coalesce(F.sum(amount).over(window), lit(0))
        for name, amount in amounts.items()
    }
    return (
        repartition_by_range_id(ranges)
        .join(_range_offsets(totals), RANGE_COLUMN)
        .withColumns(sums)
        .drop(RANGE_COLUMN)
    )


def with_cumulative_counts(
    histogram: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Add cumulative counts for exact quantiles to a materialized histogram of `copies` per group and value.

    `reached` is the group's count up to and including the value, and `group_size` is its total count. Uses a window
    partitioned by group unless a group has enough distinct values to overload a task.
    """
    count_sum = F.sum("copies")
    if not hot_keys(histogram, group_column):
        window = Window.partitionBy(group_column)
        return histogram.withColumns(
            {
                "reached": count_sum.over(window.orderBy(value_column)),
                "group_size": count_sum.over(window),
            }
        )
    ranked = materialize(
        with_exclusive_prefix_sums(
            histogram, [group_column, value_column], before=col("copies")
        )
    )
    group_stats = ranked.groupBy(group_column).agg(
        F.min("before").alias("before_group"), count_sum.alias("group_size")
    )
    cumulative_count = col("before") - col("before_group") + col("copies")
    return (
        skew_join(ranked, group_stats, group_column)
        .withColumn("reached", cumulative_count)
        .drop("before", "before_group")
    )


def with_quantile_groups(
    df: DataFrame, num_buckets: int, **measures: Column
) -> DataFrame:
    """Add a quantile bucket column, from 1 to `num_buckets`, for each of `measures`. `df` must be materialized.

    Buckets are exact and based on the fraction of rows with a strictly smaller value, so ties share a bucket.
    Only each bucket's lower bound is collected, and rows are compared with these bounds instead of being shuffled.
    Measures must be non-null integers or monetary amounts.
    """
    row_count = df.count()
    amounts = [measure.cast(MONEY) for measure in measures.values()]
    unpivoted = df.select(posexplode(array(*amounts)).alias("measure", "value"))
    ranked = with_exclusive_prefix_sums(
        count_occurrences(unpivoted, "measure", "value"),
        ["measure", "value"],
        before=col("copies"),
    )
    # Each preceding measure adds `row_count` to the prefix sum, so subtract that offset.
    bucket_expr = expr(
        f"int(1 + {num_buckets} * (before - bigint(measure) * {row_count}) div {max(row_count, 1)})"
    )
    lower_bounds = ranked.groupBy("measure", bucket_expr).agg(F.min("value")).collect()

    def assign_bucket(measure_index: int) -> Column:
        bounds_desc = sorted(
            (row[1:] for row in lower_bounds if row.measure == measure_index),
            reverse=True,
        )
        return coalesce(
            *(
                when(amounts[measure_index] >= bound, bucket)
                for bucket, bound in bounds_desc
            ),
            lit(1),
        )

    return df.withColumns(
        {
            name: assign_bucket(measure_index)
            for measure_index, name in enumerate(measures)
        }
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order_by, deterministic_salt(df)).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def _range_offsets(totals: DataFrame) -> DataFrame:
    """Sum the totals preceding each range. The result is broadcast, as it has at most one row per shuffle partition."""
    by_range = sorted(totals.collect())
    with localcontext(prec=MONEY.precision):
        offsets = [
            list(accumulate((row[name] or 0 for row in by_range), initial=0))
            for name in totals.columns[1:]
        ]
    return broadcast(
        create_literal_df(
            totals.sparkSession,
            zip((row[RANGE_COLUMN] for row in by_range), *offsets),
            totals.schema,
        )
    )
