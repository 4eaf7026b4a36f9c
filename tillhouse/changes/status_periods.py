"""Compute the periods that each order spent in each status (gaps and islands).

Most orders have few versions and are handled by a window partitioned by order. Hot keys, with enough versions to
overload a task, are split into version ranges to avoid skew, and periods are then merged across range boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    when,
)

from tillhouse.operators.joins import hot_keys
from tillhouse.operators.ordering import (
    RANGE_COLUMN,
    repartition_by_range_id,
    split_into_ranges,
)
from tillhouse.sources.scratch import materialize

_PERIOD_COLUMNS = (
    "order_id",
    "period_number",
    "status",
    "valid_from",
    "valid_to",
    "versions",
)


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive order versions with the same status, valid until the next run starts."""
    versions = feed.select("order_id", "change_id", "status", "changed_at")
    hot_order_ids = hot_keys(versions, "order_id")
    if not hot_order_ids:
        return _build_group_periods(versions, "order_id").select(*_PERIOD_COLUMNS)
    is_hot_key = col("order_id").isin(*hot_order_ids)
    ranges = split_into_ranges(
        versions.filter(is_hot_key).distinct(), ["order_id", "change_id"]
    )
    range_periods = materialize(
        _build_group_periods(repartition_by_range_id(ranges), "order_id", RANGE_COLUMN)
    )
    unskewed_periods = _build_group_periods(versions.filter(~is_hot_key), "order_id")
    return unskewed_periods.select(*_PERIOD_COLUMNS).unionByName(
        _merge_adjacent_periods(range_periods)
    )


def _build_group_periods(versions: DataFrame, *group_keys: str) -> DataFrame:
    """Build status periods independently for each group of versions defined by `group_keys`."""
    version_window = Window.partitionBy(*group_keys).orderBy("change_id")

    def differs_from_previous(column: str) -> Column:
        return ~col(column).eqNullSafe(lag(column).over(version_window))

    flagged = versions.withColumns(
        {
            "is_first_copy": differs_from_previous("change_id"),
            "starts_period": differs_from_previous("status"),
        }
    )
    return (
        flagged.filter("is_first_copy")
        .withColumn(
            "period_number", count_if("starts_period").over(version_window).cast("int")
        )
        .groupBy(*group_keys, "period_number", "status")
        .agg(
            min_by("changed_at", "change_id").alias("valid_from"),
            count("*").alias("versions"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*group_keys).orderBy("period_number")
            ),
        )
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge per-range periods into per-order periods.

    Only a range's first and last periods can extend into an adjacent range, so the window processes just those two.
    """
    periods = periods.withColumnRenamed("period_number", "place")
    position = col("place")
    is_boundary = (position == 1) | isnull("valid_to")
    period_window = Window.partitionBy("order_id").orderBy(RANGE_COLUMN, "place")
    is_continuation = col("status").eqNullSafe(lag("status").over(period_window))
    boundary_periods = (
        periods.filter(is_boundary)
        .withColumn(
            "new_periods",
            when(position > 1, position - 1).when(is_continuation, 0).otherwise(1),
        )
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(period_window))
        )
        .withColumn(
            "period_number", F.sum("new_periods").over(period_window).cast("int")
        )
    )
    merged = boundary_periods.groupBy("order_id", "period_number", "status").agg(
        min_by("valid_from", RANGE_COLUMN).alias("valid_from"),
        max_by("valid_to", RANGE_COLUMN).alias("valid_to"),
        F.sum("versions").alias("versions"),
    )
    range_offsets = boundary_periods.filter(position == 1).select(
        "order_id", RANGE_COLUMN, col("period_number").alias("first_number")
    )
    interior_periods = periods.filter(~is_boundary).join(
        range_offsets, ["order_id", RANGE_COLUMN]
    )
    return merged.unionByName(
        interior_periods.withColumn(
            "period_number", col("first_number") + position - 1
        ).select(*_PERIOD_COLUMNS)
    )
