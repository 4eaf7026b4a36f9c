"""DataFrame size estimates and partition counts. These affect query plans, never results."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which `explain("cost")` shows and Spark uses for broadcast decisions."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`, and so too few to overload any task."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Estimate a partition count from `row_count`, for stages whose shuffle size does not reflect their workload."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, int(row_count / ROWS_PER_TASK)),
    )
