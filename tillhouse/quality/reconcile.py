"""Reconcile the warehouse with its source, and the marts with each other.

Comparisons use a union and an aggregation instead of a join. Each task can then partially aggregate its rows
before the shuffle, which avoids skew from hot keys.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.dates import (
    truncate_to_day,
    timestamp_literal,
    truncate_timestamps,
)
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.models.marts import paid_orders_by_day, product_sales
from tillhouse.models.sales import order_values, filter_paid_orders
from tillhouse.operators.grouping import count_occurrences, with_labels, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import CUSTOMERS_ORDERS, MONEY, SALES_BY_CATEGORY, SALES_DAILY


def count_occurrences_per_side(source_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count each distinct row per side as `source_rows` and `raw_rows`, with timestamps truncated to seconds."""
    tagged_dfs = [
        source_df.withColumns({"source_rows": lit(1), "raw_rows": lit(0)}),
        raw_df.withColumns({"source_rows": lit(0), "raw_rows": lit(1)}),
    ]
    count_exprs = (
        F.sum(column).alias(column) for column in ("source_rows", "raw_rows")
    )
    return (
        truncate_timestamps(union_by_name(tagged_dfs))
        .groupBy(*source_df.columns)
        .agg(*count_exprs)
    )


def row_count_differences(source_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one row with each table's total and unmatched row counts. Equal rows are matched one to one."""
    count_diff = col("source_rows") - col("raw_rows")
    count_exprs = {
        "source_rows": col("source_rows"),
        "raw_rows": col("raw_rows"),
        "only_in_source": greatest(count_diff, lit(0)),
        "only_in_raw": greatest(-count_diff, lit(0)),
    }
    return count_occurrences_per_side(source_df, raw_df).agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )


def compare_daily_checksums(source_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compare source and warehouse row counts and checksums per order date, with timestamps truncated to seconds.

    The checksum is the sum of the 64-bit row hashes, so each task shuffles only one row per day.
    `find_order_discrepancies` shuffles every order, so run this first and use that only for the days that differ.
    """
    tagged_dfs = [
        source_df.withColumn("side", lit(1)),
        raw_df.withColumn("side", lit(-1)),
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*source_df.columns, *map(isnull, source_df.columns)).cast(
        "decimal(20,0)"
    )
    side = col("side")
    return (
        truncate_timestamps(union_by_name(tagged_dfs))
        .groupBy(truncate_to_day("order_ts").alias("date"))
        .agg(
            count_if(side > 0).alias("source_rows"),
            count_if(side < 0).alias("raw_rows"),
            (F.sum(side * row_hash) == 0).alias("is_equal"),
        )
    )


def find_order_discrepancies(
    source_df: DataFrame, raw_df: DataFrame, cursor: datetime
) -> DataFrame:
    """Find orders that are missing, duplicated or stale in the warehouse, or deleted from the source.

    The next load will pick up 'pending' orders. The cursor has already advanced past 'missed' orders, and
    'outdated', 'repeated' and 'deleted' orders are never reprocessed, so all of those need a backfill.
    """
    tagged_dfs = [
        source_df.withColumns(
            {
                "is_pending": col("order_ts") > timestamp_literal(cursor),
                "copies": lit(0),
            }
        ),
        raw_df.filter(col("order_id").isNotNull()).withColumn("copies", lit(1)),
    ]
    # One row per distinct order version, recording whether it is in the source and its row count in the warehouse.
    versions_df = (
        truncate_timestamps(union_by_name(tagged_dfs))
        .groupBy(*source_df.columns)
        .agg(F.max("is_pending").alias("is_pending"), F.sum("copies").alias("copies"))
    )
    in_source = col("is_pending").isNotNull()
    orders_df = versions_df.groupBy("order_id").agg(
        F.max("is_pending").alias("is_pending"),
        bool_or(in_source & (col("copies") > 0)).alias("is_current"),
        F.sum("copies").alias("raw_rows"),
        F.max(when(in_source, truncate_to_day("order_ts"))).alias("source_date"),
        F.max(when(in_source, col("status"))).alias("source_status"),
    )
    issue = (
        when(
            col("raw_rows") == 0, when(col("is_pending"), "pending").otherwise("missed")
        )
        .when(~in_source, "deleted")
        .when(~col("is_current"), "outdated")
        .when(col("raw_rows") > 1, "repeated")
    )
    classified_df = orders_df.select(
        "order_id", issue.alias("issue"), "raw_rows", "source_date", "source_status"
    )
    return classified_df.filter(col("issue").isNotNull())


def daily_revenue_differences(
    source_orders_df: DataFrame,
    source_items_df: DataFrame,
    raw_orders_df: DataFrame,
    raw_items_df: DataFrame,
) -> DataFrame:
    """Each day's revenue in the source and in the warehouse, and the part of the latter that repeated orders add."""
    order_value = col("order_value")
    row_count = col("copies")
    revenue_dfs = [
        paid_orders_by_day(source_orders_df, source_items_df).select(
            "date", (order_value * row_count).alias("source")
        ),
        paid_orders_by_day(raw_orders_df, raw_items_df).select(
            "date",
            (order_value * row_count).alias("warehouse"),
            (order_value * (row_count - 1)).alias("repeats"),
        ),
    ]
    return (
        union_by_name(revenue_dfs)
        .filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            sum_or_zero("source").alias("source_revenue"),
            sum_or_zero("warehouse").alias("warehouse_revenue"),
            (sum_or_zero("warehouse") - sum_or_zero("source"))
            .cast(MONEY)
            .alias("difference"),
            sum_or_zero("repeats").alias("repeat_revenue"),
        )
    )


def mart_total_differences(
    customers_df: DataFrame,
    products_df: DataFrame,
    orders_df: DataFrame,
    items_df: DataFrame,
) -> DataFrame:
    """Break down the differences between the marts' revenue totals.

    A mart counts a sale once per matching dimension row. Sales with no matching product or customer are dropped,
    and duplicate dimension keys inflate revenue through join fan-out.
    """
    paid_orders_df = filter_paid_orders(orders_df)
    order_values_df = skew_join(
        count_occurrences(paid_orders_df, "order_id", "customer_id"),
        order_values(items_df),
        "order_id",
        keys_like=paid_orders_df,
    )
    customer_sales_df = order_values_df.groupBy("customer_id").agg(
        total(col("order_value") * col("copies")).alias("revenue")
    )
    product_sales_df = product_sales(orders_df, items_df)

    def with_fanout_weight(
        sales_df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        return sales_df.join(
            count_occurrences(dimension_df, join_key, name="weight"), join_key, "left"
        ).fillna({"weight": 0})

    revenue = col("revenue")
    weight = col("weight")
    agg_exprs = [
        sum_or_zero(revenue * weight).alias("mart_revenue"),
        sum_or_zero(when(weight == 0, revenue)).alias("dropped_revenue"),
        sum_or_zero(when(weight > 1, revenue * (weight - 1))).alias(
            "multiplied_revenue"
        ),
    ]
    sales_by_mart = {
        SALES_DAILY.name: product_sales_df.withColumn("weight", lit(1)),
        SALES_BY_CATEGORY.name: with_fanout_weight(
            product_sales_df, products_df, "product_id"
        ),
        CUSTOMERS_ORDERS.name: with_fanout_weight(
            customer_sales_df, customers_df, "customer_id"
        ),
    }
    return union_by_name(
        with_labels(sales_df.agg(*agg_exprs), model=mart)
        for mart, sales_df in sales_by_mart.items()
    )
