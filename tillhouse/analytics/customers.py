"""Repeat purchase, cohort retention and RFM metrics.

A guest account can hold a large share of all orders. To limit skew, orders are pre-aggregated by customer and day or
month before any per-customer window, which bounds each window partition by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    calendar_months_between,
)
from tillhouse.functions.money import coalesce_zero, total, sum_or_zero
from tillhouse.models.sales import paid_orders_with_value
from tillhouse.operators.ordering import with_quantile_groups
from tillhouse.schemas import COUNT, DATE, MONEY
from tillhouse.sources.scratch import materialize


def summarize_first_and_repeat_purchases(
    orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return monthly paid order counts, customer counts and revenue, split into first and repeat purchases.

    `mean_gap_days` is the mean number of calendar days between a repeat order and the same customer's previous one.
    """
    order_value = coalesce_zero("order_value")
    daily_totals = (
        paid_orders_with_value(orders, lines, "left")
        .groupBy("customer_id", truncate_to_day("order_ts").alias("date"))
        .agg(
            count("*").alias("day_orders"),
            total(order_value).alias("day_revenue"),
            min_by(order_value, struct("order_ts", "order_id")).alias("opening_value"),
        )
        .withColumn(
            "gap",
            datediff(
                "date",
                lag("date").over(Window.partitionBy("customer_id").orderBy("date")),
            ),
        )
    )

    def build_segment(
        purchase_kind: str, order_count: Column, revenue: Column
    ) -> Column:
        metrics = order_count.cast(COUNT).alias("orders"), revenue.cast(MONEY).alias(
            "revenue"
        )
        return struct(lit(purchase_kind).alias("purchase_kind"), *metrics)

    # Only a day's earliest order can be a first purchase or follow a gap; the rest are repeats with a zero-day gap.
    day_orders, day_revenue, first_order_value = map(
        col, ("day_orders", "day_revenue", "opening_value")
    )
    first_day_segments = [
        build_segment("first", lit(1), first_order_value),
        build_segment("repeat", day_orders - 1, day_revenue - first_order_value),
    ]
    segments = when(isnull("gap"), array(*first_day_segments)).otherwise(
        array(build_segment("repeat", day_orders, day_revenue))
    )
    return (
        daily_totals.select(
            "customer_id",
            truncate_to_month("date").alias("order_month"),
            "gap",
            inline(segments),
        )
        .filter(col("orders") > 0)
        .groupBy("order_month", "purchase_kind")
        .agg(
            F.sum("orders").alias("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            total("revenue").alias("total_revenue"),
            when(
                col("purchase_kind") == "repeat",
                coalesce(F.sum("gap"), lit(0)) / F.sum("orders"),
            ).alias("mean_gap_days"),
        )
    )


def compute_cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return active customers, retention and revenue by first-purchase month and months since that purchase."""
    monthly_totals = (
        paid_orders_with_value(orders, lines, "left")
        .groupBy("customer_id", truncate_to_month("order_ts").alias("order_month"))
        .agg(total("order_value").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_totals.groupBy(
        "cohort_month",
        calendar_months_between("order_month", "cohort_month").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"),
        sum_or_zero("revenue").alias("total_revenue"),
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_revenue",
    )


def compute_rfm_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each buyer's RFM metrics from materialized totals. Recency is relative to the latest paid order overall."""
    buyers = materialize(
        paid_orders_with_value(orders, lines, "left")
        .groupBy("customer_id")
        .agg(
            truncate_to_day(F.max("order_ts")).alias("last_day"),
            count("*").alias("total_orders"),
            sum_or_zero("order_value").alias("total_spend"),
        )
    )
    as_of_date = lit(buyers.agg(F.max("last_day")).first()[0]).cast(DATE)
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return buyers.select("customer_id", recency, "total_orders", "total_spend")


def compute_rfm_scores(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Score each buyer by recency, frequency and spend quintile, where 5 is best. Ties get the same score."""
    return with_quantile_groups(
        compute_rfm_metrics(orders, lines),
        5,
        recency_score=-col("recency_days"),
        frequency_score=col("total_orders"),
        spend_score=col("total_spend"),
    )
