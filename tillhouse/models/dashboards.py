"""Sales dashboard queries. Stored tables do not guarantee row order, so each chart applies its own sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tillhouse.functions.dates import truncate_to_period
from tillhouse.functions.money import total
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.ordering import with_row_number


def orders_overview(raw_orders: DataFrame) -> DataFrame:
    """Return all orders exactly as loaded."""
    return raw_orders.select("order_id", "customer_id", "order_ts", "status")


def order_count_by_status(raw_orders: DataFrame) -> DataFrame:
    """Count raw rows per status. Statuses are not normalized, so misspellings appear as separate groups."""
    return count_occurrences(raw_orders, "status", name="order_count")


def revenue_trend(daily_mart: DataFrame, grain: str = "day") -> DataFrame:
    """Aggregate revenue by day, week, month, quarter or year, oldest first. Drop null dates, which can't be plotted."""
    return (
        daily_mart.filter(col("date").isNotNull())
        .groupBy(truncate_to_period("date", grain).alias("period_start"))
        .agg(total("total_revenue").alias("total_revenue"))
        .orderBy("period_start")
    )


def category_sort_order() -> list[Column]:
    """Return the sort order for the category mart and its chart. Ties are broken by name for deterministic ranking."""
    return [desc_nulls_last("total_revenue"), asc_nulls_last("category")]


def top_categories(category_mart: DataFrame) -> DataFrame:
    """Rank all categories by revenue."""
    ranked_df = with_row_number(
        category_mart.select("category", "total_revenue"), category_sort_order()
    )
    return ranked_df.select("list_position", "category", "total_revenue").orderBy(
        "list_position"
    )


def customer_insights(customer_mart: DataFrame) -> DataFrame:
    """Rank all customers by spend. Customers who share a name remain separate rows.

    The result is as large as the mart, so it is not sorted a second time. Paginate by `list_position`.
    """
    metrics = customer_mart.select(
        "customer_id", "full_name", "total_orders", "total_spend"
    )
    sort_order = [
        desc_nulls_last("total_spend"),
        asc_nulls_last("customer_id"),
        asc_nulls_last("full_name"),
    ]
    return with_row_number(metrics, sort_order).select(
        "list_position", "full_name", "total_orders", "total_spend"
    )
