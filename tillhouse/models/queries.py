"""Staging, mart and dashboard queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tillhouse.models import dashboards, marts, sales, staging
from tillhouse.schemas import CUSTOMERS_ORDERS, SALES_BY_CATEGORY, SALES_DAILY
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import create_sandbox_warehouse


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with trimmed names, trimmed lowercase emails and timestamps truncated to seconds."""
    return staging.clean_customers(read_input(spark, data_dir, "raw_customers"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with trimmed names and categories."""
    return staging.clean_products(read_input(spark, data_dir, "raw_products"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders of all statuses, with timestamps truncated to seconds."""
    return staging.clean_orders(read_input(spark, data_dir, "raw_orders"))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the fixed schema that the marts expect."""
    return staging.clean_order_items(read_input(spark, data_dir, "raw_order_items"))


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders that count as sales."""
    return sales.filter_paid_orders(stg_orders(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its amount and order details, regardless of status."""
    return sales.lines_with_orders(*_orders_and_lines(spark, data_dir))


def order_lines_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its amount, order details, product name and category, regardless of status."""
    return sales.lines_with_orders_and_products(
        *_orders_and_lines(spark, data_dir), stg_products(spark, data_dir)
    )


def publish_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized table of paid lines, partitioned by month, and read it back."""
    paid_lines = sales.paid_lines(
        *_orders_and_lines(spark, data_dir), stg_products(spark, data_dir)
    )
    return create_sandbox_warehouse(spark, data_dir).publish(
        sales.PAID_LINES, paid_lines
    )


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid order count and first and last paid order time per customer ID, even if not in the customer table."""
    return marts.customer_metrics(*_orders_and_lines(spark, data_dir)).drop(
        "total_spend"
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend for each customer ID with a priced paid line, even if not in the customer table."""
    metrics = marts.customer_metrics(*_orders_and_lines(spark, data_dir))
    return metrics.filter(col("total_spend").isNotNull()).select(
        "customer_id", "total_spend"
    )


def dm_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart and read it back, sorted by date."""
    mart = marts.sales_daily(*_orders_and_lines(spark, data_dir))
    return (
        create_sandbox_warehouse(spark, data_dir)
        .publish(SALES_DAILY, mart)
        .orderBy(asc_nulls_last("date"))
    )


def dm_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category mart and read it back, sorted by descending revenue."""
    published_df = create_sandbox_warehouse(spark, data_dir).publish(
        SALES_BY_CATEGORY, _category_mart(spark, data_dir)
    )
    return published_df.orderBy(*dashboards.category_sort_order())


def dm_customers_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer mart and read it back."""
    return create_sandbox_warehouse(spark, data_dir).publish(
        CUSTOMERS_ORDERS, _customer_mart(spark, data_dir)
    )


def dm_customers_orders_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart with missing metrics left as null, so averages and minimums ignore them."""
    return _customer_mart(spark, data_dir, fill_defaults=False)


def orders_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's list of all orders as loaded."""
    return dashboards.orders_overview(read_input(spark, data_dir, "raw_orders"))


def order_count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's count of raw order rows per status."""
    return dashboards.order_count_by_status(read_input(spark, data_dir, "raw_orders"))


def revenue_trend(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Compute the dashboard's revenue trend from the daily mart at the given time grain."""
    return dashboards.revenue_trend(
        marts.sales_daily(*_orders_and_lines(spark, data_dir)), grain
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's category ranking from the category mart."""
    return dashboards.top_categories(_category_mart(spark, data_dir))


def customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's customer ranking from the customer mart."""
    return dashboards.customer_insights(_customer_mart(spark, data_dir))


def _orders_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stg_orders(spark, data_dir), stg_order_items(spark, data_dir)


def _category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_by_category(
        *_orders_and_lines(spark, data_dir), stg_products(spark, data_dir)
    )


def _customer_mart(
    spark: SparkSession, data_dir: str, fill_defaults: bool = True
) -> DataFrame:
    orders, lines = _orders_and_lines(spark, data_dir)
    return marts.customers_orders(
        stg_customers(spark, data_dir), orders, lines, fill_defaults=fill_defaults
    )
