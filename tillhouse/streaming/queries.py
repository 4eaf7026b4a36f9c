"""Run each streaming job in a sandbox warehouse over all files in a data directory and return its target table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes.marts import LIVE_CATEGORY_SALES, LIVE_SALES_DAILY
from tillhouse.changes.versions import CURRENT_ORDERS
from tillhouse.schemas import TableSpec
from tillhouse.sources.warehouse import create_sandbox_warehouse
from tillhouse.streaming.counts import HOURLY_STATUS_COUNTS, SIGNUP_QUALITY_GATE
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.orders import DELIVERED_ORDERS, ORDER_TOTALS
from tillhouse.streaming.overdue import OVERDUE_ORDERS


def stream_incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that a cursor-based incremental load ingests from the daily deliveries."""
    return _run_stream_and_read_table(spark, data_dir, DELIVERED_ORDERS)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the feed."""
    return _run_stream_and_read_table(spark, data_dir, CURRENT_ORDERS)


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales mart, updated incrementally from the feed instead of rebuilt once a day."""
    return _run_stream_and_read_table(spark, data_dir, LIVE_SALES_DAILY)


def stream_sales_by_day_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders, units and revenue per day and category, net of cancellations."""
    return _run_stream_and_read_table(spark, data_dir, LIVE_CATEGORY_SALES)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line count and value, from separate streams of source orders and warehouse order lines."""
    return _run_stream_and_read_table(spark, data_dir, ORDER_TOTALS)


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order change counts per hour and status."""
    return _run_stream_and_read_table(spark, data_dir, HOURLY_STATUS_COUNTS)


def stream_signup_email_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blank-email quality gate result for each day of sign-ups."""
    return _run_stream_and_read_table(spark, data_dir, SIGNUP_QUALITY_GATE)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were neither paid nor cancelled within a day of being opened."""
    return _run_stream_and_read_table(spark, data_dir, OVERDUE_ORDERS)


def _run_stream_and_read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Run the streaming job for `spec` until all available files are processed, then read its target table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    STREAM_JOBS[spec.name](warehouse, data_dir, None).awaitTermination()
    return warehouse.table(spec).read_or_empty()
