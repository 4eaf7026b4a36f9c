"""Change data capture queries over the tables in a data directory. Jobs that write use a sandbox warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.changes import deliveries, marts, snapshots, versions
from tillhouse.changes.settlement import compute_daily_settlement
from tillhouse.changes.status_periods import build_status_periods
from tillhouse.models.staging import clean_products
from tillhouse.schemas import RAW_ORDERS
from tillhouse.sources.inputs import read_input, read_inputs, read_sales
from tillhouse.sources.warehouse import create_sandbox_warehouse

# The dates on which the directory's raw tables were last loaded and its source tables were extracted.
LAST_LOAD_DATE = date(2024, 6, 24)
EXTRACT_DATE = date(2024, 7, 1)


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest versions into the raw orders and return the result."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_ORDERS)
    versions.merge_into_raw_orders(warehouse, read_input(spark, data_dir, "order_feed"))
    return warehouse.read(RAW_ORDERS)


def cursor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a load cursor advances across the daily batches and what it skips."""
    return deliveries.cursor_history(read_input(spark, data_dir, "order_feed"))


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many days after an order its versions arrive, to help size the lookback window."""
    return deliveries.compute_delivery_delays(read_input(spark, data_dir, "order_feed"))


def sales_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each day's revenue changed after it was first reported."""
    return deliveries.compute_revenue_restatement(
        *read_inputs(spark, data_dir, "order_feed", "src_order_items")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each order spent in each status."""
    return build_status_periods(read_input(spark, data_dir, "order_feed"))


def order_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid, cancelled, refunded and open order counts and the mean time to payment by opening date."""
    return compute_daily_settlement(read_input(spark, data_dir, "order_feed"))


def refresh_sales_daily_changes(
    spark: SparkSession, data_dir: str, built_on: date = LAST_LOAD_DATE
) -> DataFrame:
    """Build the daily mart from batches before `built_on`, apply the rest, and label each day's change type."""
    mart = marts.create_daily_sales_mart(
        create_sandbox_warehouse(spark, data_dir),
        read_input(spark, data_dir, "src_order_items"),
    )
    return _build_and_refresh(mart, read_input(spark, data_dir, "order_feed"), built_on)


def refresh_customer_mart_changes(
    spark: SparkSession, data_dir: str, built_on: date = LAST_LOAD_DATE
) -> DataFrame:
    """Build the customer mart from batches before `built_on`, apply the rest, and flag modified rows as `changed`."""
    feed, lines, customers = read_inputs(
        spark, data_dir, "order_feed", "src_order_items", "src_customers"
    )
    diff = _build_and_refresh(
        marts.create_customer_metrics_mart(
            create_sandbox_warehouse(spark, data_dir), lines, customers
        ),
        feed,
        built_on,
    )
    return diff.withColumn("changed", col("change_kind") != "unchanged").drop(
        "change_kind"
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that a full refresh would insert, update or delete."""
    return snapshots.diff_customer_snapshots(
        *read_inputs(spark, data_dir, "raw_customers", "src_customers")
    )


def product_history_merge(
    spark: SparkSession,
    data_dir: str,
    raw_as_of: date = LAST_LOAD_DATE,
    source_as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Initialize the product history from the raw products, merge the source snapshot, and return the result."""
    raw, source = map(
        clean_products, read_inputs(spark, data_dir, "raw_products", "src_products")
    )
    history = create_sandbox_warehouse(spark, data_dir).table(snapshots.PRODUCT_HISTORY)
    snapshots.start_product_history(history, raw, raw_as_of)
    snapshots.merge_product_snapshot(history, source, source_as_of)
    return history.read()


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue by product category as of the sale date and by current category."""
    history = product_history_merge(spark, data_dir)
    return snapshots.compare_historical_category_sales(
        history, *read_sales(spark, data_dir)
    )


def _build_and_refresh(
    mart: marts.IncrementalMart, feed: DataFrame, built_on: date
) -> DataFrame:
    in_initial_load = col("batch_date") < lit(built_on)
    mart.refresh(feed.filter(in_initial_load))
    before = mart.table.read()
    mart.refresh(feed.filter(~in_initial_load))
    return marts.with_change_type(before, mart.table.read(), mart.key)
