"""Queries that run each load in a sandbox warehouse seeded from a data directory and return the stored table."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import schemas
from tillhouse.functions.dates import timestamp_literal
from tillhouse.loads import housekeeping, raw, registration
from tillhouse.loads.cursor import orders_cursor
from tillhouse.schemas import (
    LOAD_STATE,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PRODUCTS,
)
from tillhouse.sources.inputs import get_input_path, read_input
from tillhouse.sources.shop import ParquetShopSource
from tillhouse.sources.warehouse import Warehouse, create_sandbox_warehouse

_ORDER_TOTALS_EXTRA_COLUMNS = {
    "email": schemas.TEXT,
    "line_count": schemas.COUNT,
    "order_value": schemas.MONEY,
}
_ORDER_TOTALS = schemas.TableSpec(
    "order_totals",
    schemas.schema(
        order_id=schemas.ID,
        order_ts=schemas.TIME,
        status=schemas.TEXT,
        **_ORDER_TOTALS_EXTRA_COLUMNS
    ),
)
# Join customers first, directly after a shuffle, so AQE can split the guest account's skewed partition.
_ORDER_TOTALS_SQL = """
    SELECT coalesce(amount, 0) AS order_value, coalesce(lines, 0) AS line_count, email, status, order_ts, order_id
    FROM orders
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN (
        SELECT order_id, count(*) AS lines, sum(qty * item_price) AS amount FROM order_items GROUP BY order_id
    ) USING (order_id)
"""


def ensure_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing raw tables in a warehouse with only customers and orders, then describe all four."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_CUSTOMERS, RAW_ORDERS)
    raw.ensure_raw_tables(warehouse)
    return raw.describe_raw_tables(warehouse)


def full_refresh_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers after a full refresh from the source."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_CUSTOMERS)
    raw.full_refresh(ParquetShopSource(spark, data_dir), warehouse, "customers")
    return warehouse.read(RAW_CUSTOMERS)


def full_refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a full refresh failing between the write and the swap, retry it, and return raw products."""

    def inject_failure(_staged_df: DataFrame) -> None:
        raise InterruptedError("the drill stops this load before its swap")

    shop = ParquetShopSource(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_PRODUCTS)
    with suppress(InterruptedError):
        raw.full_refresh(shop, warehouse, "products", audit=inject_failure)
    raw.full_refresh(shop, warehouse, "products")
    return warehouse.read(RAW_PRODUCTS)


def full_refresh_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines after a full refresh from the source."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_ORDER_ITEMS)
    raw.full_refresh(ParquetShopSource(spark, data_dir), warehouse, "order_items")
    return warehouse.read(RAW_ORDER_ITEMS)


def full_load_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an order totals table from raw orders, overwrite it with a query over the source, and return it."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    seed_df = read_input(spark, data_dir, "raw_orders").withColumns(
        dict.fromkeys(_ORDER_TOTALS_EXTRA_COLUMNS, lit(None))
    )
    warehouse.publish(_ORDER_TOTALS, seed_df)
    raw.load_from_query(
        ParquetShopSource(spark, data_dir),
        warehouse,
        _ORDER_TOTALS_SQL,
        _ORDER_TOTALS.name,
    )
    return warehouse.read(_ORDER_TOTALS)


def backfill_orders_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = date(2024, 3, 15),
    end_date: date | None = date(2024, 4, 10),
) -> DataFrame:
    """Return raw orders after backfilling `start_date` through `end_date` from the source."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_ORDERS)
    housekeeping.backfill_orders(
        ParquetShopSource(spark, data_dir), warehouse, start_date, end_date
    )
    return warehouse.read(RAW_ORDERS)


def repair_drifted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders after reloading every past day whose checksum differs from the source."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_ORDERS, LOAD_STATE)
    housekeeping.repair_drifted_days(ParquetShopSource(spark, data_dir), warehouse)
    return warehouse.read(RAW_ORDERS)


def compact_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders after deduplication and compaction."""
    warehouse = create_sandbox_warehouse(spark, data_dir, RAW_ORDERS)
    housekeeping.compact_orders(warehouse)
    return warehouse.read(RAW_ORDERS)


def register_customers(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2024, 7, 8)
) -> DataFrame:
    """Return the shop's customers after registering sign-ups with new email addresses."""
    customers = create_sandbox_warehouse(spark, data_dir).table(
        registration.REGISTERED_CUSTOMERS
    )
    customers.adopt(get_input_path(data_dir, "src_customers"))
    registration.register_customers(
        customers, read_input(spark, data_dir, "customer_signups"), load_time
    )
    return customers.read()


def _orders_with_cursor(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW_ORDERS).withColumn(
        "cursor_after", timestamp_literal(orders_cursor(warehouse).read())
    )
