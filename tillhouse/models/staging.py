"""Staging models that clean raw values. No rows are added, merged or dropped, so data tests cover every raw row."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tillhouse.functions.dates import truncate_to_seconds
from tillhouse.functions.text import clean_email

_TRUNCATE_TO_SECONDS_SQL = (
    "{0} - make_dt_interval(0, 0, 0, extract(SECOND FROM {0}) % 1) AS {0}"
)
# SQL select list for each staging model's catalog view.
STAGING_COLUMNS = {
    "customers": (
        f"customer_id, trim(full_name) AS full_name, translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}') "
        f"AS email, {_TRUNCATE_TO_SECONDS_SQL.format('created_at')}"
    ),
    "products": "product_id, trim(name) AS name, trim(category) AS category, price",
    "orders": f"order_id, customer_id, {_TRUNCATE_TO_SECONDS_SQL.format('order_ts')}, status",
    "order_items": "order_id, product_id, qty, item_price",
}


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Trim names, trim and lowercase emails, and truncate timestamps to seconds. Does not deduplicate by email."""
    return raw_customers.select(
        "customer_id",
        trim("full_name").alias("full_name"),
        clean_email("email").alias("email"),
        truncate_to_seconds("created_at").alias("created_at"),
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Trim product names and categories, preserving case."""
    return raw_products.select(
        "product_id",
        trim("name").alias("name"),
        trim("category").alias("category"),
        "price",
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Truncate order timestamps to seconds, keeping orders of every status."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        truncate_to_seconds("order_ts").alias("order_ts"),
        "status",
    )


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Select the order line columns used by the marts. Identical lines are real purchases and are not deduplicated."""
    return raw_order_items.select("order_id", "product_id", "qty", "item_price")


def build_staging_models(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four staging models from the raw tables. Input and output are both keyed by name."""
    return {
        "stg_customers": clean_customers(raw_tables["raw_customers"]),
        "stg_products": clean_products(raw_tables["raw_products"]),
        "stg_orders": clean_orders(raw_tables["raw_orders"]),
        "stg_order_items": clean_order_items(raw_tables["raw_order_items"]),
    }
