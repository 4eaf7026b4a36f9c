"""Apply a change feed of order versions, which may be late, out of order or duplicated.

Only `change_id` determines which version of an order is newer; timestamps and arrival order do not.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillhouse.functions.dates import truncate_to_seconds
from tillhouse.operators.grouping import max_row_per_key
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import ID, ORDERS, RAW_ORDERS, TIME, TableSpec, extend_schema
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

CURRENT_ORDERS = TableSpec(
    "current_orders",
    extend_schema(ORDERS, change_id=ID, changed_at=TIME),
    sort_key=("order_id",),
)


def newest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each order in `feed`, with the `CURRENT_ORDERS` schema."""
    latest = max_row_per_key(
        feed.select(*CURRENT_ORDERS.schema.names), ["order_id"], "change_id"
    )
    return latest.withColumn("order_ts", truncate_to_seconds("order_ts"))


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `versions` that are missing from or newer than `stored`. Both must have one row per order.

    Columns of `stored` other than `order_id` and `change_id` are passed through, and are null for new orders.
    """
    joined = versions.join(
        stored.withColumnRenamed("change_id", "stored_change_id"), "order_id", "left"
    )
    is_newer = isnull("stored_change_id") | (col("change_id") > col("stored_change_id"))
    return joined.filter(is_newer).drop("stored_change_id")


def apply_versions(orders: Table, versions: DataFrame) -> None:
    """Upsert `versions`, the materialized output of `newest_versions`, into `orders`, skipping stale versions."""
    if orders.exists():
        stored = KeySet(versions, "order_id").candidates(
            orders.read().select("order_id", "change_id")
        )
        versions = materialize(filter_newer_versions(versions, stored))
    upsert(orders, "order_id", versions)


def merge_into_raw_orders(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest version of each order in `feed` into the raw orders, replacing all of its existing rows.

    Raw rows are unversioned, so the feed always overwrites them: do not merge an older batch after a newer one.
    """
    with scratch_scope(warehouse.spark):
        upsert(
            warehouse.table(RAW_ORDERS),
            "order_id",
            materialize(newest_versions(feed).select(*ORDERS.names)),
        )
