"""Alerts on orders that are neither paid nor cancelled within a day of being opened."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.settlement import first_status_time
from tillhouse.functions.dates import timestamp_literal
from tillhouse.loads.cursor import Cursor
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys
from tillhouse.schemas import (
    CANCELLED,
    ID,
    LOAD_STATE,
    NEW,
    PAID,
    TIME,
    TableSpec,
    schema,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_foreach_batch_query

_ORDER_TIMELINE_SCHEMA = schema(order_id=ID, opened_at=TIME, settled_at=TIME)

OVERDUE_ORDERS = TableSpec(
    "overdue_orders", _ORDER_TIMELINE_SCHEMA, sort_key=("order_id",)
)
# Unsettled orders whose deadline has not passed yet (about one day of orders).
PENDING_ORDERS = TableSpec("awaited_orders", _ORDER_TIMELINE_SCHEMA)
FEED_WATERMARK = replace(LOAD_STATE, name="overdue_orders_clock")


def alert_on_overdue_orders(
    warehouse: Warehouse,
    feed: DataFrame,
    hours_allowed: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of orders that were not settled within `hours_allowed` of being opened.

    Deadlines are compared with the latest event time in the feed. Each micro-batch re-evaluates its updated orders and
    all pending orders, so an order can become overdue without a new event, and a late event can retract its alert.
    """
    timelines_df = feed.groupBy("order_id").agg(
        first_status_time(NEW).alias("opened_at"),
        first_status_time(PAID, CANCELLED).alias("settled_at"),
        F.max("changed_at").alias("last_change"),
    )
    deadline = col("opened_at") + make_dt_interval(hours=lit(hours_allowed))
    not_settled_in_time = isnull("settled_at") | (col("settled_at") > deadline)
    alerts_table = warehouse.table(OVERDUE_ORDERS)
    pending_table = warehouse.table(PENDING_ORDERS)
    watermark_cursor = Cursor(
        warehouse.table(FEED_WATERMARK), "latest_change", default=datetime.min
    )

    def write_batch(updates_df: DataFrame) -> None:
        max_event_time = max(
            watermark_cursor.read(),
            updates_df.agg(F.max("last_change")).first()[0] or datetime.min,
        )
        orders_df = updates_df.drop("last_change").unionByName(
            pending_table.read_or_empty().join(updates_df, "order_id", "left_anti")
        )
        is_past_deadline = deadline < timestamp_literal(max_event_time)
        # Write alerts before removing orders from the pending table, so a failure in between loses no alerts.
        replace_keys(
            alerts_table,
            KeySet(orders_df, "order_id"),
            orders_df.filter(not_settled_in_time & is_past_deadline),
        )
        pending_table.replace(orders_df.filter(not_settled_in_time & ~is_past_deadline))
        watermark_cursor.save(max_event_time)

    return start_foreach_batch_query(
        [alerts_table], timelines_df, write_batch, every=every
    )
