"""Streams that load orders and maintain order aggregates."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.deliveries import replay_cursor_loads, offered_orders
from tillhouse.changes.marts import IncrementalMart, order_news
from tillhouse.changes.versions import CURRENT_ORDERS, apply_versions, newest_versions
from tillhouse.functions.dates import truncate_timestamps
from tillhouse.functions.money import line_amount, sum_or_zero
from tillhouse.loads.cursor import ORDERS_CURSOR, Cursor, get_orders_since_cursor
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import (
    COUNT,
    DATE,
    ID,
    LOAD_STATE,
    MONEY,
    TEXT,
    TIME,
    TableSpec,
    schema,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_foreach_batch_query

DELIVERED_ORDERS = TableSpec(
    "delivered_orders",
    schema(batch_date=DATE, order_id=ID, customer_id=ID, order_ts=TIME, status=TEXT),
    sort_key=("order_ts", "order_id"),
)
DELIVERY_CURSOR = replace(LOAD_STATE, name="delivered_orders_cursor")
ORDER_TOTALS = TableSpec(
    "order_totals",
    schema(
        order_id=ID,
        match_state=TEXT,
        customer_id=ID,
        status=TEXT,
        line_count=COUNT,
        order_value=MONEY,
    ),
    sort_key=("order_id",),
)


def load_deliveries(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream the incremental load: append orders that are newer than the cursor set by all earlier deliveries.

    Deliveries must arrive complete and in date order, but a micro-batch can contain any number of them. Like the daily
    load, this skips late-arriving orders and status changes; use `upsert_orders` to capture those.
    """
    table = warehouse.table(DELIVERED_ORDERS)
    cursor = Cursor(warehouse.table(DELIVERY_CURSOR), ORDERS_CURSOR)

    def write_batch(candidates_df: DataFrame) -> None:
        cursor_before = cursor.read()
        flagged_df, cursor_after = replay_cursor_loads(candidates_df, cursor_before)
        if cursor_after > cursor_before:
            new_orders_df = truncate_timestamps(
                flagged_df.filter("is_loaded").select(*DELIVERED_ORDERS.schema.names)
            )
            table.append(
                new_orders_df.join(
                    get_orders_since_cursor(table, cursor_before),
                    ["batch_date", "order_id"],
                    "left_anti",
                )
            )
            cursor.save(cursor_after)

    return start_foreach_batch_query(
        [table], feed, write_batch, reduce=offered_orders, every=every
    )


def upsert_orders(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order. The target table holds all state, so the query is stateless."""
    table = warehouse.table(CURRENT_ORDERS)
    return start_foreach_batch_query(
        [table],
        feed,
        partial(apply_versions, table),
        reduce=newest_versions,
        every=every,
    )


def start_live_mart_stream(
    mart_factory: Callable[[], IncrementalMart],
    feed: DataFrame,
    lines: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update a mart as orders are placed, paid, moved and cancelled, and as their `lines` arrive.

    The mart is reopened for each micro-batch to pick up all lines so far, whether they arrived before or after the order.
    """
    mart = mart_factory()
    events_df = union_by_name([feed, lines.select("order_id")])
    tables = [mart.table, mart.ledger.changes, mart.register.changes]
    return start_foreach_batch_query(
        tables,
        events_df,
        lambda updates_df: mart_factory().apply(updates_df),
        reduce=order_news,
        every=every,
    )


def total_orders(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's line count and value from two independent streams, flagging which side is still missing.

    A stream-stream join would buffer every line in state and emit unmatched rows only after the watermark passes.
    Aggregating the union of both streams needs just one small state row per order.
    """
    event_dfs = [
        orders.select("order_id", "customer_id", "status", lit(False).alias("is_line")),
        lines.select(
            "order_id", line_amount().alias("amount"), lit(True).alias("is_line")
        ),
    ]
    line_count = count_if("is_line")
    match_state = (
        when(line_count == 0, "no_lines")
        .when(bool_and("is_line"), "no_order")
        .otherwise("matched")
    )
    totals_df = (
        union_by_name(event_dfs)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            match_state.alias("match_state"),
            F.max("customer_id").alias("customer_id"),
            F.max("status").alias("status"),
            line_count.alias("line_count"),
            sum_or_zero("amount").alias("order_value"),
        )
    )
    table = warehouse.table(ORDER_TOTALS)
    return start_foreach_batch_query(
        [table], totals_df, partial(upsert, table, "order_id"), every=every
    )
