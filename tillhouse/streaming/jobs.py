"""Streaming jobs bound to their input tables. Each takes a warehouse, a data directory and a trigger interval."""

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.marts import (
    LIVE_CATEGORY_SALES,
    LIVE_SALES_DAILY,
    IncrementalMart,
    create_category_sales_mart,
    create_daily_sales_mart,
)
from tillhouse.changes.versions import CURRENT_ORDERS
from tillhouse.models.staging import clean_products
from tillhouse.sources.inputs import read_input, read_inputs, read_input_stream
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import counts, orders, overdue

StreamJob = Callable[[Warehouse, str, str | None], StreamingQuery]


def _make_stream_job(
    start_query: Callable[..., StreamingQuery], *table_names: str
) -> StreamJob:
    """Build a job that calls `start_query` with a streaming DataFrame for each input table in `table_names`."""

    def start_job(
        warehouse: Warehouse, data_dir: str, every: str | None = None
    ) -> StreamingQuery:
        return start_query(
            warehouse,
            *(
                read_input_stream(warehouse.spark, data_dir, name)
                for name in table_names
            ),
            every=every
        )

    return start_job


def _make_live_mart_job(
    mart_factory: Callable[[Warehouse, str], IncrementalMart],
) -> StreamJob:
    """Build a job that incrementally updates a mart from the order feed and order line streams."""

    def start_job(
        warehouse: Warehouse, data_dir: str, every: str | None = None
    ) -> StreamingQuery:
        streams = (
            read_input_stream(warehouse.spark, data_dir, name)
            for name in ("order_feed", "src_order_items")
        )
        return orders.start_live_mart_stream(
            partial(mart_factory, warehouse, data_dir), *streams, every
        )

    return start_job


def _open_sales_daily_mart(warehouse: Warehouse, data_dir: str) -> IncrementalMart:
    return create_daily_sales_mart(
        warehouse, read_input(warehouse.spark, data_dir, "src_order_items")
    )


def _open_category_sales_mart(warehouse: Warehouse, data_dir: str) -> IncrementalMart:
    lines_df, products_df = read_inputs(
        warehouse.spark, data_dir, "src_order_items", "src_products"
    )
    return create_category_sales_mart(warehouse, lines_df, clean_products(products_df))


# Streaming jobs, keyed by target table name.
STREAM_JOBS: dict[str, StreamJob] = {
    orders.DELIVERED_ORDERS.name: _make_stream_job(
        orders.load_deliveries, "order_feed"
    ),
    CURRENT_ORDERS.name: _make_stream_job(orders.upsert_orders, "order_feed"),
    LIVE_SALES_DAILY.name: _make_live_mart_job(_open_sales_daily_mart),
    LIVE_CATEGORY_SALES.name: _make_live_mart_job(_open_category_sales_mart),
    orders.ORDER_TOTALS.name: _make_stream_job(
        orders.total_orders, "src_orders", "raw_order_items"
    ),
    counts.HOURLY_STATUS_COUNTS.name: _make_stream_job(
        counts.count_status_changes, "order_feed"
    ),
    counts.SIGNUP_QUALITY_GATE.name: _make_stream_job(
        counts.gate_signups, "customer_signups"
    ),
    overdue.OVERDUE_ORDERS.name: _make_stream_job(
        overdue.alert_on_overdue_orders, "order_feed"
    ),
}
