"""Maintenance jobs for raw orders, whose incremental load is append-only. None of these jobs moves the cursor."""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, struct

from tillhouse.functions.dates import is_on_days, timestamp_literal
from tillhouse.loads.cursor import orders_cursor
from tillhouse.loads.raw import conform
from tillhouse.operators.grouping import max_row_per_key
from tillhouse.operators.upsert import replace_where
from tillhouse.quality.reconcile import compare_daily_checksums
from tillhouse.schemas import ORDERS, RAW_ORDERS, STATUSES
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.shop import PushdownPredicate, Shop
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_orders(
    shop: Shop, warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> None:
    """Reload raw orders from the source for `start_date` through `end_date`, inclusive.

    Within that range, this adds late-arriving orders, updates statuses, and removes duplicates and deleted orders. The
    write is atomic, so it is safe to retry after a failure. Does nothing if either date is missing.
    """
    if start_date is None or end_date is None:
        log.warning(
            "a backfill needs a start date and an end date; nothing was reloaded"
        )
        return
    if start_date > end_date:
        raise ValueError(
            f"the backfill starts on {start_date}, after its end on {end_date}"
        )
    start_ts = datetime.combine(start_date, time.min)
    end_ts = datetime.combine(end_date, time.max)
    with scratch_scope(warehouse.spark):
        source_df = shop.read(
            "orders",
            PushdownPredicate("order_ts", ">=", start_ts),
            PushdownPredicate("order_ts", "<=", end_ts),
        )
        in_range = col("order_ts").between(
            timestamp_literal(start_ts), timestamp_literal(end_ts)
        )
        replace_where(warehouse.table(RAW_ORDERS), in_range, conform(source_df, ORDERS))
    log.info("reloaded the orders from %s through %s", start_date, end_date)


def repair_drifted_days(shop: Shop, warehouse: Warehouse) -> list[date]:
    """Backfill and return the days before the cursor date whose order checksums differ from the source."""
    table = warehouse.table(RAW_ORDERS)
    cutoff = datetime.combine(orders_cursor(warehouse).read(), time.min)
    with scratch_scope(warehouse.spark):
        source_df = conform(
            shop.read("orders", PushdownPredicate("order_ts", "<", cutoff)), ORDERS
        )
        comparison_df = compare_daily_checksums(
            source_df, table.read().filter(col("order_ts") < timestamp_literal(cutoff))
        )
        drifted_days = sorted(
            row.date for row in comparison_df.filter(~col("is_equal")).collect()
        )
        if drifted_days:
            has_drifted = is_on_days("order_ts", drifted_days)
            replace_where(table, has_drifted, source_df.filter(has_drifted))
    log.info(
        "reloaded the orders of %d days before %s", len(drifted_days), cutoff.date()
    )
    return drifted_days


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the row with the most advanced status per order. Ties go to the latest timestamp, for determinism."""
    status_rank = coalesce(array_position(lit(list(STATUSES)), col("status")), lit(0))
    sort_key = struct(status_rank, "order_ts", "customer_id", "status")
    return max_row_per_key(
        orders.filter(col("order_id").isNotNull()), ["order_id"], sort_key
    )


def compact_orders(warehouse: Warehouse) -> None:
    """Deduplicate raw orders and compact the daily appends into files sorted by timestamp."""
    table = warehouse.table(RAW_ORDERS)
    table.replace(deduplicate_orders(table.read()))
