"""Analyse the order feed as daily batches: cursor-based load coverage, arrival delays and revenue restatements."""

from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    isnull,
    lead,
    lit,
    when,
)

from tillhouse.functions.dates import EPOCH, truncate_to_day
from tillhouse.functions.money import sum_or_zero
from tillhouse.models.sales import order_values, filter_paid_orders
from tillhouse.operators.grouping import max_row_per_key, union_by_name
from tillhouse.schemas import DATE, MONEY, TIME, schema
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

_CURSOR_SCHEMA = schema(batch_date=DATE, cursor_before=TIME, cursor_after=TIME)


def offered_orders(feed: DataFrame) -> DataFrame:
    """Deduplicate each batch to the latest version of each order, leaving at most one row per order per day."""
    return max_row_per_key(feed, ["order_id", "batch_date"], "change_id")


def replay_cursor_loads(
    batch_orders: DataFrame, cursor: datetime
) -> tuple[DataFrame, datetime]:
    """Replay materialized `offered_orders` batches starting from `cursor`; return the flagged rows and final cursor.

    `is_loaded` flags rows newer than the cursor from earlier batches, and `cursor_after` is the cursor after the row's
    batch. Any row newer than the cursor is loaded and advances it, so the cursor is a running maximum of each batch's
    latest timestamp, and all batches can be processed in one pass.
    """
    batch_maxima = sorted(
        batch_orders.groupBy("batch_date")
        .agg(F.max("order_ts").alias("order_ts"))
        .collect()
    )
    cursor_ranges = pairwise(
        accumulate((batch.order_ts for batch in batch_maxima), max, initial=cursor)
    )
    cursor_rows = [
        (batch.batch_date, before, after)
        for batch, (before, after) in zip(batch_maxima, cursor_ranges)
    ]
    flagged = (
        batch_orders.join(
            broadcast(
                create_literal_df(
                    batch_orders.sparkSession, cursor_rows, _CURSOR_SCHEMA
                )
            ),
            "batch_date",
        )
        .withColumn("is_loaded", col("order_ts") > col("cursor_before"))
        .drop("cursor_before")
    )
    return flagged, max((after for _, _, after in cursor_rows), default=cursor)


def cursor_history(feed: DataFrame) -> DataFrame:
    """Summarize a cursor-based load per batch: loaded rows, missed updates, missed orders and the resulting cursor."""
    batch_orders = materialize(
        offered_orders(feed.select("order_id", "batch_date", "change_id", "order_ts"))
    )
    flagged, _ = replay_cursor_loads(batch_orders, EPOCH)
    is_loaded = col("is_loaded")
    first_load_date = F.min(when(is_loaded, col("batch_date"))).over(
        Window.partitionBy("order_id")
    )
    return (
        flagged.withColumn(
            "is_known", coalesce(first_load_date < col("batch_date"), lit(False))
        )
        .groupBy("batch_date")
        .agg(
            count("*").alias("offered"),
            count_if(is_loaded).alias("loaded"),
            count_if(~is_loaded & col("is_known")).alias("missed_updates"),
            count_if(~is_loaded & ~col("is_known")).alias("missed_orders"),
            F.max("cursor_after").alias("cursor_after"),
        )
    )


def compute_delivery_delays(feed: DataFrame) -> DataFrame:
    """Count distinct order versions by status and delay in days from order date to batch date.

    `share_within` is the fraction of the status's versions that a lookback window of that many days would capture.
    """
    delay = datediff("batch_date", truncate_to_day("order_ts")).alias("delay_days")
    delay_counts = feed.groupBy("status", delay).agg(
        count_distinct("change_id").alias("versions")
    )
    status_window = Window.partitionBy("status")
    version_count = F.sum("versions")
    return delay_counts.withColumn(
        "share_within",
        version_count.over(status_window.orderBy("delay_days"))
        / version_count.over(status_window),
    )


def build_known_state_history(feed: DataFrame) -> DataFrame:
    """Build the history of known order states, each valid from `batch_date` until `superseded_on` (null if current).

    Out-of-order versions that arrive after a newer one are dropped.
    """
    order_window = Window.partitionBy("order_id").orderBy("batch_date")
    return (
        offered_orders(feed)
        .withColumn("newest_known", F.max("change_id").over(order_window))
        .filter(col("change_id") == col("newest_known"))
        .withColumn("superseded_on", lead("batch_date").over(order_window))
        .drop("newest_known")
    )


def compute_revenue_restatement(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order date's revenue as of that day, one week later, and the end of the feed."""
    versions = feed.select(
        "order_id",
        "batch_date",
        "change_id",
        "status",
        truncate_to_day("order_ts").alias("date"),
    )
    sales = filter_paid_orders(build_known_state_history(versions)).join(
        order_values(lines), "order_id"
    )
    order_value = col("order_value")
    is_current = isnull("superseded_on")

    def sum_revenue_as_of(offset_days: int) -> Column:
        as_of_date = date_add("date", offset_days)
        return sum_or_zero(
            when(
                (col("batch_date") <= as_of_date)
                & (is_current | (col("superseded_on") > as_of_date)),
                order_value,
            )
        )

    return (
        union_by_name([sales, versions.select("date")])
        .groupBy("date")
        .agg(
            sum_revenue_as_of(0).alias("first_revenue"),
            sum_revenue_as_of(7).alias("week_revenue"),
            sum_or_zero(when(is_current, order_value)).alias("final_revenue"),
        )
        .withColumn(
            "restated", (col("final_revenue") - col("first_revenue")).cast(MONEY)
        )
    )
