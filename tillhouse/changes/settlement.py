"""Settlement metrics based on when the order feed shows orders as opened, paid and cancelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from tillhouse.functions.dates import truncate_to_day
from tillhouse.schemas import CANCELLED, NEW, PAID

SECONDS_PER_HOUR = 3600


def first_status_time(*statuses: str) -> Column:
    """Aggregate the earliest time an order had any of `statuses`, regardless of duplicates and arrival order."""
    return F.min(when(col("status").isin(*statuses), col("changed_at")))


def compute_daily_settlement(feed: DataFrame) -> DataFrame:
    """Aggregate order outcomes and mean time to payment by opening date.

    An order that was both paid and cancelled counts as paid, cancelled and refunded. Orders with no opening event in
    the feed are excluded.
    """
    timelines = feed.groupBy("order_id").agg(
        first_status_time(NEW).alias("opened_at"),
        first_status_time(PAID).alias("paid_at"),
        first_status_time(CANCELLED).alias("cancelled_at"),
    )
    was_paid = isnotnull("paid_at")
    was_cancelled = isnotnull("cancelled_at")
    seconds_to_pay = (col("paid_at") - col("opened_at")).cast("long")
    return (
        timelines.filter(isnotnull("opened_at"))
        .groupBy(truncate_to_day("opened_at").alias("date"))
        .agg(
            count("*").alias("opened_orders"),
            count_if(was_paid).alias("paid_orders"),
            count_if(was_cancelled).alias("cancelled_orders"),
            count_if(was_paid & was_cancelled).alias("refunded_orders"),
            count_if(~was_paid & ~was_cancelled).alias("open_orders"),
            (avg(seconds_to_pay) / SECONDS_PER_HOUR).alias("mean_hours_to_pay"),
        )
    )
