"""Metrics computed from compact data summaries: sketches and histograms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnotnull, lit, when

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group_key,
)
from tillhouse.models.sales import filter_paid_orders, paid_orders_with_value
from tillhouse.operators.calendar import explode_lags
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.ordering import with_cumulative_counts
from tillhouse.schemas import MONEY
from tillhouse.sources.scratch import materialize

BUYER_WINDOW_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Using COUNTERS_PER_SHARE / min_share counters keeps the estimation error below a tenth of min_share.
COUNTERS_PER_SHARE = 45
# Maximum size supported by Spark's frequent-items sketch.
MAX_COUNTERS = 1_000_000


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Return the paid row count and approximate trailing 1-, 7- and 30-day distinct buyers for each day with sales.

    `orders` may be raw. A single scan builds daily sketches, which are merged for each rolling window.
    """
    daily_sketches = (
        filter_paid_orders(orders)
        .filter(isnotnull("customer_id") & isnotnull("order_ts"))
        .groupBy(truncate_to_day("order_ts").alias("date"))
        .agg(count("*").alias("rows"), distinct_sketch("customer_id").alias("buyers"))
    )
    lag = col("lag")
    rolling_estimates = (
        distinct_estimate(when(lag < days, col("buyers"))).alias(f"buyers_{days}d")
        for days in BUYER_WINDOW_DAYS
    )
    return (
        explode_lags(daily_sketches, range(max(BUYER_WINDOW_DAYS)))
        .groupBy("date")
        .agg(F.sum(when(lag == 0, col("rows"))).alias("paid_rows"), *rolling_estimates)
        .filter(isnotnull("paid_rows"))
    )


def compute_order_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the monthly count and the median and upper percentile values of paid orders that have lines.

    Uses a histogram, as there are far fewer distinct amounts than orders. Each quantile is exact and is the value of
    an actual order. A sketch would store doubles, which lose cent precision for large amounts.
    """
    paid_orders = paid_orders_with_value(orders, lines)
    month = truncate_to_month("order_ts").alias("order_month")
    value = col("order_value").cast(MONEY).alias("value")
    histogram = with_cumulative_counts(
        materialize(count_occurrences(paid_orders, month, value)),
        "order_month",
        "value",
    )
    cumulative_share = col("reached") / col("group_size")
    quantiles = (
        F.min(when(cumulative_share >= quantile, col("value"))).alias(name)
        for name, quantile in QUANTILES.items()
    )
    return histogram.groupBy("order_month").agg(
        F.sum("copies").alias("total_orders"), *quantiles
    )


def find_heavy_hitter_products(
    lines: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find products estimated to appear on more than `min_share` of `lines` in a single pass. `lines` may be raw.

    The sketch is sized for `min_share`, so the default reports every product above 0.5% and none below 0.4%. Raises
    `ValueError` if `min_share` exceeds 1 or is too small for the largest supported sketch.
    """
    if not COUNTERS_PER_SHARE / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"a sketch finds shares from {COUNTERS_PER_SHARE / MAX_COUNTERS} to 1; count smaller ones"
        )
    num_counters = round(COUNTERS_PER_SHARE / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketches = (
        lines.filter(isnotnull("product_id"))
        .groupBy(merge_group_key())
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
    )
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})")).alias(
        "product_id", "estimated_lines"
    )
    return merged.select(top_k, "total_lines").filter(
        col("estimated_lines") > col("total_lines") * min_share
    )
