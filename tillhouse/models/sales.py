"""Joins of orders, order lines and products shared by marts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import line_amount, total
from tillhouse.functions.scatter import deterministic_salt
from tillhouse.operators.joins import hot_keys, many_to_many_join, skew_join
from tillhouse.schemas import (
    DATE,
    ID,
    INTEGER,
    MONEY,
    PAID,
    PRICE,
    TEXT,
    TIME,
    TableSpec,
    cast_to_schema,
    schema,
)

PAID_LINES = TableSpec(
    "paid_lines",
    schema(
        order_id=ID,
        customer_id=ID,
        order_ts=TIME,
        order_month=DATE,
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        qty=INTEGER,
        item_price=PRICE,
        amount=MONEY,
    ),
    partition_by="order_month",
)
# Salt buckets per month, so a month that holds most of the sales is still written by multiple tasks.
PARTITIONS_PER_MONTH = 32


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    """Return paid orders. The status must match exactly: 'PAID' is invalid data and does not count as a sale."""
    return orders.filter(col("status") == PAID)


def order_values(lines: DataFrame, *, counted: bool = False) -> DataFrame:
    """Aggregate lines into an `order_value` per order. Pre-aggregating shrinks the largest table and reduces skew.

    Already aggregated input is returned unchanged, so consumers can share one materialized aggregate. `counted` adds
    each order's `line_count`.
    """
    if "order_value" in lines.columns:
        return lines
    count_exprs = [count("*").alias("line_count")] if counted else []
    return lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("order_value"), *count_exprs
    )


def line_counts(order_totals: DataFrame) -> DataFrame:
    """Select the line count per order ID, including the null ID, from `order_values(..., counted=True)`."""
    return order_totals.select("order_id", "line_count")


def order_category_sums(
    lines: DataFrame, products: DataFrame, *, tasks: int | None = None
) -> DataFrame:
    """Aggregate `units` and `amount` per order and category, dropping lines with unknown products.

    `products` must have one row per product. If `tasks` is set, repartition by order ID into that many partitions so
    downstream windows and joins on it avoid a shuffle. If order IDs are skewed, skip the repartition so the lines are
    partially aggregated before the shuffle.
    """
    categorized = skew_join(
        lines, products.select("product_id", "category"), "product_id"
    )
    if tasks and not hot_keys(lines, "order_id"):
        categorized = categorized.repartition(tasks, "order_id")
    by_category = categorized.groupBy("order_id", "category")
    return by_category.agg(
        F.sum("qty").alias("units"), F.sum(line_amount()).alias("amount")
    )


def paid_orders_with_value(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join paid orders to their `order_value`. Expects one row per order; a left join keeps orders without lines."""
    return filter_paid_orders(orders).join(order_values(lines), "order_id", how)


def revenue_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `revenue` for each `date` with at least one paid line. `orders` must have one row per order."""
    by_day = paid_orders_with_value(orders, lines).groupBy(
        truncate_to_day("order_ts").alias("date")
    )
    return by_day.agg(total("order_value").alias("revenue"))


def lines_of_paid_orders(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the lines of paid orders, enriched with `order_columns`. `orders` must have one row per order."""
    return skew_join(
        lines, filter_paid_orders(orders).select("order_id", *order_columns), "order_id"
    )


def lines_with_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to orders and add each line's `amount`. Duplicate order IDs produce one row per match."""
    return many_to_many_join(lines, orders, "order_id").withColumn(
        "amount", line_amount().cast(MONEY)
    )


def lines_with_orders_and_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join `lines_with_orders` to product names and categories, producing one row per match."""
    product_lookup = products.select(
        "product_id", col("name").alias("product_name"), "category"
    )
    return many_to_many_join(
        lines_with_orders(orders, lines), product_lookup, "product_id", keys_like=lines
    )


def paid_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the denormalized sales table for ad hoc analysis, ready to be written partitioned by month.

    Rebalancing produces files of the advisory partition size. Without it, each task would write a small file per month.
    """
    sales = lines_with_orders_and_products(filter_paid_orders(orders), lines, products)
    salted = sales.withColumns(
        {
            "order_month": truncate_to_month("order_ts"),
            "part": pmod(deterministic_salt(sales), PARTITIONS_PER_MONTH),
        }
    )
    return cast_to_schema(
        salted.hint("rebalance", "order_month", "part"), PAID_LINES.schema
    )
