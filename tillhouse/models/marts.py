"""The daily, category and customer marts, computed from the staging layer.

Staging does not deduplicate, so an order or product that was loaded twice counts twice; the data tests are there to
catch that. Rather than joining duplicate rows, each mart multiplies by the row count per key, which gives the same
totals and avoids join fan-out on heavily duplicated keys.

The marts deliberately exclude different rows: the daily mart requires an order to have lines, the category mart also
requires a matching product, and the customer mart requires a matching customer but no lines.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.dates import EPOCH, truncate_to_day, timestamp_literal
from tillhouse.functions.money import line_amount, coalesce_zero, total
from tillhouse.models.sales import line_counts, order_values, filter_paid_orders
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import (
    CUSTOMERS_ORDERS,
    SALES_BY_CATEGORY,
    SALES_DAILY,
    TableSpec,
)
from tillhouse.sources.scratch import materialize

ORDER_VALUES = "order_values"
LINE_COUNTS = "line_counts"
PRODUCT_SALES = "product_sales"


def paid_orders_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `order_value` and row count (`copies`) per paid order and `date`, excluding orders without lines."""
    order_days = count_occurrences(
        filter_paid_orders(orders),
        "order_id",
        truncate_to_day("order_ts").alias("date"),
    )
    return order_days.join(order_values(lines), "order_id")


def sales_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count distinct paid orders and sum their revenue per calendar day. Days without a paid line are omitted."""
    return (
        paid_orders_by_day(orders, lines)
        .groupBy("date")
        .agg(
            count("*").alias("total_orders"),
            total(col("order_value") * col("copies")).alias("total_revenue"),
        )
    )


def product_sales(
    orders: DataFrame, lines: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Sum paid `units` and `revenue` per product ID. Aggregating before the product join avoids best-seller skew.

    Already aggregated input is returned unchanged, as in `order_values`. Pass materialized `line_counts` as
    `counts` so the join does not have to scan for hot keys.
    """
    if "revenue" in lines.columns:
        return lines
    copies = col("copies")
    return (
        skew_join(
            lines,
            count_occurrences(filter_paid_orders(orders), "order_id"),
            "order_id",
            key_counts=counts,
        )
        .groupBy("product_id")
        .agg(
            F.sum(col("qty") * copies).alias("units"),
            total(line_amount() * copies).alias("revenue"),
        )
    )


def sales_by_category(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sum paid units and revenue per category. Categories without a paid line are omitted."""
    return category_totals(product_sales(orders, lines, counts), products)


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up the output of `product_sales` into the category mart."""
    product_categories = count_occurrences(products, "product_id", "category")
    return (
        skew_join(product_categories, sales, "product_id", keys_like=products)
        .groupBy("category")
        .agg(
            F.sum(col("units") * col("copies")).alias("total_qty_sold"),
            total(col("revenue") * col("copies")).alias("total_revenue"),
        )
    )


def customer_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute order count, spend, and first and last order timestamps per customer ID from paid orders.

    Orders without lines are counted, and a customer with only such orders has a null spend.
    """
    paid_orders = filter_paid_orders(orders).filter(col("customer_id").isNotNull())
    customer_orders = paid_orders.groupBy("order_id", "customer_id").agg(
        count("*").alias("copies"),
        F.min("order_ts").alias("earliest"),
        F.max("order_ts").alias("latest"),
    )
    return (
        skew_join(
            customer_orders,
            order_values(lines),
            "order_id",
            "left",
            keys_like=paid_orders,
        )
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("total_orders"),
            total(col("order_value") * col("copies")).alias("total_spend"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
        )
    )


def fill_default_metrics(customers: DataFrame) -> DataFrame:
    """Fill null `customer_metrics` with 0 or 1970-01-01, so dashboards can sum and sort without null handling."""
    return customers.withColumns(
        {
            "total_orders": coalesce("total_orders", lit(0)),
            "total_spend": coalesce_zero("total_spend"),
            "first_order_date": coalesce("first_order_date", timestamp_literal(EPOCH)),
            "last_order_date": coalesce("last_order_date", timestamp_literal(EPOCH)),
        }
    )


def customers_orders(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    *,
    fill_defaults: bool = True
) -> DataFrame:
    """Return every customer's name, email, paid order count, spend, and first and last paid order timestamps.

    Pass `fill_defaults=False` to leave missing metrics as null.
    """
    contacts = customers.select("customer_id", "full_name", "email")
    joined_df = skew_join(
        contacts, customer_metrics(orders, lines), "customer_id", "left"
    )
    return fill_default_metrics(joined_df) if fill_defaults else joined_df


@dataclass(frozen=True)
class Mart:
    """A mart definition: its table spec, transformation function, input staging models and revenue column."""

    spec: TableSpec
    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    revenue: str

    def compute(self, staging: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the mart from staging models keyed by name. Per-order and per-product aggregates are optional."""
        lines = staging["stg_order_items"]
        inputs = {
            ORDER_VALUES: lines,
            LINE_COUNTS: None,
            PRODUCT_SALES: lines,
            **staging,
        }
        return self.function(*(inputs[name] for name in self.inputs))


def with_order_values(staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `staging` plus materialized order totals and line counts, so the marts do not each recompute them."""
    order_totals = materialize(order_values(staging["stg_order_items"], counted=True))
    return {
        **staging,
        ORDER_VALUES: order_totals,
        LINE_COUNTS: line_counts(order_totals),
    }


MARTS = (
    Mart(SALES_DAILY, sales_daily, ("stg_orders", ORDER_VALUES), "total_revenue"),
    Mart(
        SALES_BY_CATEGORY,
        sales_by_category,
        ("stg_orders", PRODUCT_SALES, "stg_products", LINE_COUNTS),
        "total_revenue",
    ),
    Mart(
        CUSTOMERS_ORDERS,
        customers_orders,
        ("stg_customers", "stg_orders", ORDER_VALUES),
        "total_spend",
    ),
)
