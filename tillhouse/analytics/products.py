"""Product revenue rankings, ABC classification and price realization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number, when

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import line_amount, coalesce_zero, total, sum_or_zero
from tillhouse.models.sales import lines_of_paid_orders
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import (
    with_cumulative_counts,
    with_exclusive_prefix_sums,
)
from tillhouse.schemas import MONEY
from tillhouse.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def get_top_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by paid revenue for each month and category, breaking ties by lowest id."""
    monthly_sales = (
        lines_of_paid_orders(
            orders.withColumn("order_month", truncate_to_month("order_ts")),
            lines,
            "order_month",
        )
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("qty").alias("total_qty_sold"),
            total(line_amount()).alias("total_revenue"),
        )
    )
    # Spark applies the group limit per task before the window shuffle, so large categories do not cause skew.
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        desc("total_revenue"), "product_id"
    )
    ranked = monthly_sales.join(products, "product_id").select(
        "order_month",
        "category",
        row_number().over(rank_window).alias("list_position"),
        "product_id",
        col("name").alias("product_name"),
        "total_qty_sold",
        "total_revenue",
    )
    return ranked.filter(col("list_position") <= top_n)


def assign_abc_classes(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank all products, including unsold ones, by paid revenue and assign ABC classes by preceding cumulative revenue."""
    paid_revenue = (
        lines_of_paid_orders(orders, lines)
        .groupBy("product_id")
        .agg(total(line_amount()).alias("revenue"))
    )
    product_revenue = materialize(
        products.join(paid_revenue, "product_id", "left").select(
            "product_id", coalesce_zero("revenue").alias("total_revenue")
        )
    )
    grand_total = lit(product_revenue.agg(sum_or_zero("total_revenue")).first()[0])
    ranked = with_exclusive_prefix_sums(
        product_revenue,
        [desc("total_revenue"), "product_id"],
        better=lit(1),
        revenue_before=col("total_revenue"),
    )
    revenue_before = col("revenue_before")
    class_exprs = (
        when(revenue_before * 100 < grand_total * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        (col("better") + 1).alias("list_position"),
        "revenue_before",
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("revenue_class"),
    )


def price_realization(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each sold product's revenue, value at list price, line counts below and above list, and median price.

    The exact lower median is computed from a histogram, so even a best seller has only one row per price.
    """
    by_price = lines_of_paid_orders(orders, lines).groupBy("product_id", "item_price")
    histogram = materialize(
        by_price.agg(count("*").alias("copies"), F.sum("qty").alias("qty"))
    )
    cumulative_counts = with_cumulative_counts(histogram, "product_id", "item_price")
    item_price = col("item_price")
    list_price = col("list_price")
    return (
        skew_join(
            cumulative_counts,
            products.withColumnRenamed("price", "list_price"),
            "product_id",
            keys_like=histogram,
        )
        .groupBy("product_id", "list_price")
        .agg(
            total(line_amount()).alias("total_revenue"),
            (F.sum("qty") * list_price).cast(MONEY).alias("list_value"),
            F.sum(when(item_price < list_price, col("copies")).otherwise(0)).alias(
                "lines_below"
            ),
            F.sum(when(item_price > list_price, col("copies")).otherwise(0)).alias(
                "lines_above"
            ),
            F.min(when(2 * col("reached") >= col("group_size"), item_price)).alias(
                "median_price"
            ),
        )
    )
