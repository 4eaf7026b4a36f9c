"""Market baskets: the set of distinct products in each paid order.

The number of product pairs is quadratic in basket size, so the storage layout depends on size.

- A *short* basket has at most `TILE_PRODUCTS` lines. It is stored as one row, so pair generation per row is bounded.
- A *long* basket is stored as one row per product, so it can be distributed across any number of tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array

from tillhouse.models.sales import lines_of_paid_orders
from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.keys import KeySet
from tillhouse.sources.scratch import materialize

TILE_PRODUCTS = 256


@dataclass(frozen=True)
class Baskets:
    """Order baskets split by size.

    `short` has a sorted `products` array per `order_id`; `long_items` has one row per `order_id` and `product_id`.
    """

    short: DataFrame
    long_items: DataFrame
    has_long: bool

    @classmethod
    def of(cls, items: DataFrame) -> "Baskets":
        """Build and materialize baskets from (`order_id`, `product_id`) rows.

        `items` must already be materialized and may contain duplicates. Rows are counted per order first, so that a
        long basket is never collected into a single row.
        """
        line_counts = count_occurrences(items, "order_id", name="length")
        long_order_ids = KeySet(
            materialize(line_counts.filter(col("length") > TILE_PRODUCTS)), "order_id"
        )
        short_baskets = materialize(
            collect_products(long_order_ids.others(items), "order_id")
        )
        if long_order_ids.is_empty:
            return cls(short_baskets, items.filter(lit(False)), has_long=False)
        return cls(
            short_baskets,
            materialize(long_order_ids.matching(items).distinct()),
            has_long=True,
        )

    def items(self) -> DataFrame:
        """Return one row per `order_id` and `product_id` across both short and long baskets."""
        return self.short.select(
            "order_id", explode("products").alias("product_id")
        ).unionByName(self.long_items)

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self.short.select("order_id")
            .union(self.long_items.select("order_id").distinct())
            .count()
        )


def materialize_baskets(orders: DataFrame, lines: DataFrame) -> Baskets:
    """Build and materialize the baskets of all paid orders."""
    return Baskets.of(
        materialize(
            lines_of_paid_orders(orders, lines.select("order_id", "product_id"))
        )
    )


def collect_products(items: DataFrame, *group_cols: str) -> DataFrame:
    """Collect a sorted array of distinct `products` per group. The caller must ensure that group sizes are bounded."""
    return items.groupBy(*group_cols).agg(
        sort_array(collect_set("product_id")).alias("products")
    )
