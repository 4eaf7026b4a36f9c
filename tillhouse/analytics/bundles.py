"""Frequent itemset mining: product sets of any size that are often bought in the same order.

A frequent itemset is the union of two smaller frequent itemsets that differ only in their last product. Each iteration
is therefore a frequent-pair search in which the previous itemsets act as products, and an order's itemsets with a
common prefix form a basket. Unlike FP-growth, this never builds a product's conditional FP-tree in one task's memory.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    try_divide,
)

from tillhouse.analytics.baskets import Baskets, materialize_baskets
from tillhouse.analytics.pairs import find_frequent_pairs, explode_pairs
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import many_to_many_join, skew_join
from tillhouse.sources.scratch import materialize, scratch_scope


def find_frequent_itemsets(
    orders: DataFrame,
    lines: DataFrame,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products in at least `min_orders` baskets and `min_share` of all baskets."""
    with scratch_scope(orders.sparkSession) as retain:
        baskets, itemset_dfs = materialize_baskets(orders, lines), []
        basket_count = baskets.count()
        min_support_count = max(min_orders, math.ceil(basket_count * min_share))
        while True:
            pairs = retain(
                find_frequent_pairs(
                    baskets, min_support_count, set_aside=min_orders - 1
                )
            )
            itemset_dfs.append(
                pairs.select(
                    _itemset_union().alias("members"),
                    col("pair_orders").alias("total_orders"),
                )
            )
            if pairs.isEmpty():
                break
            baskets = _prune_baskets(baskets, pairs)
    product_ids = sort_array(split("members", ",").cast("array<long>"))
    return union_by_name(itemset_dfs).select(
        array_join(product_ids.cast("array<string>"), ",").alias("product_ids"),
        size(product_ids).alias("set_size"),
        "total_orders",
        try_divide("total_orders", lit(basket_count)).alias("support"),
    )


def _prune_baskets(baskets: Baskets, pairs: DataFrame) -> Baskets:
    """Build the next iteration's baskets. Long baskets are joined to the frequent pairs to avoid enumerating all pairs."""
    candidates = explode_pairs(baskets.short).withColumn("product_id", _itemset_union())
    matched_dfs = [
        skew_join(
            candidates,
            pairs.select(_itemset_union().alias("product_id")),
            "product_id",
            "left_semi",
        )
    ]
    if baskets.has_long:
        items_a, items_b = (
            baskets.long_items.withColumnRenamed("product_id", f"product_{suffix}")
            for suffix in "ab"
        )
        long_pairs = many_to_many_join(items_a, pairs, "product_a").join(
            items_b, ["order_id", "product_b"], "left_semi"
        )
        matched_dfs.append(long_pairs.withColumn("product_id", _itemset_union()))
    basket_key = _extend_itemset("order_id", "product_a").alias("order_id")
    return Baskets.of(
        materialize(union_by_name(matched_dfs).select(basket_key, "product_id"))
    )


def _itemset_union() -> Column:
    return _extend_itemset("product_a", "product_b")


def _extend_itemset(prefix_col: str, extension_col: str) -> Column:
    return concat_ws(
        ",", prefix_col, substring_index(col(extension_col).cast("string"), ",", -1)
    )
