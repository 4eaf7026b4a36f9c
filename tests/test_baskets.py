"""Compare basket analysis with brute-force results, using tiles small enough to exercise every basket code path."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import assert_rows_equal, create_df
from tillhouse.analytics import baskets, bundles, centrality, pairs
from tillhouse.schemas import ORDER_ITEMS, ORDERS

_rng = random.Random(5)
CATALOGUE = [-3, 0, 2**40, *range(5, 20)]
BASKETS = [
    sorted(_rng.sample(CATALOGUE, size)) for size in [1, 2, 3, 4] * 10 + [5, 9, 11] * 4
] + [[99], [5, 98]]


@pytest.fixture(autouse=True)
def tiny_tiles(monkeypatch):
    for module in (baskets, pairs):
        monkeypatch.setattr(module, "TILE_PRODUCTS", 4)


@pytest.fixture
def sales(spark):
    """Return orders and items: a paid order per basket, some with duplicate items, and a cancelled full-catalogue order."""
    orders = [
        (order_id, 1, "2024-03-01", "paid") for order_id in range(len(BASKETS))
    ] + [(-1, 1, "2024-03-01", "cancelled")]
    order_baskets = [
        *enumerate(BASKETS),
        *list(enumerate(BASKETS))[::3],
        (-1, CATALOGUE),
    ]
    order_items = [
        (order_id, product_id, 1, "1.00")
        for order_id, basket in order_baskets
        for product_id in basket
    ]
    return create_df(spark, ORDERS, orders), create_df(spark, ORDER_ITEMS, order_items)


def count_itemsets(size):
    return Counter(
        itemset for basket in BASKETS for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_lift_matches_brute_force(sales, min_orders):
    item_counts = count_itemsets(1)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a,],
            item_counts[b,],
            pair_count * len(BASKETS) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), pair_count in count_itemsets(2).items()
        if pair_count >= min_orders
    ]
    assert_rows_equal(pairs.compute_pair_lift(*sales, min_orders), expected)


def test_frequent_itemsets_of_all_sizes_match_brute_force(sales):
    expected = [
        (",".join(map(str, itemset)), size, order_count, order_count / len(BASKETS))
        for size in range(2, 12)
        for itemset, order_count in count_itemsets(size).items()
        if order_count >= len(BASKETS) / 15
    ]
    assert max(size for _, size, _, _ in expected) > 3
    assert_rows_equal(
        bundles.find_frequent_itemsets(*sales, min_orders=2, min_share=Fraction(1, 15)),
        expected,
    )


def test_copurchase_rank_matches_reference_pagerank(sales):
    weights = defaultdict(Counter)
    for basket in BASKETS:
        for product, neighbour in permutations(basket, 2):
            weights[product][neighbour] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(10):
        shares = {
            product: score / weights[product].total()
            for product, score in scores.items()
        }
        contributions = {
            product: sum(
                weight * shares[other] for other, weight in weights[product].items()
            )
            for product in weights
        }
        scores = {
            product: 0.15 / len(weights) + 0.85 * contributions[product]
            for product in weights
        }

    ranked = centrality.compute_copurchase_rank(*sales).collect()
    assert {row.product_id: row.neighbours for row in ranked} == {
        key: len(edges) for key, edges in weights.items()
    }
    assert {row.product_id: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-9
    )


def test_large_basket_does_not_materialize_all_pairs(spark):
    orders_df = create_df(
        spark, ORDERS, [(order_id, 1, "2024-03-01", "paid") for order_id in range(3)]
    )
    large_basket_df = spark.range(100_000).select(
        lit(0).alias("order_id"), col("id").alias("product_id")
    )
    small_baskets_df = create_df(
        spark,
        ORDER_ITEMS,
        [
            (order_id, product_id, 1, "1.00")
            for order_id in (1, 2)
            for product_id in (7, 8)
        ],
    )
    items_df = large_basket_df.union(small_baskets_df.select("order_id", "product_id"))

    assert_rows_equal(
        pairs.compute_pair_lift(orders_df, items_df), [(7, 8, 3, 3, 3, 1.0)]
    )
    assert_rows_equal(
        bundles.find_frequent_itemsets(orders_df, items_df, min_orders=2),
        [("7,8", 2, 3, 1.0)],
    )
    ranks_by_degree = centrality.compute_copurchase_rank(
        orders_df, items_df, iterations=1
    ).groupBy("neighbours")
    assert_rows_equal(
        ranks_by_degree.agg(count("*"), F.round(F.sum("score"), 9)),
        [(99_999, 100_000, 1.0)],
    )


def test_multiple_large_baskets_do_not_materialize_all_pairs(spark):
    orders_df = create_df(
        spark, ORDERS, [(order_id, 1, "2024-03-01", "paid") for order_id in range(20)]
    )
    items_df = spark.range(2_000_000).select(
        (col("id") % 20).alias("order_id"), col("id").alias("product_id")
    )

    assert pairs.compute_pair_lift(orders_df, items_df).isEmpty()
    assert bundles.find_frequent_itemsets(orders_df, items_df).isEmpty()
    ranks_by_degree = centrality.compute_copurchase_rank(
        orders_df, items_df, iterations=1
    ).groupBy("neighbours")
    assert_rows_equal(
        ranks_by_degree.agg(count("*"), F.round(F.sum("score"), 9)),
        [(99_999, 2_000_000, 1.0)],
    )
