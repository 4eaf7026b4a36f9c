"""PageRank over the product co-purchase graph, where an edge's weight is the number of baskets with both products.

Scores are computed without building the edges: each product contributes to its baskets and receives the other products'
contributions to them. Each iteration is therefore linear in the number of basket items, regardless of basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    stack,
    xxhash64,
)

from tillhouse.analytics.baskets import Baskets, materialize_baskets
from tillhouse.analytics.pairs import count_pairs, explode_pairs
from tillhouse.operators.grouping import count_occurrences, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_scope


def compute_copurchase_rank(
    orders: DataFrame, lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the degree (`neighbours`) and PageRank `score` of each co-purchased product. Scores sum to 1."""
    with scratch_scope(orders.sparkSession) as materialize_result:
        baskets = materialize_baskets(orders, lines)
        items = materialize(baskets.items())
        # A product's strength (weighted degree) equals the total it receives when every product contributes 1.
        strengths = _sum_contributions(items, items.withColumn("share", lit(1))).toDF(
            "product_id", "pooled", "baskets"
        )
        connected = strengths.select(
            "product_id", "baskets", expr("pooled - baskets AS strength")
        ).filter("strength > 0")
        products = materialize(connected)
        uniform_score = 1 / max(products.count(), 1)

        scores, contribution = products.withColumn("score", lit(uniform_score)), col(
            "score"
        ) / col("strength")
        next_score = (1 - damping) * uniform_score + damping * (
            col("pooled") - col("baskets") * contribution
        )
        for _ in range(iterations):
            contributions = skew_join(
                items,
                scores.select("product_id", contribution.alias("share")),
                "product_id",
            )
            incoming = scores.join(
                _sum_contributions(items, contributions).drop("baskets"), "product_id"
            )
            scores = materialize(
                incoming.select(*products.columns, next_score.alias("score"))
            )
        return materialize_result(
            scores.join(_count_neighbours(baskets), "product_id").select(
                "product_id", "neighbours", "score"
            )
        )


def _sum_contributions(items: DataFrame, contributions: DataFrame) -> DataFrame:
    """Sum the `contributions` to each product's baskets, including its own, and count those baskets."""
    basket_totals = contributions.groupBy("order_id").agg(F.sum("share").alias("pool"))
    by_product = skew_join(items, basket_totals, "order_id").groupBy("product_id")
    return by_product.agg(F.sum("pool").alias("pooled"), count("*").alias("baskets"))


def _count_neighbours(baskets: Baskets) -> DataFrame:
    """Count the distinct other products that each product shares a basket with.

    Products in the same set of long baskets form an equivalence class (`kind`) and have the same neighbours there, so
    long baskets pair classes instead of products. Short baskets add only neighbours whose classes are not yet paired.
    """
    short_edges = _symmetrize_pairs(
        explode_pairs(baskets.short).drop("order_id").distinct()
    ).toDF("product_id", "neighbour")
    if not baskets.has_long:
        return count_occurrences(short_edges, "product_id", name="neighbours")

    basket_set_hash = concat_ws(
        ":", *(bit_xor(xxhash64("order_id", lit(seed))) for seed in range(2))
    )
    classes = materialize(
        baskets.long_items.groupBy("product_id").agg(basket_set_hash.alias("kind"))
    )
    class_items = skew_join(baskets.long_items, classes, "product_id").select(
        "order_id", col("kind").alias("product_id")
    )
    cross_class_edges = _symmetrize_pairs(
        count_pairs(Baskets.of(materialize(class_items.distinct())))
    ).toDF("kind", "other_kind")
    class_edges = materialize(
        cross_class_edges.union(classes.select("kind", "kind").distinct())
    )
    class_sizes = count_occurrences(
        classes, col("kind").alias("other_kind"), name="size"
    )
    class_degrees = (
        skew_join(class_edges, class_sizes, "other_kind")
        .groupBy("kind")
        .agg((F.sum("size") - 1).alias("neighbours"))
    )

    edge_key = concat("kind", lit(" "), "other_kind").alias("meeting")
    neighbour_classes = skew_join(
        materialize(short_edges),
        classes.toDF("neighbour", "other_kind"),
        "neighbour",
        "left",
    )
    counts_by_class = materialize(
        count_occurrences(
            neighbour_classes, "product_id", "other_kind", name="neighbours"
        )
    )
    short_counts = skew_join(counts_by_class, classes, "product_id", "left").select(
        "product_id", "neighbours", edge_key
    )
    partial_counts = [
        skew_join(classes, class_degrees, "kind"),
        skew_join(short_counts, class_edges.select(edge_key), "meeting", "left_anti"),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        stack(lit(2), "product_a", "product_b", "product_b", "product_a")
    )
