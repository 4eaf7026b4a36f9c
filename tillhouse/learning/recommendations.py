"""Recommend products that a buyer has not purchased yet.

Buyers are clustered by label propagation over all purchases, with the cluster label stored in `circle`. Each product
starts in its own cluster. Buyers and products are then alternately assigned to the cluster with the highest total
weight among their purchases. Weights increase with purchase count and decrease with product popularity (TF-IDF). A
product's score is the number of buyers in the cluster who purchased it, smoothed by its global popularity.

The cost is linear in the number of purchases. Buyers are never cross joined with each other or with the catalogue, yet
the results are exact: for a buyer who has purchased n products, the best recommendations lie within the first
n + `top_n` entries of the cluster and global rankings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from tillhouse.functions.dates import timestamp_literal
from tillhouse.models.sales import lines_of_paid_orders
from tillhouse.operators.grouping import count_occurrences, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.sizes import is_small, estimate_num_partitions
from tillhouse.sources.scratch import materialize, scratch_scope

# Scores are smoothed with a prior worth this many average buyers, to reduce noise in small clusters.
PRIOR_BUYERS = 10
# Weights are scaled to fixed-point integers, so their sums do not depend on summation order.
WEIGHT_SCALE = 1_000_000
# Candidates are generated in chunks of this size, to spread a hot key such as a guest account across tasks.
RUN_LENGTH = 1_000


def recommend(
    orders: DataFrame,
    lines: DataFrame,
    cutoff: date,
    top_n: int = 10,
    iterations: int = 3,
) -> DataFrame:
    """Return each buyer's `top_n` unpurchased products, considering only buyers and sales before `cutoff`."""
    history = orders.filter(col("order_ts") < timestamp_literal(cutoff))
    sales = lines_of_paid_orders(
        history, lines.select("order_id", "product_id"), "customer_id"
    )
    with scratch_scope(orders.sparkSession) as keep_result:
        purchases = materialize(
            count_occurrences(sales, "customer_id", "product_id", name="times")
        )
        buyers = materialize(count_occurrences(purchases, "customer_id", name="owned"))
        buyer_share = count("*") / max(buyers.count(), 1)
        popularity = materialize(
            purchases.groupBy("product_id").agg(buyer_share.alias("score"))
        )

        clusters = _cluster_buyers(
            _with_purchase_weights(purchases, popularity), iterations
        )
        rankings = _build_ranked_lists(purchases, clusters, popularity)

        clustered_buyers = buyers.join(clusters, "customer_id")
        # Spark's size estimate ignores explode, so hint a sort-merge join to avoid broadcasting the exploded entries.
        hinted_rankings = rankings if is_small(rankings) else rankings.hint("merge")
        scored = skew_join(
            _select_candidate_entries(clustered_buyers, rankings, top_n),
            hinted_rankings,
            "entry",
        )
        candidates = (
            union_by_name([scored, purchases])
            .groupBy("customer_id", "product_id")
            .agg(F.max("score").alias("score"), F.max("times").alias("times"))
            .filter(isnull("times"))
        )
        return keep_result(_top_n_per_buyer(candidates, col("score"), top_n))


def _top_n_per_buyer(products: DataFrame, score: Column, top_n: int) -> DataFrame:
    """Return each buyer's `top_n` products. Spark applies the limit per task before the shuffle, which avoids skew."""
    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    )
    ranked = products.select(
        "customer_id", position.alias("list_position"), "product_id"
    )
    return ranked.filter(col("list_position") <= top_n)


def _with_purchase_weights(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add a TF-IDF `weight` to each purchase, L2-normalized per buyer so that a guest account cannot dominate."""
    tf_idf = (col("times") * -log("score")).alias("merit")
    raw_weights = materialize(
        skew_join(purchases, popularity, "product_id").select(
            "customer_id", "product_id", tf_idf
        )
    )
    norms = raw_weights.groupBy("customer_id").agg(
        sqrt(F.sum(col("merit") ** 2)).cast("float").alias("norm")
    )
    weight = coalesce(
        try_divide(WEIGHT_SCALE * col("merit"), col("norm")).cast("long"), lit(0)
    )
    with_norms = skew_join(raw_weights, norms, "customer_id")
    return materialize(
        with_norms.select("customer_id", "product_id", weight.alias("weight"))
    )


def _cluster_buyers(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each buyer a cluster (`circle`) by label propagation over weighted buyer-product edges."""

    def assign_clusters(votes: DataFrame, id_col: str) -> DataFrame:
        totals = votes.groupBy(id_col, "circle").agg(F.sum("weight").alias("weight"))
        return materialize(
            totals.groupBy(id_col).agg(
                max_by("circle", struct("weight", "circle")).alias("circle")
            )
        )

    buyer_clusters = assign_clusters(
        edges.withColumn("circle", col("product_id")), "customer_id"
    )
    for _ in range(iterations):
        product_clusters = assign_clusters(
            skew_join(edges, buyer_clusters, "customer_id"), "product_id"
        )
        buyer_clusters = assign_clusters(
            skew_join(edges, product_clusters, "product_id"), "customer_id"
        )
    return buyer_clusters


def _build_ranked_lists(
    purchases: DataFrame, clusters: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products by descending score per cluster and globally (null `circle`), numbering all rows by `entry`."""
    priors = popularity.withColumn("score", PRIOR_BUYERS * col("score"))
    counts = count_occurrences(
        skew_join(purchases, clusters, "customer_id"),
        "circle",
        "product_id",
        name="buying",
    )
    with_priors = skew_join(counts, priors, "product_id", keys_like=purchases)
    scored = union_by_name(
        [
            with_priors.select("circle", "product_id", expr("buying + score AS score")),
            priors,
        ]
    )
    return materialize(
        with_row_number(
            materialize(scored), ["circle", desc("score"), "product_id"], "entry"
        )
    )


def _select_candidate_entries(
    buyers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Pair each `customer_id` with every `entry` in the cluster and global rankings that could reach their `top_n`."""
    cluster_bounds = rankings.groupBy("circle").agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    global_bounds = buyers.withColumns(
        {"first": lit(1), "last": lit(rankings.filter(isnull("circle")).count())}
    )
    last_needed = least("last", col("first") + col("owned") + top_n - 1)
    chunks = union_by_name(
        [global_bounds, skew_join(buyers, cluster_bounds, "circle")]
    ).select(
        "customer_id",
        last_needed.alias("last"),
        explode(sequence("first", last_needed, lit(RUN_LENGTH))).alias("start"),
    )
    chunk_entries = sequence("start", least("last", col("start") + RUN_LENGTH - 1))
    max_entries = buyers.agg(F.sum(2 * (col("owned") + top_n))).first()[0] or 0
    repartitioned = chunks.repartition(
        estimate_num_partitions(chunks.sparkSession, max_entries),
        "customer_id",
        "start",
    )
    return repartitioned.select("customer_id", explode(chunk_entries).alias("entry"))
