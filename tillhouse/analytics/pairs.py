"""Co-occurrence counts and lift for pairs of products bought together."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.analytics.baskets import (
    TILE_PRODUCTS,
    Baskets,
    collect_products,
    materialize_baskets,
)
from tillhouse.operators.grouping import count_occurrences, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizes import estimate_num_partitions
from tillhouse.sources.scratch import materialize, scratch_scope

_PAIR_COLUMNS = ["product_a", "product_b"]


def compute_pair_lift(
    orders: DataFrame, lines: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Compute lift for the product pairs that appear together in at least `min_orders` baskets."""
    with scratch_scope(orders.sparkSession) as materialize_result:
        baskets = materialize_baskets(orders, lines)
        total_orders = baskets.count()
        product_counts = materialize_result(
            count_occurrences(baskets.items(), "product_id", name="orders")
        )
        pairs = materialize_result(
            find_frequent_pairs(baskets, min_orders, set_aside=min_orders - 1)
        )
    lift = (
        col("pair_orders")
        * float(total_orders)
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return join_pair_products(pairs, product_counts).select(
        *_PAIR_COLUMNS, "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def find_frequent_pairs(
    baskets: Baskets, min_support: int, set_aside: int
) -> DataFrame:
    """Return the `count_pairs` rows with at least `min_support` baskets, without exploding the largest baskets.

    Each product is excluded from its `set_aside` largest long baskets. `set_aside` must be less than `min_support`, so
    both products of a frequent pair remain in their smallest shared basket, which generates the pair as a candidate.
    Candidates are then checked against the baskets that either product was excluded from.
    """
    if not baskets.has_long:
        return count_pairs(baskets).filter(col("pair_orders") >= min_support)
    frequent_products = (
        count_occurrences(baskets.items(), "product_id")
        .filter(col("copies") >= min_support)
        .select("product_id")
    )
    items = materialize(
        skew_join(baskets.long_items, frequent_products, "product_id", "left_semi")
    )
    excluded_baskets = materialize(_largest_baskets(items, set_aside))
    is_excluded = array_contains("largest", col("order_id")).eqNullSafe(True)
    remaining_items = materialize(
        skew_join(items, excluded_baskets, "product_id", "left")
        .filter(~is_excluded)
        .drop("largest")
    )

    # Prune pairs that cannot reach `min_support` even after adding back the excluded baskets.
    partial_counts = count_pairs(replace(baskets, long_items=remaining_items)).filter(
        col("pair_orders") >= min_support - set_aside
    )
    both_have_exclusions = isnotnull("largest_a") & isnotnull("largest_b")
    enriched = join_pair_products(
        partial_counts, excluded_baskets, keys_like=baskets.items()
    )
    candidates = materialize(
        enriched.filter(both_have_exclusions | (col("pair_orders") >= min_support))
    )
    probes = candidates.withColumn(
        "order_id", explode(array_union("largest_a", "largest_b"))
    )
    probe_product = when(
        array_contains("largest_a", col("order_id")), col("product_b")
    ).otherwise(col("product_a"))
    matches = probes.withColumn("product_id", probe_product).join(
        items, ["order_id", "product_id"], "left_semi"
    )
    by_pair = union_by_name(
        [candidates, matches.withColumn("pair_orders", lit(1))]
    ).groupBy(_PAIR_COLUMNS)
    return by_pair.agg(F.sum("pair_orders").alias("pair_orders")).filter(
        col("pair_orders") >= min_support
    )


def count_pairs(baskets: Baskets) -> DataFrame:
    """Count the baskets that contain each pair `product_a` < `product_b`, as `pair_orders`.

    Long baskets are split into tiles of roughly the size of a short basket. No row holds more than two tiles, and
    each basket's tiles are distributed across the cluster.
    """
    pair_dfs = [explode_pairs(baskets.short)]
    basket_sizes = count_occurrences(baskets.long_items, "order_id", name="size")
    if (
        estimated_long_pairs := baskets.has_long
        and basket_sizes.agg(F.sum(col("size") ** 2 / 2)).first()[0]
    ):
        num_partitions = estimate_num_partitions(
            basket_sizes.sparkSession, estimated_long_pairs
        )
        tiles = _split_into_tiles(baskets.long_items, basket_sizes, num_partitions)
        pair_dfs += [explode_pairs(tiles), _cross_tile_pairs(tiles, num_partitions)]
    return count_occurrences(
        union_by_name(pair_dfs), *_PAIR_COLUMNS, name="pair_orders"
    )


def explode_pairs(rows: DataFrame) -> DataFrame:
    """Explode each sorted `products` array into one row per product pair, keeping `order_id`."""
    exploded = rows.select(
        "order_id", "products", posexplode("products").alias("place", "product_a")
    )
    subsequent_products = F.slice("products", col("place") + 2, size("products"))
    return exploded.select(
        "order_id", "product_a", explode(subsequent_products).alias("product_b")
    )


def join_pair_products(
    pairs: DataFrame, products: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join `products` to both sides of each pair, suffixing the columns with _a and _b.

    Unless `pairs` is materialized, pass a DataFrame with the same hot `product_id` keys as `keys_like`.
    """
    enriched = pairs
    for side in "ab":
        rename_map = {name: f"{name}_{side}" for name in products.columns} | {
            "product_id": f"product_{side}"
        }
        hot_key_source = (
            pairs if keys_like is None else keys_like.withColumnsRenamed(rename_map)
        )
        enriched = skew_join(
            enriched,
            products.withColumnsRenamed(rename_map),
            f"product_{side}",
            "left",
            keys_like=hot_key_source,
        )
    return enriched


def _largest_baskets(items: DataFrame, top_n: int) -> DataFrame:
    """Collect each product's `top_n` largest baskets. Spark applies the limit per task before the window shuffle."""
    items_with_size = skew_join(
        items, count_occurrences(items, "order_id", name="size"), "order_id"
    )
    size_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    )
    top_baskets = items_with_size.withColumn("place", size_rank).filter(
        col("place") <= top_n
    )
    return top_baskets.groupBy("product_id").agg(
        collect_list("order_id").alias("largest")
    )


def _split_into_tiles(
    items: DataFrame, basket_sizes: DataFrame, tasks: int
) -> DataFrame:
    """Hash-partition each basket's products into tiles of roughly `TILE_PRODUCTS` products."""
    tile_counts = basket_sizes.select(
        "order_id", ceil(col("size") / TILE_PRODUCTS).alias("tiles")
    )
    tiled_items = skew_join(items, tile_counts, "order_id").withColumn(
        "tile", pmod(xxhash64("product_id"), "tiles")
    )
    return collect_products(
        tiled_items.repartition(tasks, "order_id", "tile"), "order_id", "tiles", "tile"
    )


def _cross_tile_pairs(tiles: DataFrame, tasks: int) -> DataFrame:
    """Pair each tile with every other tile in its basket and emit the product pairs that span the two."""
    replicated = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    tile_pair_key = ["order_id", least("tile", "partner"), greatest("tile", "partner")]
    tile_pairs = (
        replicated.filter(col("tile") != col("partner"))
        .repartition(tasks, *tile_pair_key)
        .groupBy(*tile_pair_key)
        .agg(collect_list("products").alias("sides"))
    )
    return (
        tile_pairs.select("sides", explode(get("sides", 0)).alias("one"))
        .select("one", explode(get("sides", 1)).alias("other"))
        .select(
            least("one", "other").alias("product_a"),
            greatest("one", "other").alias("product_b"),
        )
    )
