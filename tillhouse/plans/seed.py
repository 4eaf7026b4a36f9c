"""Seed an empty shop with consistent synthetic data of any size.

Every value is a deterministic function of the seed and the row ID. The tables are therefore mutually consistent
without joins, reproducible on any cluster, and can be generated with any number of partitions.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, explode, lit, sequence

from tillhouse.functions.draws import DeterministicRandom
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.sizes import ROWS_PER_TASK
from tillhouse.schemas import CANCELLED, NEW, PAID, PRICE, SHOP_TABLES
from tillhouse.sources.shop import Shop

log = logging.getLogger(__name__)

# Product catalog and order distribution settings. Ranges are inclusive.
CATEGORIES = ("Electronics", "Books", "Home", "Clothing", "Toys")
PRICE_RANGE = (10, 1000)
HISTORY = timedelta(days=180)
STATUS_WEIGHTS = {NEW: 20, PAID: 70, CANCELLED: 10}
LINES_PER_ORDER = (1, 10)
UNITS_PER_LINE = (1, 5)

# Components of synthetic customer and product names.
GIVEN_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dev",
    "Edith",
    "Farid",
    "Greta",
    "Hugo",
    "Imani",
    "Jonas",
    "Keiko",
    "Luis",
)
FAMILY_NAMES = (
    "Alder",
    "Brandt",
    "Costa",
    "Dahl",
    "Ekwe",
    "Fontaine",
    "Grove",
    "Haas",
    "Ito",
    "Juarez",
    "Kovac",
)
NAME_PREFIXES = (
    "Bel",
    "Cor",
    "Dun",
    "Fen",
    "Gal",
    "Lum",
    "Mor",
    "Nim",
    "Pol",
    "Quil",
    "Sol",
    "Tor",
    "Ver",
    "Wil",
)
NAME_INFIXES = ("a", "e", "i", "o", "u", "ana", "eri", "olo")
NAME_SUFFIXES = ("dex", "fin", "lia", "mo", "na", "ric", "ta", "vo", "x", "zen")


@dataclass(frozen=True)
class ShopRecipe:
    """Data generation settings. Equal configs produce identical tables. No generated timestamp is later than `now`."""

    now: datetime
    customers: int = 1_000
    products: int = 50
    orders: int = 20_000
    seed: int = 0


def seed_if_empty(spark: SparkSession, shop: Shop, recipe: ShopRecipe) -> bool:
    """Seed `shop` unless it already has customers, and return whether it was seeded. Write errors propagate.

    Raises `PartiallyPopulatedError` if the shop has other rows but no customers, unless those rows were left by an
    interrupted seed run with the same config.
    """
    shop.create_tables()
    if shop.has_rows("customers"):
        log.info("the shop has customers already and is left as it is")
        if empty_tables := [table for table in SHOP_TABLES if not shop.has_rows(table)]:
            log.warning(
                "it has no %s; if a fill broke off, empty all four tables and seed again",
                " or ".join(empty_tables),
            )
        return False
    shop.fill(generate_shop(spark, recipe), repr(recipe))
    return True


def generate_shop(spark: SparkSession, recipe: ShopRecipe) -> dict[str, DataFrame]:
    """Generate the four shop tables, keyed by name. They satisfy all constraints of the shop database."""
    return {
        "customers": generate_customers(spark, recipe),
        "products": generate_products(spark, recipe),
        "orders": generate_orders(spark, recipe),
        "order_items": generate_order_items(spark, recipe),
    }


def generate_customers(spark: SparkSession, recipe: ShopRecipe) -> DataFrame:
    """Generate customers created in the current decade. Names repeat, so emails include the ID to stay unique."""
    rng = DeterministicRandom(recipe.seed, "customer_id")
    given_name = rng.choice("given name", GIVEN_NAMES)
    family_name = rng.choice("family name", FAMILY_NAMES)
    decade_start = datetime(recipe.now.year // 10 * 10, 1, 1)
    return _generate_ids(spark, "customer_id", recipe.customers).select(
        "customer_id",
        concat_ws(" ", given_name, family_name).alias("full_name"),
        ascii_lower(
            concat(
                concat_ws(".", given_name, family_name, "customer_id"),
                lit("@example.com"),
            )
        ).alias("email"),
        rng.moment("joined", decade_start, recipe.now).alias("created_at"),
    )


def generate_products(spark: SparkSession, recipe: ShopRecipe) -> DataFrame:
    """Generate products with a capitalized one-word name, a category and a price."""
    rng = DeterministicRandom(recipe.seed, "product_id")
    syllables = {
        "name start": NAME_PREFIXES,
        "name middle": NAME_INFIXES,
        "name end": NAME_SUFFIXES,
    }
    return _generate_ids(spark, "product_id", recipe.products).select(
        "product_id",
        concat(
            *(rng.choice(label, options) for label, options in syllables.items())
        ).alias("name"),
        rng.choice("category", CATEGORIES).alias("category"),
        _list_price(recipe).alias("price"),
    )


def generate_orders(spark: SparkSession, recipe: ShopRecipe) -> DataFrame:
    """Generate orders distributed uniformly across customers and the `HISTORY` window."""
    rng = DeterministicRandom(recipe.seed, "order_id")
    return _generate_order_ids(spark, recipe).select(
        "order_id",
        rng.integer("customer", 1, recipe.customers).alias("customer_id"),
        rng.moment("placed", recipe.now - HISTORY, recipe.now).alias("order_ts"),
        rng.weighted_choice("status", STATUS_WEIGHTS).alias("status"),
    )


def generate_order_items(spark: SparkSession, recipe: ShopRecipe) -> DataFrame:
    """Generate items for every order at list price. A product may appear more than once in an order."""
    item_count = DeterministicRandom(recipe.seed, "order_id").integer(
        "lines", *LINES_PER_ORDER
    )
    rng = DeterministicRandom(recipe.seed, "order_id", "line")
    return (
        _generate_order_ids(spark, recipe)
        .withColumn("line", explode(sequence(lit(1), item_count)))
        .select(
            "order_id",
            rng.integer("product", 1, recipe.products).alias("product_id"),
            rng.integer("units", *UNITS_PER_LINE).cast("int").alias("qty"),
        )
        .withColumn("item_price", _list_price(recipe))
    )


def _list_price(recipe: ShopRecipe) -> Column:
    min_price, max_price = PRICE_RANGE
    cents = DeterministicRandom(recipe.seed, "product_id").integer(
        "price", 100 * min_price, 100 * max_price
    )
    return (cents * lit(Decimal("0.01"))).cast(PRICE)


def _generate_order_ids(spark: SparkSession, recipe: ShopRecipe) -> DataFrame:
    """Generate order IDs, or no rows if there are no customers or no products for orders to reference."""
    return _generate_ids(
        spark, "order_id", recipe.orders if recipe.customers and recipe.products else 0
    )


def _generate_ids(spark: SparkSession, name: str, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(name)
