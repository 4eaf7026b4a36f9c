"""A synthetic shop dataset small enough to verify by hand. All names and addresses are fictional."""

from tests.support import create_df
from tillhouse.schemas import SHOP_TABLES

SIGNUP_TS = "2024-01-01 00:00:00"

CUSTOMERS = [
    (1, "  Ada Stone ", " ADA@Example.COM ", SIGNUP_TS),
    (2, "Bo Reed", "bo@example.com", SIGNUP_TS),
    (3, "Cy Moss", "cy@example.com", SIGNUP_TS),
    (4, "Di Vale", "ÉDI@example.com", SIGNUP_TS),
    (5, "Bo Reed", "bo2@example.com", SIGNUP_TS),
]
PRODUCTS = [
    (1, "Atlas", "Books", "10.00"),
    (2, " Novel ", " Books ", "20.00"),
    (3, "Kite", "Toys", "5.50"),
    (4, "Lamp", "Home", "100.00"),
]
# Order 11 must not round up to the next day, 14 has no line items, and 15 produces a watermark with fractional seconds.
ORDERS = [
    (10, 1, "2024-03-01 09:00:00", "paid"),
    (11, 1, "2024-03-01 23:59:59.9", "paid"),
    (12, 2, "2024-03-02 00:00:00", "paid"),
    (13, 2, "2024-03-02 12:00:00", "cancelled"),
    (14, 3, "2024-03-03 08:00:00", "paid"),
    (15, 4, "2024-03-03 10:00:00.5", "new"),
]
LOADED_ORDERS = [
    (order_id, customer_id, order_ts.partition(".")[0], status)
    for order_id, customer_id, order_ts, status in ORDERS
]
LINES = [
    (10, 1, 2, "9.99"),
    (10, 1, 2, "9.99"),
    (10, 2, 1, "20.00"),
    (11, 3, 3, "5.50"),
    (12, 2, 2, "19.00"),
    (13, 4, 5, "100.00"),
    (15, 1, 1, "10.00"),
]
TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": LINES,
}

DAILY_SALES = [("2024-03-01", 2, "76.46"), ("2024-03-02", 1, "38.00")]
CATEGORY_SALES = [("Books", 7, "97.96"), ("Toys", 3, "16.50")]


def raw_layer(spark, **extra_rows):
    """Return raw-layer DataFrames keyed by table name, appending `extra_rows` to the matching shop tables."""
    return {
        f"raw_{name}": create_df(
            spark, schema, [*TABLES[name], *extra_rows.get(name, [])]
        )
        for name, schema in SHOP_TABLES.items()
    }
