"""Tests of report queries on small edge-case datasets against hand-calculated results."""

import pytest

from tests.support import assert_rows_equal, write_data_folder
from tillhouse.catalogue import QUERIES

JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"
CASES = {}


def register_case(name: str, expected: list, **tables) -> None:
    CASES[name] = tables, expected


def make_sales_tables(*orders) -> dict:
    """Build paid source orders and their lines from (customer_id, order_ts, amount). Orders with no amount have no lines."""
    return {
        "src_orders": [
            (n, customer_id, order_ts, "paid")
            for n, (customer_id, order_ts, _) in enumerate(orders)
        ],
        "src_order_items": [
            (n, 1, 1, amount) for n, (_, _, amount) in enumerate(orders) if amount
        ],
    }


def make_customer(customer_id, email, created_at=JAN, name="N") -> tuple:
    return customer_id, name, email, created_at


def make_order_version(
    change_id, order_id, order_ts, status, batch_date, changed_at=None
) -> tuple:
    return (
        change_id,
        order_id,
        1,
        order_ts,
        status,
        changed_at or batch_date,
        batch_date,
    )


def jan(day: int) -> str:
    return f"2024-01-{day:02d}"


register_case(
    "dq_unique",
    [("raw_customers", 1, 2), ("raw_orders", 1, 3)],
    raw_customers=[
        make_customer(1, "a"),
        make_customer(1, "b"),
        make_customer(None, "c"),
        make_customer(None, "c"),
    ],
    raw_products=[(1, "P", "C", "1")],
    raw_orders=[(1, 1, JAN, "new")] * 3,
)
register_case(
    "dq_not_null",
    [
        ("raw_customers", "customer_id", None, None, None, " N "),
        ("raw_customers", "email", None, None, None, " N "),
        ("raw_products", "product_id", None, None, None, "P"),
        *[("raw_orders", "order_id", 4, None, None, "new")] * 2,
        ("raw_order_items", "order_id", None, 5, None, None),
    ],
    raw_customers=[make_customer(None, None, name=" N "), make_customer(1, "")],
    raw_products=[(None, "P", None, None)],
    raw_orders=[(None, 4, JAN, "new")] * 2 + [(1, None, None, None)],
    raw_order_items=[(None, 5, 1, "1")],
)
STATUS_ROWS = [
    (None, 1, f"{JAN} 00:00:00.5", status)
    for status in ("paid", "PAID", "PAID", "paid ", "", None)
]
register_case(
    "dq_accepted_values", [("PAID", 2), ("paid ", 1), ("", 1)], raw_orders=STATUS_ROWS
)
register_case(
    "order_count_by_status",
    [("paid", 1), ("PAID", 2), ("paid ", 1), ("", 1), (None, 1)],
    raw_orders=STATUS_ROWS,
)
register_case("orders_overview", STATUS_ROWS, raw_orders=STATUS_ROWS)
register_case(
    "table_row_counts",
    [
        ("raw_customers", 0),
        ("raw_products", 0),
        ("raw_orders", 6),
        ("raw_order_items", 0),
    ],
    raw_orders=STATUS_ROWS,
)

STAR_SCHEMA_TABLES = {
    "raw_orders": [(1, 7, f"{JAN} 00:00:00.9", "paid")] * 2 + [(None, 7, JAN, "paid")],
    "raw_order_items": [
        (1, 1, 2, "5"),
        (1, 2, 1, "3"),
        (1, 1, None, "9"),
        *[(2, 1, 1, "4")] * 2,
        (None, 1, 1, "8"),
    ],
    "raw_products": [(1, " P ", " C ", "1")] * 3,
}
register_case("dq_relationships", [(2, 1, 1, "4")] * 2, **STAR_SCHEMA_TABLES)
register_case(
    "order_lines",
    [
        (1, *line, 7, JAN, "paid", amount)
        for *line, amount in [(1, 2, "5", "10"), (2, 1, "3", "3"), (1, None, "9", None)]
    ]
    * 2,
    **STAR_SCHEMA_TABLES,
)
register_case(
    "order_lines_with_product",
    [
        (1, 1, 2, "5", 7, JAN, "paid", "10", "P", "C"),
        (1, 1, None, "9", 7, JAN, "paid", None, "P", "C"),
    ]
    * 6,
    **STAR_SCHEMA_TABLES,
)
register_case(
    "reconcile_mart_totals",
    [
        ("dm_sales_daily", "26", "0", "0"),
        ("dm_sales_by_category", "60", "6", "40"),
        ("dm_customers_orders", "0", "26", "0"),
    ],
    **STAR_SCHEMA_TABLES,
)
register_case(
    "reconcile_daily_revenue",
    [(JAN, "13", "26", "13", "13"), (FEB, "2", "0", "-2", "0")],
    **STAR_SCHEMA_TABLES,
    **make_sales_tables((1, JAN, "13"), (1, FEB, "2"), (1, MAR, None)),
)
register_case(
    "reconcile_orders",
    [
        (1, "pending", 0, FEB, "new"),
        (2, "missed", 0, FEB, "new"),
        (3, "outdated", 2, JAN, "new"),
        (4, "repeated", 2, JAN, "new"),
        (6, "deleted", 1, None, None),
    ],
    load_state=[("orders_watermark", FEB), ("orders_watermark", JAN), ("another", MAR)],
    src_orders=[
        (1, 1, f"{FEB} 00:00:00.1", "new"),
        (2, 1, FEB, "new"),
        *((n, 1, JAN, "new") for n in (3, 4, 5)),
    ],
    raw_orders=[
        *(
            (3, None, JAN, "new"),
            (3, 1, JAN, "NEW"),
            (4, 1, JAN, "new"),
            (4, 1, JAN, "paid"),
        ),
        *(
            (5, 1, f"{JAN} 00:00:00.7", "new"),
            (6, 1, JAN, "new"),
            (None, 1, JAN, "new"),
        ),
    ],
)
register_case(
    "load_row_counts",
    [
        ("customers", 1, 2, 0, 1),
        ("products", 0, 0, 0, 0),
        ("orders", 0, 0, 0, 0),
        ("order_items", 3, 1, 2, 0),
    ],
    src_customers=[make_customer(1, "a", f"{JAN} 00:00:00.5")],
    raw_customers=[make_customer(1, "a"), make_customer(1, None)],
    src_order_items=[(1, 1, 1, "1")] * 3,
    raw_order_items=[(1, 1, 1, "1")],
)
register_case(
    "customer_snapshot_diff",
    [
        (2, "updated", False, True, True, 2),
        (3, "inserted", None, None, None, 0),
        (4, "deleted", None, None, None, 1),
    ],
    src_customers=[
        make_customer(1, "a", f"{JAN} 00:00:00.5"),
        make_customer(2, "b"),
        make_customer(3, "c"),
    ],
    raw_customers=[
        *[make_customer(1, "a")] * 2,
        make_customer(2, "b", None),
        make_customer(2, "B"),
        make_customer(4, "d"),
        make_customer(None, "e"),
    ],
)
register_case(
    "email_collisions",
    [(n, "a", 3, 2) for n in (1, 2, 3)],
    src_customers=[
        *(
            make_customer(1, "a", f"{JAN} 00:00:00.000001"),
            make_customer(2, " A"),
            make_customer(3, "A "),
            make_customer(4, "a\t"),
        ),
        *(
            make_customer(5, "é"),
            make_customer(6, "É"),
            make_customer(7, ""),
            make_customer(8, " "),
        ),
    ],
)
IDENTITY_CHAIN_TABLES = {
    "src_customers": [
        make_customer(3, "a"),
        make_customer(2, "b"),
        make_customer(4, ""),
    ],
    "raw_customers": [
        make_customer(3, " B"),
        make_customer(2, "c"),
        make_customer(1, "C"),
        make_customer(5, " "),
        make_customer(None, "a"),
    ],
}
register_case(
    "customer_identity_clusters",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    **IDENTITY_CHAIN_TABLES,
)
register_case(
    "merged_customer_figures",
    [(1, 3, 3, 2, 3, "12"), (4, 4, 1, 0, 0, "0"), (5, 5, 1, 1, 1, "0")],
    **IDENTITY_CHAIN_TABLES,
    **make_sales_tables(
        (2, JAN, "10"), (3, JAN, "2"), (3, FEB, None), (5, JAN, None), (6, JAN, "1")
    ),
)
DAILY_VOLUMES = {
    1: 1,
    2: 2,
    8: 2,
    9: 2,
    15: 4,
    16: 2,
    22: 9,
    23: 2,
    29: 1,
    30: 3,
    31: 1,
}
EXPECTED_ALERTS = {29: (3.0, "low"), 30: (2.0, "normal"), 31: (0.0, None)}
register_case(
    "order_volume_alerts",
    [
        (jan(day), DAILY_VOLUMES.get(day, 0), *EXPECTED_ALERTS.get(day, (None, None)))
        for day in range(1, 32)
    ],
    raw_orders=[
        (None, 1, jan(day), "x")
        for day, row_count in DAILY_VOLUMES.items()
        for _ in range(row_count)
    ]
    + [(1, 1, "1970-01-01", "x")],
)

register_case(
    "sales_cube",
    [
        (month, category, status, 1, 1, qty, amount)
        for category, qty, amount in [("A", 2, "4"), ("a", 3, "3"), (None, 5, "7")]
        for month in (JAN, None)
        for status in ("new", None)
    ],
    src_orders=[(1, 1, jan(31), "new"), (2, 2, FEB, "paid")],
    src_order_items=[(1, 1, 1, "2"), (1, 1, 1, "2"), (1, 2, 3, "1"), (2, 9, 1, "1")],
    src_products=[(1, "", " A ", "1"), (2, "", "a", "1")],
)
register_case(
    "revenue_running_totals",
    [
        (jan(31), "4", "4", "4", None),
        *((f"2024-02-0{day}", "0", "4", "0", None) for day in range(1, 7)),
        ("2024-02-07", "6", "6", "6", 1.5),
    ],
    **make_sales_tables(
        (1, jan(31), "4"), (1, "2024-02-07 23:59:59.9", "6"), (1, MAR, None)
    ),
)
RANKING_TABLES = {
    "src_orders": [(1, 1, jan(9), "paid"), (2, 1, JAN, "new")],
    "src_order_items": [
        *((1, n, 1, price) for n, price in enumerate("1 80 15 2 1 1".split())),
        (2, 6, 1, "99"),
    ],
    "src_products": [(n, f" P{n}", "C ", "1") for n in range(7)],
}
register_case(
    "top_products_per_category",
    [
        (JAN, "C", rank, n, f"P{n}", 1, revenue)
        for rank, (n, revenue) in enumerate(
            [(1, "80"), (2, "15"), (3, "2"), (0, "1"), (4, "1")], start=1
        )
    ],
    **RANKING_TABLES,
)
register_case(
    "product_revenue_classes",
    [
        *(
            (1, "80", 1, "0", "A"),
            (2, "15", 2, "80", "B"),
            (3, "2", 3, "95", "C"),
            (0, "1", 4, "97", "C"),
        ),
        *((4, "1", 5, "98", "C"), (5, "1", 6, "99", "C"), (6, "0", 7, "100", "C")),
    ],
    **RANKING_TABLES,
)
register_case(
    "price_realization",
    [(1, "5", "98", "65", 2, 1, "3")],
    src_orders=[(1, 1, JAN, "paid")],
    src_order_items=[
        (1, 1, 1, "0"),
        (1, 1, 1, "3"),
        (1, 1, 1, "5"),
        (1, 1, 10, "9"),
        (1, 9, 1, "1"),
    ],
    src_products=[(1, "", "", "5"), (2, "", "", "5")],
)
BUYER_TABLES = make_sales_tables(
    (1, f"{jan(31)} 23:59:59", "1"),
    (1, MAR, "2"),
    (1, MAR, "4"),
    (2, JAN, None),
    (3, MAR, "8"),
)
register_case(
    "new_and_returning_revenue",
    [
        (JAN, "first", 2, 2, "1", None),
        (MAR, "first", 1, 1, "8", None),
        (MAR, "repeat", 2, 1, "6", 15.0),
    ],
    **BUYER_TABLES,
)
register_case(
    "customer_cohort_retention",
    [(JAN, 0, 2, 2, 1.0, "1"), (JAN, 2, 2, 1, 0.5, "6"), (MAR, 0, 1, 1, 1.0, "8")],
    **BUYER_TABLES,
)
register_case(
    "customer_rfm_scores",
    [(1, 0, 3, "7", 2, 4, 2), (2, 60, 1, "0", 1, 1, 1), (3, 0, 1, "8", 2, 1, 4)],
    **BUYER_TABLES,
)

# Order 1's payment arrives a day late, and the order is cancelled after nine days.
# Order 2's timestamp equals the cursor, and its versions arrive out of order.
FEED = [
    *[make_order_version(1, 1, f"{JAN} 12:00:00.5", "new", JAN, f"{JAN} 12:00:00")] * 2,
    make_order_version(4, 1, f"{JAN} 12:00:00.5", "paid", jan(2), f"{JAN} 15:00:00"),
    make_order_version(5, 1, f"{JAN} 12:00:00.5", "cancelled", jan(10)),
    make_order_version(3, 2, f"{JAN} 12:00:00.5", "paid", jan(2), f"{JAN} 13:00:00"),
    make_order_version(2, 2, f"{JAN} 12:00:00.5", "new", jan(10), f"{JAN} 12:00:00"),
]
register_case(
    "cursor_history",
    [
        (*row, f"{JAN} 12:00:00.5")
        for row in [(JAN, 1, 1, 0, 0), (jan(2), 2, 0, 1, 1), (jan(10), 2, 0, 1, 1)]
    ],
    order_feed=FEED,
)
register_case(
    "sales_daily_restatement",
    [(JAN, "0", "13", "3", "3")],
    order_feed=FEED,
    src_order_items=[(1, 1, 1, "5"), (1, 1, 1, "5"), (2, 1, 3, "1")],
)
register_case(
    "delivery_delay_profile",
    [
        ("new", 0, 1, 0.5),
        ("new", 9, 1, 1.0),
        ("paid", 1, 2, 1.0),
        ("cancelled", 9, 1, 1.0),
    ],
    order_feed=FEED,
)
register_case(
    "order_settlement_daily",
    [(JAN, 3, 2, 1, 1, 1, 2.0)],
    order_feed=[*FEED, make_order_version(9, 3, JAN, "new", JAN)],
)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_rows_equal(
        QUERIES[name](spark, write_data_folder(tmp_path, **tables)), expected
    )
