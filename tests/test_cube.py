"""Check on synthetic data that the sales cube shuffles once per key and that data skew does not affect its results."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    write_data_folder,
)
from tillhouse.analytics.queries import sales_cube
from tillhouse.plain_sql import plain_sql

JAN = "2024-01-01"
PRODUCTS = [(n, "", "ABC"[n % 3], "1") for n in range(50)]
ORDERS = [
    (n, n % 70, f"2024-0{1 + n % 4}-05", ("new", "paid", "paid")[n % 3])
    for n in range(300)
]
LINES = [(n % 301, n % 50, 1 + n % 4, "2.50") for n in range(900)]
GUEST_ORDERS = [
    (n, 0 if n % 5 < 2 else customer_id, *rest) for n, customer_id, *rest in ORDERS
]
HUGE_ORDER_LINES = [(7, n % 50, 1, "1.00") for n in range(400)]


@pytest.mark.parametrize(
    ("orders", "lines", "shuffles"),
    [
        (ORDERS, LINES, ["customer_id", "order_id", "order_id"]),
        (
            GUEST_ORDERS,
            LINES + HUGE_ORDER_LINES,
            ["customer_id, _salt", "order_id", "order_id", "order_id, category"],
        ),
    ],
    ids=["even", "skewed"],
)
def test_only_hot_keys_use_composite_shuffle_keys(
    spark, tmp_path, as_if_large, orders, lines, shuffles
):
    data_dir = write_data_folder(
        tmp_path, src_orders=orders, src_order_items=lines, src_products=PRODUCTS
    )
    cube_df = sales_cube(spark, data_dir)
    shuffle_keys = re.findall(
        r"hashpartitioning\(((?:order|customer)_id.*), \d+\)",
        re.sub(r"#\d+L?", "", get_physical_plan(cube_df)),
    )
    assert_matches_sql(cube_df, data_dir, plain_sql(sales_cube))
    assert sorted(key for key in shuffle_keys if "is_busy" not in key) == shuffles


@pytest.mark.parametrize("copies", [2, 40], ids=["rare", "hot"])
def test_duplicate_orders_with_null_customer_are_counted_consistently(
    spark, tmp_path, copies
):
    orders = [
        (1, 1, JAN, "paid"),
        *[(2, None, JAN, "paid")] * copies,
        (None, 3, JAN, "paid"),
    ]
    order_items = [
        (1, 0, None, None),
        (2, 0, 1, "1"),
        (2, None, 1, "1"),
        (None, 0, 1, "1"),
    ]
    data_dir = write_data_folder(
        tmp_path, src_orders=orders, src_order_items=order_items, src_products=PRODUCTS
    )
    # A null customer_id counts as one distinct customer in every group except the grand total.
    expected = [
        (
            month,
            category,
            status,
            1 + copies,
            2 if month or category or status else 1,
            copies,
            str(copies),
        )
        for month in (JAN, None)
        for category in ("A", None)
        for status in ("paid", None)
    ]
    assert_rows_equal(sales_cube(spark, data_dir), expected)
