"""Tests for merging order versions and snapshots into warehouse tables."""

from datetime import date
from itertools import groupby

import pytest

from tests import small_shop
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    create_df,
    reopen_warehouse,
    stopping_after,
)
from tillhouse.changes import marts, snapshots
from tillhouse.changes.status_periods import build_status_periods
from tillhouse.changes.versions import merge_into_raw_orders
from tillhouse.schemas import (
    CUSTOMERS,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RAW_ORDERS,
)

FRIDAY = "2024-03-01"
SATURDAY = "2024-03-02"
SUNDAY = "2024-03-03"


@pytest.fixture
def feed(spark):
    """Return a factory that builds a change feed from (change_id, order_id, customer_id, order_ts, status) tuples."""
    return lambda *versions: create_df(
        spark, ORDER_FEED, [(*version, SUNDAY, SUNDAY) for version in versions]
    )


@pytest.fixture
def lines(spark):
    return create_df(spark, ORDER_ITEMS, small_shop.LINES)


def test_merge_is_idempotent(spark, warehouse, feed):
    unchanged_rows = [
        (None, 1, FRIDAY, "new"),
        (11, 1, FRIDAY, "new"),
        (11, 1, FRIDAY, "new"),
    ]
    warehouse.publish(
        RAW_ORDERS,
        create_df(
            spark,
            ORDERS,
            [*unchanged_rows, (10, 1, FRIDAY, "new"), (10, 1, None, "new")],
        ),
    )
    versions_df = feed(
        (2, 10, 2, FRIDAY, "paid"),
        (1, 10, 1, FRIDAY, "new"),
        (3, 12, 1, f"{SUNDAY} 00:00:00.9", "new"),
    )
    for _ in range(2):
        merge_into_raw_orders(warehouse, versions_df)
        assert_rows_equal(
            warehouse.read(RAW_ORDERS),
            [*unchanged_rows, (10, 2, FRIDAY, "paid"), (12, 1, SUNDAY, "new")],
        )


def test_refresh_deletes_days_without_sales_and_ignores_stale_versions(
    warehouse, feed, lines
):
    mart = marts.create_daily_sales_mart(warehouse, lines)
    first_batch_df = feed(
        (5, 10, 1, FRIDAY, "paid"),
        (6, 12, 2, SATURDAY, "paid"),
        (7, 14, 3, SUNDAY, "paid"),
    )
    second_batch_df = feed(
        (8, 12, 2, SATURDAY, "cancelled"),
        (9, 11, 1, FRIDAY, "paid"),
        (1, 10, 1, FRIDAY, "new"),
    )
    mart.refresh(first_batch_df)
    assert_rows_equal(mart.table.read(), [(FRIDAY, 1, "59.96"), (SATURDAY, 1, "38.00")])
    mart.refresh(second_batch_df)
    assert_rows_equal(mart.table.read(), [(FRIDAY, 2, "76.46")])

    published_versions = mart.table.current(), mart.ledger.current()
    mart.refresh(first_batch_df.union(second_batch_df))
    assert (mart.table.current(), mart.ledger.current()) == published_versions


def test_refresh_requires_only_items_of_changed_orders(warehouse, feed, lines):
    marts.create_daily_sales_mart(warehouse, lines).refresh(
        feed((1, 10, 1, FRIDAY, "paid"))
    )
    mart = marts.create_daily_sales_mart(warehouse, lines.filter("order_id = 11"))
    mart.refresh(feed((2, 11, 1, FRIDAY, "paid")))
    assert_rows_equal(mart.table.read(), [(FRIDAY, 2, "76.46")])


def test_reassigned_order_is_removed_from_previous_customer_after_crash(
    spark, warehouse, feed, lines
):
    customers_df = create_df(spark, CUSTOMERS, small_shop.CUSTOMERS[:3])
    reassigned_df = feed((3, 10, 2, FRIDAY, "paid"))
    mart = marts.create_customer_metrics_mart(warehouse, lines, customers_df)
    mart.refresh(
        feed(
            (1, 10, 1, FRIDAY, "paid"),
            (2, 12, 2, SATURDAY, "paid"),
            (0, 14, 3, SUNDAY, "paid"),
        )
    )
    with stopping_after(1), pytest.raises(SimulatedCrash):
        mart.refresh(reassigned_df)
    marts.create_customer_metrics_mart(
        reopen_warehouse(warehouse), lines, customers_df
    ).refresh(reassigned_df)
    assert_rows_equal(
        mart.table.read(),
        [
            (1, 0, "0", "1970-01-01", "1970-01-01"),
            (2, 2, "97.96", FRIDAY, SATURDAY),
            (3, 1, "0", SUNDAY, SUNDAY),
        ],
    )


def test_sparse_update_does_not_rewrite_customer_mart_base_files(
    spark, warehouse, feed, as_if_large
):
    ids = range(1_000)
    customers_df = create_df(spark, CUSTOMERS, [(n, "", "", FRIDAY) for n in ids])
    items_df = create_df(spark, ORDER_ITEMS, [(n, 1, 1, "2.00") for n in ids])
    mart = marts.create_customer_metrics_mart(warehouse, items_df, customers_df)
    mart.refresh(feed(*((n, n, n, FRIDAY, "paid") for n in ids)))
    tables = (mart.table, mart.ledger, mart.register)
    base_files = [list_data_files(table.base) for table in tables]

    mart.refresh(feed(*((1_000 + n, n, n, FRIDAY, "cancelled") for n in ids[::25])))
    assert [list_data_files(table.base) for table in tables] == base_files and len(
        base_files[0]
    ) == 8
    assert_rows_equal(
        mart.table.read().select("customer_id", "total_orders"),
        [(n, int(n % 25 > 0)) for n in ids],
    )

    mart.refresh(
        feed(
            *((2_000 + n, n, n, FRIDAY, "cancelled") for n in ids[::5]),
            (3_001, 1, 0, FRIDAY, "paid"),
        )
    )
    assert all(table.changes.read().isEmpty() for table in tables)
    expected_counts = {n: int(n % 5 > 0) for n in ids} | {0: 1, 1: 0}
    assert_rows_equal(
        mart.table.read().select("customer_id", "total_orders"), expected_counts.items()
    )


@pytest.mark.parametrize("run_length", [1, 7, 250, 600])
def test_status_periods_of_hot_order_are_merged_across_partitions(
    spark, as_if_large, run_length
):
    versions = [
        (
            n,
            1,
            1,
            FRIDAY,
            ("new", "paid")[n // run_length % 2],
            f"{FRIDAY} 00:00:00.{999 - n:06}",
            FRIDAY,
        )
        for n in range(600)
    ]
    runs = [list(run) for _, run in groupby(versions, key=lambda version: version[4])]
    starts = [run[0][5] for run in runs] + [None]
    expected = [
        (1, n + 1, run[0][4], starts[n], starts[n + 1], len(run))
        for n, run in enumerate(runs)
    ]
    assert_rows_equal(
        build_status_periods(create_df(spark, ORDER_FEED, versions + versions[::3])),
        expected,
    )


def test_product_history_tracks_changes_across_snapshots(spark, warehouse):
    history = warehouse.table(snapshots.PRODUCT_HISTORY)
    atlas = (1, "Atlas", "Books", "10.00")
    kite = (2, "Kite", None, "5.50")
    lamp = (3, "Lamp", "Home", "99.00")
    mistyped = (1, "Atlas", "Mpas", "10.00")
    recategorized = (1, "Atlas", "Maps", "10.00")
    snapshots.start_product_history(
        history, create_df(spark, PRODUCTS, [atlas, kite, lamp, lamp]), date(2024, 3, 1)
    )
    for day, products in [
        (2, [mistyped, lamp]),
        (2, [recategorized, lamp]),
        (3, [recategorized, kite]),
        (3, [recategorized, kite]),
    ]:
        snapshots.merge_product_snapshot(
            history, create_df(spark, PRODUCTS, products), date(2024, 3, day)
        )
    closed_rows = [
        (*atlas, FRIDAY, SATURDAY),
        (*kite, FRIDAY, SATURDAY),
        (*lamp, SATURDAY, SUNDAY),
    ]
    assert_rows_equal(
        history.read(),
        [*closed_rows, (*recategorized, SATURDAY, None), (*kite, SUNDAY, None)],
    )

    orders_df = create_df(
        spark,
        ORDERS,
        [
            (1, 1, "2020-01-01", "paid"),
            (2, 1, SATURDAY, "paid"),
            (3, 1, SUNDAY, "paid"),
        ],
    )
    items_df = create_df(
        spark, ORDER_ITEMS, [(1, 1, 1, "1.00"), (2, 1, 2, "1.00"), (3, 3, 3, "1.00")]
    )
    assert_rows_equal(
        snapshots.compare_historical_category_sales(
            history.read(), orders_df, items_df
        ),
        [
            ("Books", "Maps", 1, "1.00"),
            ("Maps", "Maps", 2, "2.00"),
            ("Home", None, 3, "3.00"),
        ],
    )


def test_duplicate_and_null_snapshot_ids_do_not_change_history(spark, warehouse):
    history = warehouse.table(snapshots.PRODUCT_HISTORY)
    atlas = (1, "Atlas", "Books", "1")
    kite = (2, "Kite", "Toys", "5")
    lamp = (3, "Lamp", "Home", "9")
    dirty_df = create_df(
        spark,
        PRODUCTS,
        [atlas, kite, (2, "Kite", "Home", "5"), (None, "?", "", "0"), lamp, lamp],
    )
    snapshots.start_product_history(
        history, create_df(spark, PRODUCTS, [atlas, kite]), date(2024, 3, 1)
    )
    for day in (2, 3):
        snapshots.merge_product_snapshot(history, dirty_df, date(2024, 3, day))
    assert_rows_equal(history.read(), [(*atlas, FRIDAY, None), (*kite, FRIDAY, None)])
