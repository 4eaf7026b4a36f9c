"""Tests for raw-layer loads, including retries and crash recovery."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from tests.small_shop import CUSTOMERS, LINES, ORDERS
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    reopen_warehouse,
    stopping_after,
    read_sort_keys_by_file,
)
from tillhouse.loads import housekeeping, raw
from tillhouse.loads.cursor import orders_cursor
from tillhouse.operators import compaction
from tillhouse.schemas import (
    LOAD_STATE,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_TABLE_SPECS,
    TableSpec,
)
from tillhouse.sources.table import TableNotFoundError

FIRST_CURSOR = datetime(2024, 3, 3, 10, 0, 0, 500_000)
ORDER_AT_CURSOR = (16, 1, "2024-03-03 10:00:00.5", "new")
LATE_ARRIVING_ORDER = (17, 1, "2024-03-02 06:00:00", "paid")
ORDER_AFTER_CURSOR = (18, 1, "2024-03-04 09:00:00", "paid")
# Source state one day later: order 13 has been deleted and order 15 has been paid.
UPDATED_SOURCE_ORDERS = [
    *ORDERS[:3],
    ORDERS[4],
    (*ORDERS[5][:3], "paid"),
    ORDER_AT_CURSOR,
    LATE_ARRIVING_ORDER,
    ORDER_AFTER_CURSOR,
]
RELOADED_ORDERS = [
    (*order[:2], order[2].partition(".")[0], order[3])
    for order in UPDATED_SOURCE_ORDERS
]


@pytest.fixture
def later_shop(make_shop):
    return make_shop(
        orders=UPDATED_SOURCE_ORDERS,
        order_items=[*LINES, (17, 1, 1, "1.00"), *[(18, 1, 1, "2.00")] * 2],
    )


def get_table_versions(warehouse):
    return [
        warehouse.table(spec).current().number
        for spec in (*RAW_TABLE_SPECS.values(), LOAD_STATE)
    ]


def test_conform_matches_columns_by_name_and_fills_declared_defaults(spark):
    source_df = spark.sql(
        "SELECT 'a@example.com' AS email, 'x' AS extra, 'Ada' AS full_name, '7' AS customer_id"
    )
    conformed_df = raw.conform(
        source_df,
        RAW_CUSTOMERS.schema,
        {"created_at": datetime(2024, 7, 8, 1, 2, 3, 999_999)},
    )
    assert_rows_equal(
        conformed_df, [(7, "Ada", "a@example.com", "2024-07-08 01:02:03")]
    )
    with pytest.raises(AnalysisException, match="created_at"):
        raw.conform(source_df, RAW_CUSTOMERS.schema)


@pytest.mark.parametrize("remaining", [CUSTOMERS[:0:-1], []])
def test_full_refresh_propagates_deletes_and_writes_sorted_files(
    make_shop, warehouse, remaining
):
    raw.full_refresh(make_shop(), warehouse, "customers")
    raw.full_refresh(make_shop(customers=remaining), warehouse, "customers")
    assert_rows_equal(warehouse.read(RAW_CUSTOMERS), remaining)
    assert all(
        keys == sorted(keys)
        for keys in read_sort_keys_by_file(warehouse.table(RAW_CUSTOMERS))
    )


def test_failed_refresh_preserves_table_and_does_not_affect_next_run(
    make_shop, warehouse
):
    raw.full_refresh(make_shop(), warehouse, "order_items")
    with stopping_after(0), pytest.raises(SimulatedCrash):
        raw.full_refresh(make_shop(order_items=LINES[2:]), warehouse, "order_items")
    assert_rows_equal(warehouse.read(RAW_ORDER_ITEMS), LINES)

    raw.full_refresh(
        make_shop(order_items=LINES[:2]), reopen_warehouse(warehouse), "order_items"
    )
    assert_rows_equal(warehouse.read(RAW_ORDER_ITEMS), LINES[:2])


def test_cursor_log_compaction_preserves_all_entries(warehouse):
    timestamps = [FIRST_CURSOR - timedelta(days=days) for days in range(4)]
    with patch.object(compaction, "MAX_SMALL_FILES", 2):
        for cursor_ts in timestamps:
            orders_cursor(warehouse).save(cursor_ts)
    assert len(list_data_files(warehouse.table(LOAD_STATE))) == 2
    assert_rows_equal(
        warehouse.read(LOAD_STATE).select("cursor_ts"),
        [(cursor_ts,) for cursor_ts in timestamps],
    )
    assert orders_cursor(warehouse).read() == FIRST_CURSOR


def test_backfill_skips_incomplete_date_range_and_rejects_reversed_range(
    later_shop, warehouse
):
    housekeeping.backfill_orders(later_shop, warehouse, date(2024, 3, 2), None)
    housekeeping.backfill_orders(later_shop, warehouse, None, date(2024, 3, 2))
    with pytest.raises(ValueError, match="after its end"):
        housekeeping.backfill_orders(
            later_shop, warehouse, date(2024, 3, 3), date(2024, 3, 2)
        )
    assert not any(get_table_versions(warehouse))


def test_load_from_query_atomically_overwrites_existing_table_by_column_name(
    spark, make_shop, warehouse
):
    original_df = spark.sql(
        "SELECT 'old' AS label, TIMESTAMP_NTZ '2020-01-01' AS latest, 1L AS total"
    )
    warehouse.publish(TableSpec("summary", original_df.schema), original_df)
    shop = make_shop()
    reopened_warehouse = reopen_warehouse(warehouse)
    with pytest.raises(AnalysisException):
        raw.load_from_query(
            shop, reopened_warehouse, "SELECT 'lacks columns' AS label", "summary"
        )
    assert_rows_equal(
        reopened_warehouse.existing_table("summary").read(), original_df.collect()
    )

    query = "WITH o AS (FROM Orders) SELECT int(count(*)) AS total, max(order_ts) AS latest, '{all}' AS label FROM o;"
    raw.load_from_query(shop, reopened_warehouse, query, "summary")
    assert_rows_equal(
        reopened_warehouse.existing_table("summary").read(),
        [("{all}", "2024-03-03 10:00:00", 6)],
    )
    with pytest.raises(TableNotFoundError):
        raw.load_from_query(shop, reopened_warehouse, query, "unknown")
