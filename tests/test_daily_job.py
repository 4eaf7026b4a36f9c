"""Tests for the daily job's published outputs and the warehouse state after a step fails."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.small_shop import (
    CATEGORY_SALES,
    CUSTOMERS,
    DAILY_SALES,
    SIGNUP_TS,
    LINES,
    ORDERS,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    counting_scans,
    create_df,
    reopen_warehouse,
)
from tillhouse.loads.cursor import Cursor, orders_cursor
from tillhouse.loads.raw import full_refresh
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import build_staging_models
from tillhouse.plans import build
from tillhouse.plans.daily import (
    BLOCKED,
    FAILED,
    OK,
    DataQualityFailed,
    LoadPolicy,
    RunFailed,
    run_daily,
)
from tillhouse.schemas import (
    RAW_CUSTOMERS,
    RAW_TABLE_SPECS,
    SALES_BY_CATEGORY,
    SALES_DAILY,
)
from tillhouse.sources.shop import ParquetShopSource
from tillhouse.sources.warehouse import Warehouse

NEXT_DAY_TABLES = {
    "orders": [*ORDERS, (16, 5, "2024-03-04 09:00:00.5", "paid")],
    "order_items": [*LINES, (16, 3, 2, "5.00")],
}
NEXT_DAILY_SALES = [*DAILY_SALES, ("2024-03-04", 1, "10.00")]


@pytest.fixture
def first_run(spark, make_shop, warehouse):
    return run_daily(spark, make_shop().folder, warehouse.root)


def get_statuses(steps):
    return [step.status for step in steps]


def test_first_run_builds_all_tables_and_rerun_is_idempotent(
    spark, make_shop, warehouse, first_run
):
    assert get_statuses(first_run) == [OK] * 9
    assert [step.row_count for step in first_run] == [5, 4, 6, 7, 0, 2, 2, 5, 0]
    assert [step.revenue for step in first_run if step.revenue] == [
        Decimal("114.46")
    ] * 3
    assert (
        spark.sql("SELECT email FROM stg_customers WHERE customer_id = 1").first().email
        == "ada@example.com"
    )
    assert run_daily(spark, make_shop(), warehouse.root) == first_run

    other_session = spark.newSession()
    build.open_views(Warehouse(other_session, warehouse.root))
    assert_rows_equal(other_session.table("dm_sales_daily"), DAILY_SALES)


def test_restart_after_append_does_not_lose_or_duplicate_revenue(
    spark, make_shop, warehouse, first_run
):
    shop = make_shop(**NEXT_DAY_TABLES)
    with patch.object(Cursor, "save", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run_daily(spark, shop, warehouse.root)
    assert_rows_equal(warehouse.read(SALES_DAILY), DAILY_SALES)

    assert get_statuses(run_daily(spark, shop, warehouse.root)) == [OK] * 9
    assert_rows_equal(warehouse.read(SALES_DAILY), NEXT_DAILY_SALES)
    assert orders_cursor(warehouse).read() == datetime(2024, 3, 4, 9, 0, 0, 500_000)


def test_incremental_run_loads_only_lookback_window(
    spark, make_shop, warehouse, first_run
):
    late_order = (17, 5, "2024-03-03 06:00:00", "paid")
    late_line = (17, 3, 1, "1.00")
    # Drop the first two days' order lines from the source so that a full refresh would change the result.
    shop = make_shop(
        orders=[*NEXT_DAY_TABLES["orders"], late_order],
        order_items=[*NEXT_DAY_TABLES["order_items"][6:], late_line],
    )
    run_daily(
        spark, shop, warehouse.root, LoadPolicy(lookback_days=0, new_lines_only=True)
    )
    assert_rows_equal(
        warehouse.read(SALES_DAILY), [*NEXT_DAILY_SALES, ("2024-03-03", 1, "1.00")]
    )


def test_failed_quality_gate_keeps_new_raw_tables_and_previous_marts(
    spark, make_shop, warehouse, first_run
):
    shop = make_shop(
        customers=[*CUSTOMERS, (6, "Ed", "", SIGNUP_TS)], **NEXT_DAY_TABLES
    )
    with pytest.raises(DataQualityFailed, match="16.67%") as exc_info:
        run_daily(spark, shop, warehouse.root)
    assert get_statuses(exc_info.value.steps) == [OK] * 4 + [FAILED] + [BLOCKED] * 4
    assert warehouse.read(RAW_CUSTOMERS).count() == 6
    assert_rows_equal(warehouse.read(SALES_DAILY), DAILY_SALES)


def test_failed_data_tests_raise_and_leave_marts_published(spark, make_shop, warehouse):
    with pytest.raises(
        DataQualityFailed, match="relationships of stg_order_items.order_id"
    ) as exc_info:
        run_daily(
            spark,
            make_shop(order_items=[*LINES, *[(99, 1, 1, "1.00")] * 3]),
            warehouse.root,
        )
    assert get_statuses(exc_info.value.steps) == [OK] * 8 + [FAILED]
    assert exc_info.value.steps[-1].row_count == 3
    assert_rows_equal(warehouse.read(SALES_DAILY), DAILY_SALES)


def test_raw_order_items_are_scanned_only_for_order_and_product_aggregates(
    spark, make_shop, warehouse, as_if_large
):
    # Three orphaned lines, two lines with a null order_id, and one duplicate order.
    lines = [*LINES, *[(99, 1, 1, "1.00")] * 3, *[(None, None, None, None)] * 2]
    shop = make_shop(orders=[*ORDERS, ORDERS[3]], order_items=lines)
    with counting_scans(spark) as get_scan_count, pytest.raises(
        DataQualityFailed
    ) as exc_info:
        run_daily(spark, shop, warehouse.root, LoadPolicy(reload_orders=True))
    assert [step.row_count for step in exc_info.value.steps] == [
        5,
        4,
        7,
        12,
        0,
        2,
        2,
        5,
        3 + 2 + 1,
    ]
    assert_rows_equal(warehouse.read(SALES_BY_CATEGORY), CATEGORY_SALES)
    assert get_scan_count("raw_order_items") == 2


def test_empty_source_reports_zero_row_counts(spark, make_shop, warehouse, as_if_large):
    shop = make_shop(**dict.fromkeys(RAW_TABLE_SPECS, []))
    steps = run_daily(spark, shop, warehouse.root, LoadPolicy(reload_orders=True))
    assert [(step.status, step.row_count) for step in steps] == [(OK, 0)] * 9


def test_failed_load_blocks_downstream_steps(spark, make_shop, warehouse):
    class FailingProductsSource(ParquetShopSource):
        def read(self, table, *bounds):
            if table == "products":
                raise ConnectionError("connection reset")
            return super().read(table, *bounds)

    with pytest.raises(RunFailed, match="raw_products: connection reset") as exc_info:
        run_daily(
            spark, FailingProductsSource(spark, make_shop().folder), warehouse.root
        )
    assert not isinstance(exc_info.value, DataQualityFailed)
    assert get_statuses(exc_info.value.steps) == [OK, FAILED, OK, OK] + [BLOCKED] * 5
    assert orders_cursor(warehouse).read() == datetime(1970, 1, 1)


def test_failed_mart_keeps_previous_data_and_does_not_block_other_marts(
    make_shop, warehouse, first_run
):
    def raise_crash(*_models):
        raise SimulatedCrash

    full_refresh(make_shop(order_items=LINES[4:]), warehouse, "order_items")
    marts = [
        replace(mart, function=raise_crash) if mart.spec is SALES_BY_CATEGORY else mart
        for mart in MARTS
    ]
    with patch.object(build, "MARTS", marts), pytest.raises(SimulatedCrash):
        build.build_models(reopen_warehouse(warehouse))
    assert_rows_equal(warehouse.read(SALES_BY_CATEGORY), CATEGORY_SALES)
    assert_rows_equal(warehouse.read(SALES_DAILY), DAILY_SALES[1:])


def test_run_logs_orphan_files_without_deleting_them(
    spark, make_shop, warehouse, caplog
):
    orphan_dir = Path(warehouse.root) / RAW_CUSTOMERS.name / "data" / "failed"
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part").write_text("12345")
    run_daily(spark, make_shop(), warehouse.root)
    assert "5 bytes in 1 folders" in caplog.text and orphan_dir.exists()


def test_other_session_sees_later_runs_through_catalog(
    spark, make_shop, warehouse, first_run
):
    namespace = f"shop_{uuid4().hex}"
    reader_session = spark.newSession()
    build.publish_by_name(warehouse, namespace)
    assert_rows_equal(
        reader_session.sql(f"SELECT * FROM {namespace}.dm_sales_daily"), DAILY_SALES
    )
    run_daily(spark, make_shop(**NEXT_DAY_TABLES), warehouse.root)
    assert_rows_equal(
        reader_session.sql(f"SELECT * FROM {namespace}.dm_sales_daily"),
        NEXT_DAILY_SALES,
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    edge_case_tables = generate_edge_case_tables(seed=2)
    for spec in RAW_TABLE_SPECS.values():
        reopened_warehouse.table(spec).append(
            create_df(spark, spec.schema, edge_case_tables[spec.name])
        )
    for name, staging_df in build_staging_models(
        reopened_warehouse.raw_layer()
    ).items():
        assert_rows_equal(
            reader_session.table(f"{namespace}.{name}"), staging_df.collect()
        )
