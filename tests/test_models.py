"""Tests for staging models, marts and dashboard queries against hand-calculated results."""

import pytest

from tests.small_shop import CATEGORY_SALES, DAILY_SALES, TABLES, raw_layer
from tests.support import (
    assert_rows_equal,
    assert_rows_equal_ordered,
    max_partition_share,
    get_physical_plan,
    write_data_folder,
)
from tillhouse.models import dashboards, marts, queries, sales
from tillhouse.models.staging import clean_customers, build_staging_models

EPOCH_TS = "1970-01-01 00:00:00"
BUYERS = [
    (
        1,
        "Ada Stone",
        "ada@example.com",
        2,
        "76.46",
        "2024-03-01 09:00:00",
        "2024-03-01 23:59:59",
    ),
    (
        2,
        "Bo Reed",
        "bo@example.com",
        1,
        "38.00",
        "2024-03-02 00:00:00",
        "2024-03-02 00:00:00",
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("small"),
        **{f"raw_{name}": rows for name, rows in TABLES.items()},
    )


def compute_all_marts(spark, **extra_rows):
    staging = build_staging_models(raw_layer(spark, **extra_rows))
    return [mart.compute(staging) for mart in marts.MARTS]


def test_clean_customers_is_idempotent(spark, folder):
    cleaned_df = queries.stg_customers(spark, folder)
    assert_rows_equal(clean_customers(cleaned_df), cleaned_df.collect())


def test_daily_mart_is_sorted_by_date(spark, folder):
    assert_rows_equal_ordered(queries.dm_sales_daily(spark, folder), DAILY_SALES)


def test_category_mart_is_sorted_by_revenue_desc_and_excludes_unsold_categories(
    spark, folder
):
    assert_rows_equal_ordered(
        queries.dm_sales_by_category(spark, folder), CATEGORY_SALES
    )


def test_customers_without_sales_default_to_zero_and_epoch(spark, folder):
    zero_spend_customers = [
        (
            3,
            "Cy Moss",
            "cy@example.com",
            1,
            "0.00",
            "2024-03-03 08:00:00",
            "2024-03-03 08:00:00",
        ),
        (4, "Di Vale", "Édi@example.com", 0, "0.00", EPOCH_TS, EPOCH_TS),
        (5, "Bo Reed", "bo2@example.com", 0, "0.00", EPOCH_TS, EPOCH_TS),
    ]
    assert_rows_equal(
        queries.dm_customers_orders(spark, folder), BUYERS + zero_spend_customers
    )


def test_nullable_customer_mart_leaves_missing_metrics_null(spark, folder):
    mart_df = queries.dm_customers_orders_nulls(spark, folder).filter(
        "customer_id IN (3, 4)"
    )
    assert_rows_equal(
        mart_df.select("total_orders", "total_spend", "last_order_date"),
        [(1, None, "2024-03-03 08:00:00"), (None, None, None)],
    )


def test_duplicate_order_doubles_its_revenue_but_is_counted_once(spark):
    daily_df, category_df, customers_df = compute_all_marts(
        spark, orders=TABLES["orders"][:1]
    )
    assert_rows_equal(daily_df, [("2024-03-01", 2, "136.42"), DAILY_SALES[1]])
    assert_rows_equal(category_df, [("Books", 12, "157.92"), CATEGORY_SALES[1]])
    assert_rows_equal(
        customers_df.filter("customer_id = 1").select("total_orders", "total_spend"),
        [(2, "136.42")],
    )


def test_only_category_mart_drops_unknown_products_and_all_marts_drop_unknown_orders(
    spark,
):
    daily_df, category_df, customers_df = compute_all_marts(
        spark, order_items=[(12, 99, 1, "2.00"), (99, 1, 1, "500.00")]
    )
    assert_rows_equal(daily_df, [DAILY_SALES[0], ("2024-03-02", 1, "40.00")])
    assert_rows_equal(category_df, CATEGORY_SALES)
    assert_rows_equal(
        customers_df.filter("customer_id = 2").select("total_spend"), [("40.00",)]
    )


def test_revenue_trend_aggregates_by_grain_and_excludes_null_dates(spark):
    daily_df, _, _ = compute_all_marts(spark, orders=[(13, 2, None, "paid")])
    assert_rows_equal_ordered(
        dashboards.revenue_trend(daily_df),
        [("2024-03-01", "76.46"), ("2024-03-02", "38.00")],
    )
    assert_rows_equal_ordered(
        dashboards.revenue_trend(daily_df, "week"), [("2024-02-26", "114.46")]
    )


def test_customer_insights_keeps_customers_with_same_name_separate(spark, folder):
    ranked_customers = [
        ("Ada Stone", 2, "76.46"),
        ("Bo Reed", 1, "38.00"),
        ("Cy Moss", 1, "0"),
        ("Di Vale", 0, "0"),
    ]
    expected = [
        (position, *row)
        for position, row in enumerate(
            [*ranked_customers, ("Bo Reed", 0, "0")], start=1
        )
    ]
    assert_rows_equal(queries.customer_insights(spark, folder), expected)


def test_daily_mart_pushes_down_status_filter_and_prunes_columns(spark, folder):
    plan = get_physical_plan(
        marts.sales_daily(
            queries.stg_orders(spark, folder), queries.stg_order_items(spark, folder)
        )
    )
    assert "EqualTo(status,paid)" in plan
    assert "customer_id" not in plan and "product_id" not in plan


def test_paid_lines_spreads_skewed_month_across_partitions(spark, as_if_large):
    staging = build_staging_models(
        raw_layer(spark, order_items=[(10, 1, qty, "1.00") for qty in range(2_000)])
    )
    lines_df = sales.paid_lines(
        staging["stg_orders"], staging["stg_order_items"], staging["stg_products"]
    )
    assert max_partition_share(lines_df) < 1 / 3
