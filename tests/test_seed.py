import math
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import assert_rows_equal
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans import queries, seed
from tillhouse.plans.seed import ShopRecipe, generate_shop, seed_if_empty
from tillhouse.quality.constraints import audit_checks, audit_keys, audit_parents
from tillhouse.sources.shop import ParquetShopSource, PartiallyPopulatedError

NOW = datetime(2024, 7, 1)
SEED_CONFIG = ShopRecipe(NOW, customers=300, products=60, orders=4_000)


@pytest.fixture(scope="module")
def generated(spark):
    return {
        table: df.collect() for table, df in generate_shop(spark, SEED_CONFIG).items()
    }


def relative_frequencies(values):
    counts = Counter(values)
    return {value: count / counts.total() for value, count in counts.items()}


def test_generated_data_meets_all_constraints(spark):
    raw = {
        f"raw_{table}": df for table, df in generate_shop(spark, SEED_CONFIG).items()
    }
    assert (
        union_by_name(audit(raw) for audit in (audit_keys, audit_checks, audit_parents))
        .filter("violations > 0")
        .isEmpty()
    )


def test_ids_are_contiguous_from_one(generated):
    for table in ("customers", "products", "orders"):
        assert sorted(row[0] for row in generated[table]) == list(
            range(1, getattr(SEED_CONFIG, table) + 1)
        )


def test_values_are_within_expected_ranges(generated):
    assert all(
        row.full_name and datetime(2020, 1, 1) <= row.created_at < NOW
        for row in generated["customers"]
    )
    assert all(
        row.name.isalpha() and row.name.istitle() and 10 <= row.price <= 1000
        for row in generated["products"]
    )
    assert {row.category for row in generated["products"]} == {
        "Electronics",
        "Books",
        "Home",
        "Clothing",
        "Toys",
    }
    assert all(
        NOW - timedelta(days=180) <= row.order_ts < NOW for row in generated["orders"]
    )

    prices = {row.product_id: row.price for row in generated["products"]}
    assert all(
        line.item_price == prices[line.product_id] for line in generated["order_items"]
    )


def test_statuses_line_counts_and_quantities_match_expected_distributions(generated):
    def close_to(expected):
        return pytest.approx(expected, abs=3 / math.sqrt(SEED_CONFIG.orders))

    lines = generated["order_items"]
    assert relative_frequencies(row.status for row in generated["orders"]) == close_to(
        {"new": 0.2, "paid": 0.7, "cancelled": 0.1}
    )
    assert relative_frequencies(
        Counter(line.order_id for line in lines).values()
    ) == close_to(dict.fromkeys(range(1, 11), 0.1))
    assert relative_frequencies(line.qty for line in lines) == close_to(
        dict.fromkeys(range(1, 6), 0.2)
    )


def test_generated_rows_depend_on_seed_but_not_partition_count(
    spark, generated, monkeypatch
):
    monkeypatch.setattr(seed, "ROWS_PER_TASK", 50)
    assert_rows_equal(
        seed.generate_order_items(spark, SEED_CONFIG), generated["order_items"]
    )
    assert (
        seed.generate_orders(spark, replace(SEED_CONFIG, seed=1)).collect()
        != generated["orders"]
    )


@pytest.mark.parametrize("lacking", ["customers", "products"])
def test_generates_no_orders_without_customers_or_products(spark, make_shop, lacking):
    assert queries.seed_shop_if_empty(
        spark, make_shop(**{lacking: []}).folder
    ).isEmpty()


def test_seed_query_returns_all_order_lines_at_source_scale(spark, make_shop):
    shop = generate_shop(spark, ShopRecipe(NOW, customers=5, products=4, orders=6))
    customers, products, orders = (
        {row[0]: row for row in shop[table].collect()} for table in list(shop)[:3]
    )

    def build_expected_row(line):
        order = orders[line.order_id]
        product = products[line.product_id]
        order_fields = (
            order.order_id,
            order.order_ts,
            order.status,
            order.customer_id,
            customers[order.customer_id].email,
        )
        return (
            *order_fields,
            product.product_id,
            product.category,
            line.qty,
            product.price,
        )

    assert_rows_equal(
        queries.seed_shop_if_empty(spark, make_shop().folder),
        map(build_expected_row, shop["order_items"].collect()),
    )


def test_skips_seeding_when_customers_exist(spark, make_shop, caplog):
    shop = make_shop(orders=[])
    assert not seed_if_empty(spark, shop, SEED_CONFIG)
    assert not shop.has_rows("orders") and "it has no orders" in caplog.text


def test_seeding_raises_when_only_products_exist(spark, make_shop):
    shop = make_shop(customers=[], orders=[], order_items=[])
    with pytest.raises(PartiallyPopulatedError, match="products"):
        seed_if_empty(spark, shop, SEED_CONFIG)
    assert not shop.has_rows("order_items")


def test_failed_seeding_raises_and_completes_on_rerun(spark, tmp_path, generated):
    shop = ParquetShopSource(spark, str(tmp_path))
    tables = generate_shop(spark, SEED_CONFIG)
    shop.create_tables()
    tables["products"] = tables["products"].withColumn(
        "name", raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        shop.fill(tables, repr(SEED_CONFIG))
    with pytest.raises(PartiallyPopulatedError):
        seed_if_empty(spark, shop, replace(SEED_CONFIG, products=1))
    assert seed_if_empty(spark, shop, SEED_CONFIG)
    for table, rows in generated.items():
        assert_rows_equal(shop.read(table), rows)
