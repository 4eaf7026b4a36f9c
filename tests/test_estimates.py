"""Tests that approximate aggregates stay within their error bounds of exact results computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_data_folder
from tillhouse.analytics import estimates, queries
from tillhouse.quality.queries import profile_raw_columns
from tillhouse.schemas import RAW_TABLE_SPECS, TEXT


def generate_high_cardinality_tables():
    """Extend the edge-case tables with more distinct buyers, products and order values than the sketches can store exactly."""
    rng = random.Random(6)
    tables = generate_edge_case_tables(seed=6)
    for order_id in range(10**6, 10**6 + 60_000):
        order_ts = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(40 * 86_400))
        product_id = rng.choices(
            [1, 2, 3, rng.getrandbits(40)], weights=[333, 5.5, 3.5, 658]
        )[0]
        for layer in ("src", "raw"):
            tables[f"{layer}_orders"].append(
                (order_id, order_id % 25_000, order_ts, "paid")
            )
            tables[f"{layer}_order_items"].append(
                (order_id, product_id, 1, Decimal(order_id**2 % 99_991) / 100)
            )
    return tables


@pytest.fixture(scope="module", params=["crowded", "odd", "empty"])
def tables(request):
    edge_case_tables = generate_edge_case_tables(seed=6)
    return (
        generate_high_cardinality_tables()
        if request.param == "crowded"
        else (
            edge_case_tables
            if request.param == "odd"
            else dict.fromkeys(edge_case_tables, [])
        )
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tables):
    return write_data_folder(tmp_path_factory.mktemp("estimates"), **tables)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_buyers(spark, tables, folder):
    buyers_by_day = defaultdict(list)
    for _, customer_id, order_ts, status in tables["raw_orders"]:
        if status == "paid" and None not in (customer_id, order_ts):
            buyers_by_day[order_ts.date()].append(customer_id)

    def approx_buyers(end_day, window_days):
        return approx_count(
            len(
                {
                    buyer
                    for offset in range(window_days)
                    for buyer in buyers_by_day.get(end_day - timedelta(days=offset), [])
                }
            )
        )

    expected = [
        (
            day,
            len(buyers_by_day[day]),
            approx_buyers(day, 1),
            approx_buyers(day, 7),
            approx_buyers(day, 30),
        )
        for day in sorted(buyers_by_day)
    ]
    assert (
        sorted(map(tuple, queries.approx_distinct_buyers(spark, folder).collect()))
        == expected
    )


def test_order_value_quantiles(spark, tables, folder):
    order_values = Counter()
    values_by_month = defaultdict(list)
    for order_id, _, qty, item_price in tables["src_order_items"]:
        order_values[order_id] += qty * item_price
    for order_id, _, order_ts, status in tables["src_orders"]:
        if status == "paid" and order_id in order_values:
            values_by_month[order_ts.date().replace(day=1)].append(
                order_values[order_id]
            )

    rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (month, len(values)) for month, values in values_by_month.items()
    )
    for month, order_count, *quantile_estimates in rows:
        values = sorted(values_by_month[month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.002) * order_count
            assert bisect_right(values, estimate) >= (quantile - 0.002) * order_count


def test_heavy_hitter_products(spark, tables, folder):
    line_counts = Counter(
        line[1] for line in tables["raw_order_items"] if line[1] is not None
    )
    rows = queries.approx_heavy_products(spark, folder).collect()
    total_lines = line_counts.total()
    reported_ids = {row.product_id for row in rows}
    assert reported_ids >= {
        product for product, count in line_counts.items() if count > 0.005 * total_lines
    }
    assert reported_ids <= {
        product
        for product, count in line_counts.items()
        if count >= 0.004 * total_lines
    }
    for row in rows:
        assert row[1:] == (
            pytest.approx(line_counts[row.product_id], abs=0.001 * total_lines),
            total_lines,
        )


def test_sketch_scales_with_min_share_and_rejects_too_small_values(spark):
    lines_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id % 15000 AS product_id"
    )
    assert (
        estimates.find_heavy_hitter_products(lines_df, min_share=0.00005)
        .filter("estimated_lines = 4")
        .count()
        == 15_000
    )
    with pytest.raises(ValueError, match="count smaller ones"):
        estimates.find_heavy_hitter_products(lines_df, min_share=0.00001)


def test_column_profiles(spark, tables, folder):
    def profile_column(column, values):
        non_null_values = [value for value in values if value is not None]
        text_stats = None, None, None
        if column.dataType == TEXT:
            trimmed_values = [value.strip(" ") for value in non_null_values]
            padded_count = sum(
                trimmed not in ("", value)
                for trimmed, value in zip(trimmed_values, non_null_values)
            )
            text_stats = (
                trimmed_values.count(""),
                padded_count,
                max(map(len, non_null_values), default=None),
            )
        return (
            len(values),
            len(values) - len(non_null_values),
            *text_stats,
            approx_count(len(set(non_null_values))),
        )

    expected = [
        (
            spec.name,
            column.name,
            *profile_column(column, [row[index] for row in tables[spec.name]]),
        )
        for spec in RAW_TABLE_SPECS.values()
        for index, column in enumerate(spec.schema)
    ]
    assert sorted(map(tuple, profile_raw_columns(spark, folder).collect())) == sorted(
        expected
    )
