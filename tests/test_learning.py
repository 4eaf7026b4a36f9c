"""Tests that models outperform simple baselines on a holdout period without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    write_data_folder,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.learning import queries, recommendations
from tillhouse.learning.cancellation import predict_cancellation_risk
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.repeat_purchase import predict_repeat_purchase_probability
from tillhouse.learning.segments import segment_buyers
from tillhouse.schemas import ORDER_ITEMS, ORDERS

CUTOFF = date(2024, 6, 1)
EDGE_CASE_TABLES = generate_edge_case_tables(seed=7)


@pytest.fixture
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture
def orders(spark):
    return create_df(spark, ORDERS, EDGE_CASE_TABLES["src_orders"])


@pytest.fixture
def lines(spark):
    return create_df(spark, ORDER_ITEMS, EDGE_CASE_TABLES["src_order_items"])


def flip_statuses_from_cutoff(orders_df):
    """On or after the cutoff, mark paid orders as cancelled and all other orders as paid."""
    flipped_status = when(col("status") == "paid", "cancelled").otherwise("paid")
    is_before_cutoff = col("order_ts") < timestamp_literal(CUTOFF)
    return orders_df.withColumn(
        "status", when(is_before_cutoff, col("status")).otherwise(flipped_status)
    )


def area_under_roc(labels, scores):
    positive_ranks = pd.Series(scores).rank()[list(labels)]
    num_positives = sum(labels)
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_forecast_outperforms_historical_mean_baseline(spark, sample):
    mean_revenue_sql = """
        SELECT sum(qty * item_price)::DOUBLE / (DATE '2024-06-17' - min(order_ts)::DATE)
        FROM src_orders JOIN src_order_items USING (order_id)
        WHERE status = 'paid' AND order_ts < '2024-06-17'
    """
    [(mean_revenue,)] = connect_duckdb(sample).sql(mean_revenue_sql).fetchall()
    _, actual, forecast = zip(*queries.forecast_daily_revenue(spark, sample).collect())
    actual = np.array(actual, dtype=float)
    assert np.abs(actual - forecast).mean() < np.abs(actual - mean_revenue).mean()


def test_forecast_captures_trend_and_seasonality_despite_missing_day(spark):
    def compute_revenue(offset):
        return (1_000 + 5 * offset) * (
            2 if (CUTOFF + timedelta(days=offset)).weekday() == 5 else 1
        )

    day_offsets = [offset for offset in range(-112, 0) if offset != -60]
    orders = create_df(
        spark,
        ORDERS,
        [
            (offset, 1, str(CUTOFF + timedelta(days=offset)), "paid")
            for offset in day_offsets
        ],
    )
    lines = create_df(
        spark,
        ORDER_ITEMS,
        [(offset, 1, compute_revenue(offset), "1.00") for offset in day_offsets],
    )
    forecast = [
        row.forecast_revenue
        for row in sorted(forecast_revenue(orders, lines, CUTOFF).collect())
    ]
    assert forecast == pytest.approx(
        [compute_revenue(offset) for offset in range(14)], rel=0.05
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample):
    labeled_rows = (
        queries.predict_order_cancellation(spark, sample)
        .where("status != 'new'")
        .collect()
    )
    labels = [row.status == "cancelled" for row in labeled_rows]
    scores = [row.cancel_probability for row in labeled_rows]
    assert area_under_roc(labels, scores) >= 0.60
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.04)


def test_repeat_purchase_model_meets_auc_threshold(spark, sample):
    _, _, labels, scores = zip(
        *queries.predict_repeat_purchase(spark, sample).collect()
    )
    assert area_under_roc(labels, scores) >= 0.75


def test_repeat_purchase_order_counts_and_labels_are_exact(orders):
    sales = [
        (customer, order_ts.date())
        for _, customer, order_ts, status in EDGE_CASE_TABLES["src_orders"]
        if status == "paid"
    ]
    past_order_counts = Counter(customer for customer, day in sales if day < CUTOFF)
    holdout_buyers = {
        customer for customer, day in sales if CUTOFF <= day <= date(2024, 6, 30)
    }
    expected = [
        (customer, count, customer in holdout_buyers)
        for customer, count in past_order_counts.items()
    ]
    assert_rows_equal(
        predict_repeat_purchase_probability(orders, CUTOFF).drop("buy_probability"),
        expected,
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda orders, lines: forecast_revenue(orders, lines, CUTOFF).drop(
            "actual_revenue"
        ),
        lambda orders, lines: predict_cancellation_risk(orders, lines, CUTOFF).drop(
            "status"
        ),
        lambda orders, lines: predict_repeat_purchase_probability(orders, CUTOFF).drop(
            "bought_again"
        ),
        lambda orders, lines: recommendations.recommend(orders, lines, CUTOFF),
    ],
    ids=["forecast", "cancellation", "repeat purchase", "recommendations"],
)
def test_holdout_labels_do_not_leak_into_predictions(orders, lines, predict):
    assert_rows_equal(
        predict(flip_statuses_from_cutoff(orders), lines),
        predict(orders, lines).collect(),
    )


@pytest.mark.parametrize(
    "history", [[], [(1, 1, "2024-05-31", "paid")], [(1, 1, "2024-05-31", "cancelled")]]
)
def test_probabilities_are_valid_with_insufficient_training_data(spark, lines, history):
    orders = create_df(spark, ORDERS, [*history, (2, 1, "2024-06-01", "new")])
    assert (
        0
        < predict_cancellation_risk(orders, lines, CUTOFF).first().cancel_probability
        < 1
    )
    assert all(
        0 < row.buy_probability < 1
        for row in predict_repeat_purchase_probability(orders, CUTOFF).collect()
    )


def test_empty_source_yields_zero_forecast_and_no_segments_or_recommendations(
    spark, tmp_path
):
    folder = write_data_folder(tmp_path)
    days = (date(2024, 6, day) for day in range(17, 31))
    assert_rows_equal(
        queries.forecast_daily_revenue(spark, folder),
        [(day, "0.00", 0.0) for day in days],
    )
    assert queries.customer_segments(spark, folder).isEmpty()
    assert queries.recommend_products(spark, folder).isEmpty()


def test_segments_form_compact_clusters(spark, sample):
    rows = np.array(
        [row[1:] for row in queries.customer_segments(spark, sample).collect()],
        dtype=float,
    )
    log_features = np.log1p(rows[:, :3])
    segments = rows[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == {1, 2, 3, 4, 5}

    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments).mean() >= 0.9
    assert ((scaled_features - centroids[segments - 1]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()


def test_buyers_with_identical_features_share_a_segment(spark):
    orders = create_df(spark, ORDERS, [(n, n, "2024-03-01", "paid") for n in range(6)])
    lines = create_df(spark, ORDER_ITEMS, [(n, 1, 1, "50.00") for n in range(3)])
    segments_df = segment_buyers(orders, lines).select("customer_id", "segment")
    assert_rows_equal(segments_df, [(n, 1 if n < 3 else 2) for n in range(6)])


def test_recommendations_outperform_popularity_baseline(spark, sample):
    purchases_sql = """
        SELECT DISTINCT customer_id, product_id, order_ts < '2024-06-01'
        FROM src_orders JOIN src_order_items USING (order_id)
        WHERE status = 'paid'
    """
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, is_before_cutoff in (
        connect_duckdb(sample).sql(purchases_sql).fetchall()
    ):
        (past_purchases if is_before_cutoff else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                [product for product in best_sellers if product not in purchased][:10]
            )
        )
        for customer, purchased in past_purchases.items()
    )
    recommendation_rows = queries.recommend_products(spark, sample).collect()
    assert (
        sum(
            row.product_id in holdout_purchases[row.customer_id]
            for row in recommendation_rows
        )
        > baseline_hits
    )


def test_each_buyer_gets_full_top_k_of_unpurchased_products(
    orders, lines, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 3)
    customer_by_order = {
        order[0]: order[1]
        for order in EDGE_CASE_TABLES["src_orders"]
        if order[3] == "paid" and order[2].date() < CUTOFF
    }
    past_purchases = defaultdict(set)
    for order_id, product_id, _, _ in EDGE_CASE_TABLES["src_order_items"]:
        if order_id in customer_by_order:
            past_purchases[customer_by_order[order_id]].add(product_id)
    sold_products = set().union(*past_purchases.values())

    rankings = defaultdict(dict)
    for customer, position, product in recommendations.recommend(
        orders, lines, CUTOFF
    ).collect():
        rankings[customer][position] = product
    assert rankings.keys() <= past_purchases.keys()
    for customer, purchased in past_purchases.items():
        expected_count = min(10, len(sold_products - purchased))
        assert sorted(rankings[customer]) == list(range(1, expected_count + 1))
        assert (
            len(set(rankings[customer].values()) & (sold_products - purchased))
            == expected_count
        )
