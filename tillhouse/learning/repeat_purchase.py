"""Repeat purchase prediction, which also identifies buyers at risk of churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillhouse.functions.dates import truncate_to_day
from tillhouse.learning.logistic import fit_logistic_regression
from tillhouse.models.sales import filter_paid_orders


def predict_repeat_purchase_probability(
    orders: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Return each existing buyer's probability of a paid order within `horizon_days` from `cutoff`, and the outcome.

    The model is trained on a snapshot from one horizon earlier, whose labels are all known by `cutoff`. If the
    history is too short for training, buyers are assumed to keep ordering at their historical rate.
    """
    training = _buyer_features_as_of(
        orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    daily_rate = col("past_orders") / (col("days_since_first") + horizon_days)
    features = [
        log1p(name)
        for name in (
            "past_orders",
            "recent_orders",
            "days_since_last",
            "days_since_first",
        )
    ]
    # Expected orders since the last purchase: inactivity is a stronger signal for frequent buyers.
    features.append(log1p(daily_rate * col("days_since_last")))
    probability = fit_logistic_regression(
        training, col("bought_again"), features, 1 - exp(-daily_rate * horizon_days)
    )
    buyers = _buyer_features_as_of(orders, cutoff, horizon_days)
    return buyers.select(
        "customer_id",
        "past_orders",
        "bought_again",
        probability.alias("buy_probability"),
    )


def _buyer_features_as_of(
    orders: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Compute each buyer's features at the start of `as_of_date`, and the `bought_again` label over the horizon."""
    age_days = datediff(lit(as_of_date), truncate_to_day("order_ts"))
    return (
        filter_paid_orders(orders)
        .groupBy("customer_id")
        .agg(
            count_if(age_days > 0).alias("past_orders"),
            count_if(age_days.between(1, horizon_days)).alias("recent_orders"),
            F.min(when(age_days > 0, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(col("past_orders") > 0)
    )
