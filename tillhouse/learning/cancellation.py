"""Order cancellation prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
)

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import line_amount
from tillhouse.learning.logistic import fit_logistic_regression
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import CANCELLED, PAID
from tillhouse.sources.scratch import materialize

# Each customer's cancellation rate is smoothed with this many pseudo-orders at the shop's overall rate.
PRIOR_ORDERS = 10
HOURS_PER_SLOT = 3


def predict_cancellation_risk(
    orders: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that each order on or after `cutoff` is cancelled rather than paid.

    The model is trained on settled orders before `cutoff`. Features are order value, line count, time of day and the
    cancellation rate of the customer's other training orders. The status of a scored order is not used.
    """
    is_scoring = col("order_ts") >= timestamp_literal(cutoff)
    is_training = ~is_scoring & col("status").isin(PAID, CANCELLED)
    was_cancelled = is_training & (col("status") == CANCELLED)
    outcome_aggs = [
        count("*").alias("settled"),
        count_if(was_cancelled).alias("cancelled"),
    ]

    training_orders = orders.filter(is_training)
    totals = training_orders.agg(*outcome_aggs).first()
    base_rate = (totals.cancelled + 1) / (totals.settled + 2)
    order_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum(line_amount()).alias("value")
    )
    with_history = skew_join(
        orders,
        training_orders.groupBy("customer_id").agg(*outcome_aggs),
        "customer_id",
        "left",
    )
    enriched = materialize(
        with_history.filter(is_scoring | is_training)
        .join(order_totals, "order_id", "left")
        .fillna(0)
    )

    # Leave-one-out encoding: exclude each training order from its customer's history to avoid target leakage.
    customer_rate = (
        col("cancelled") - was_cancelled.cast("int") + PRIOR_ORDERS * base_rate
    ) / (col("settled") - is_training.cast("int") + PRIOR_ORDERS)
    time_slot = floor(hour("order_ts") / HOURS_PER_SLOT)
    features = [
        log(customer_rate / (1 - customer_rate)),
        log1p(greatest("value", lit(0))),
        log1p("lines"),
        (col("lines") == 0).cast("int"),
        *((time_slot == i).cast("int") for i in range(24 // HOURS_PER_SLOT)),
    ]
    probability = fit_logistic_regression(
        enriched.filter(is_training), was_cancelled, features, untrained=lit(base_rate)
    )
    return enriched.filter(is_scoring).select(
        "order_id", "status", probability.alias("cancel_probability")
    )
