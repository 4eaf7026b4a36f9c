"""Entry points that train and apply the models using the shop's tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.cancellation import predict_cancellation_risk
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.repeat_purchase import predict_repeat_purchase_probability
from tillhouse.learning.segments import segment_buyers
from tillhouse.sources.inputs import read_input, read_sales


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 17)
) -> DataFrame:
    """Return forecast and actual revenue for the two weeks starting at `cutoff`."""
    return forecast_revenue(*read_sales(spark, data_dir), cutoff)


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict the probability that each order on or after `cutoff` is cancelled rather than paid."""
    return predict_cancellation_risk(*read_sales(spark, data_dir), cutoff)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Return the 30-day repeat purchase probability and actual outcome for each buyer before `cutoff`."""
    return predict_repeat_purchase_probability(
        read_input(spark, data_dir, "src_orders"), cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and spend."""
    return segment_buyers(*read_sales(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Rank the top ten products that each existing buyer had not purchased before `cutoff`."""
    return recommend(*read_sales(spark, data_dir), cutoff)
