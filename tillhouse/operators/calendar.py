"""Gap filling and lags for daily time series, without unpartitioned windows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, explode, lit, sequence


def fill_date_gaps(
    series: DataFrame, value_column: str, through: date | None = None
) -> DataFrame:
    """Zero-fill missing dates in a materialized series, from its first `date` to `through` (default: its last)."""
    days = sequence(F.min("date"), lit(through) if through else F.max("date"))
    date_spine = series.agg(days.alias("days")).select(explode("days").alias("date"))
    return date_spine.join(series, "date", "left").select(
        "date", coalesce(value_column, lit(0)).alias(value_column)
    )


def explode_lags(series: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Explode each row of a daily series into one row per `lag`, shifting `date` forward by that many days.

    Group the result by `date` to compute rolling totals. It includes dates past the series' end, which have no lag 0.
    """
    lagged = series.withColumn("lag", explode(lit(list(lags))))
    return lagged.withColumn("date", date_add("date", "lag"))
