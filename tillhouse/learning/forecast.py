"""Daily revenue forecasting with a linear trend and weekly seasonality."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    median,
    regr_sxx,
    regr_sxy,
    try_divide,
    weekday,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.models.sales import revenue_by_day
from tillhouse.operators.calendar import fill_date_gaps
from tillhouse.schemas import DATE, schema
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

# Ridge penalty in squared days. It halves the slope given three weeks of history and has little effect given twelve.
SLOPE_PENALTY = 700
# Each weekday's seasonal factor is shrunk towards 1 by a prior worth this many weeks of data.
PRIOR_WEEKS = 0.25


def forecast_revenue(
    orders: DataFrame, lines: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily revenue for `horizon_days` starting at `cutoff`, alongside actual revenue where available.

    The forecast is a linear trend fitted to all earlier days, times a seasonal factor per weekday. The factors are
    medians, so they are robust to promotions and outages. The slope is estimated within weekdays, so the weekday on
    which the history starts does not bias it. Both are regularized, so a shorter history gives a flatter forecast.
    """
    revenue = materialize(revenue_by_day(orders, lines))
    history = fill_date_gaps(
        revenue.filter(col("date") < lit(cutoff)),
        "revenue",
        through=cutoff - timedelta(days=1),
    )
    y = col("revenue").cast("double")
    x = datediff("date", lit(cutoff))

    by_weekday = history.groupBy(weekday("date").alias("weekday"))
    num_weeks = F.count("*")
    moments = by_weekday.agg(
        regr_sxy(y, x), regr_sxx(y, x), F.sum(y), F.sum(x), num_weeks
    )
    sxy, sxx, sum_y, sum_x, count = map(
        math.fsum, zip([0] * 5, *moments.drop("weekday").collect())
    )
    slope = sxy / (sxx + SLOPE_PENALTY)
    trend = greatest((sum_y - slope * sum_x) / max(count, 1) + slope * x, lit(0.0))
    factor = (num_weeks * median(try_divide(y, trend)) + PRIOR_WEEKS) / (
        num_weeks + PRIOR_WEEKS
    )
    seasonality = by_weekday.agg(factor.alias("factor"))

    future_dates = create_literal_df(
        orders.sparkSession,
        ([cutoff + timedelta(days=n)] for n in range(horizon_days)),
        schema(date=DATE),
    )
    forecast = F.round(trend * coalesce("factor", lit(1.0)), 2)
    return (
        future_dates.withColumn("weekday", weekday("date"))
        .join(seasonality, "weekday", "left")
        .join(revenue, "date", "left")
        .select(
            "date",
            coalesce_zero("revenue").alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
        )
    )
