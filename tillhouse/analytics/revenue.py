"""Revenue time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import total
from tillhouse.models.sales import revenue_by_day
from tillhouse.operators.calendar import explode_lags, fill_date_gaps
from tillhouse.sources.scratch import materialize


def compute_running_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return daily revenue with rolling seven-day and month-to-date totals and the week-over-week ratio."""
    lag, revenue = col("lag"), col("revenue")
    rolling_totals = (
        explode_lags(
            fill_date_gaps(materialize(revenue_by_day(orders, lines)), "revenue"),
            range(14),
        )
        .groupBy("date")
        .agg(
            total(when(lag == 0, revenue)).alias("revenue"),
            total(when(lag < 7, revenue)).alias("revenue_7d"),
            total(when(lag >= 7, revenue)).alias("week_before"),
        )
    )
    return rolling_totals.filter(revenue.isNotNull()).select(
        "date",
        "revenue",
        "revenue_7d",
        F.sum(revenue)
        .over(Window.partitionBy(truncate_to_month("date")).orderBy("date"))
        .alias("month_to_date"),
        try_divide(
            col("revenue_7d").cast("double"), col("week_before").cast("double")
        ).alias("week_ratio"),
    )
