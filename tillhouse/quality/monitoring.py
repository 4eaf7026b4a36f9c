"""Monitoring reports for detecting anomalous loads."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    median,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.functions.dates import (
    EPOCH,
    truncate_to_day,
    literal,
    timestamp_literal,
    truncate_to_seconds,
)
from tillhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group_key,
)
from tillhouse.functions.text import clean_email
from tillhouse.operators.calendar import explode_lags, fill_date_gaps
from tillhouse.operators.grouping import (
    count_occurrences,
    with_labels,
    union_by_name,
    summary_rows,
)
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import COUNT, INTEGER, TEXT, TIME
from tillhouse.sources.scratch import materialize

# Each day is compared with the same weekday in the previous four weeks, and flagged outside these baseline multiples.
BASELINE_LAGS = (7, 14, 21, 28)
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5
# A daily load lags the source by up to a day. A lag above this threshold means a run was missed.
STALE_AFTER = timedelta(hours=36)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        with_labels(df.agg(count("*").alias("row_count")), table_name=name)
        for name, df in tables.items()
    )


def measure_freshness(
    source_df: DataFrame, raw_df: DataFrame, column: str
) -> DataFrame:
    """Return one row comparing the latest source and raw timestamps in `column`, with the count of unloaded rows.

    Raw timestamps after the source's latest cannot have come from it, and are ignored so they do not mask an outage.
    """
    timestamp = truncate_to_seconds(column)
    source_until = literal(source_df.agg(F.max(timestamp)).first()[0]).cast(TIME)
    loaded_until = literal(
        raw_df.filter(timestamp <= source_until).agg(F.max(timestamp)).first()[0]
    ).cast(TIME)
    backlog_count = count_if(loaded_until.isNull() | (timestamp > loaded_until))
    is_within_limit = F.max(timestamp) <= loaded_until + STALE_AFTER
    return source_df.agg(
        F.max(timestamp).alias("source_until"),
        loaded_until.alias("loaded_until"),
        backlog_count.alias("waiting_rows"),
        when(backlog_count == 0, "current")
        .when(is_within_limit, "behind")
        .otherwise("stale")
        .alias("status"),
    )


def detect_volume_anomalies(raw_orders: DataFrame) -> DataFrame:
    """Compare daily order row counts with a baseline: 'low' suggests an outage, 'high' a duplicate load.

    The baseline is a median, so one outlier week does not trigger alerts in later weeks. Rows with a null timestamp
    or the 1970-01-01 placeholder are excluded.
    """
    dated_orders = raw_orders.filter(col("order_ts") > timestamp_literal(EPOCH))
    daily_counts = fill_date_gaps(
        materialize(
            count_occurrences(
                dated_orders, truncate_to_day("order_ts").alias("date"), name="rows"
            )
        ),
        "rows",
    )
    is_baseline = col("lag") > 0
    has_history = count_if(is_baseline) == len(BASELINE_LAGS)
    counts_with_baseline = (
        explode_lags(daily_counts, (0, *BASELINE_LAGS))
        .groupBy("date")
        .agg(
            F.max(when(~is_baseline, col("rows"))).alias("order_rows"),
            when(has_history, median(when(is_baseline, col("rows")))).alias(
                "usual_rows"
            ),
        )
    )
    actual = col("order_rows")
    baseline = col("usual_rows")
    alert = (
        when(actual < baseline * LOW_VOLUME, "low")
        .when(actual > baseline * HIGH_VOLUME, "high")
        .otherwise("normal")
    )
    return counts_with_baseline.filter(actual.isNotNull()).withColumn(
        "alert", when(baseline > 0, alert)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, blanks, padding, max length and approximate distinct count in one scan per table."""

    def build_partial_profiles(name: str, df: DataFrame) -> DataFrame:
        profiles = [_partial_profile(field) for field in df.schema]
        # Grouping an empty table yields no rows, so add a zero-count profile to keep its columns in the report.
        summaries = [
            summary_rows(df.groupBy(merge_group_key()), *profiles),
            summary_rows(df.filter(lit(False)), *profiles),
        ]
        return with_labels(union_by_name(summaries), table_name=name)

    return (
        union_by_name(build_partial_profiles(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("row_count", "null_count", "blank_count", "padded_count")
            ),
            F.max("max_length").alias("max_length"),
            distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )


def email_collisions(customers: DataFrame) -> DataFrame:
    """Return the accounts that share a normalized email, each with its group's size and oldest customer ID."""
    accounts = customers.select(
        "customer_id", "created_at", clean_email("email").alias("clean_email")
    )
    accounts = accounts.filter(col("clean_email") != "")
    duplicate_emails = (
        accounts.groupBy("clean_email")
        .agg(
            count("*").alias("accounts"),
            min_by("customer_id", struct("created_at", "customer_id")).alias(
                "oldest_customer_id"
            ),
        )
        .filter(col("accounts") > 1)
    )
    collisions = skew_join(accounts.drop("created_at"), duplicate_emails, "clean_email")
    return collisions.select(
        "customer_id", "clean_email", "accounts", "oldest_customer_id"
    )


def _partial_profile(field: StructField) -> dict:
    profile = {
        "column_name": field.name,
        "row_count": count("*"),
        "null_count": count_if(isnull(field.name)),
        "blank_count": lit(None).cast(COUNT),
        "padded_count": lit(None).cast(COUNT),
        "max_length": lit(None).cast(INTEGER),
        "sketch": distinct_sketch(field.name),
    }
    if field.dataType == TEXT:
        text = col(field.name)
        trimmed = trim(field.name)
        profile["blank_count"] = count_if(trimmed == "")
        profile["padded_count"] = count_if((trimmed != "") & (trimmed != text))
        profile["max_length"] = F.max(length(text))
    return profile
