"""Date and timestamp helpers.

Source timestamps are timezone-naive. Spark's `date_trunc` and Python datetime literals convert through the session
time zone, which shifts times that fall in a gap such as a DST transition, so this module avoids both.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)

from tillhouse.functions.ranges import any_of, merge_ranges
from tillhouse.schemas import TIME

EPOCH = datetime(1970, 1, 1)
GRAINS = ("day", "week", "month", "quarter", "year")


def timestamp_literal(value: date) -> Column:
    """Return a timezone-naive timestamp literal that supports predicate pushdown. A date is treated as midnight."""
    return lit(value.isoformat()).cast(TIME)


def literal(value: object) -> Column:
    """Return a literal like `F.lit`, but keep datetimes timezone-naive."""
    return timestamp_literal(value) if isinstance(value, datetime) else lit(value)


def truncate_to_seconds(column: str) -> Column:
    """Truncate fractional seconds, so that 23:59:59.9 does not round into the next day."""
    timestamp = col(column)
    # Time zone offsets are whole seconds, so the cast preserves the fractional part in any session time zone.
    micros = pmod(unix_micros(timestamp.cast("timestamp_ltz")), 1_000_000)
    return when(micros == 0, timestamp).otherwise(
        timestamp - micros * timedelta(microseconds=1)
    )


def get_timestamp_columns(df: DataFrame) -> list[str]:
    """Return the names of the timezone-naive timestamp columns."""
    return [field.name for field in df.schema if field.dataType == TIME]


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Truncate every timezone-naive timestamp column in `df` to whole seconds."""
    return df.withColumns(
        {name: truncate_to_seconds(name) for name in get_timestamp_columns(df)}
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Return the start of the hour containing `timestamp`."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        F.day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp`."""
    return to_date(timestamp)


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Test whether `column` falls on any of `days`. Unlike a `truncate_to_day` filter, this can be pushed down."""
    timestamp = col(column)
    date_ranges = merge_ranges(((day, day) for day in days), timedelta(days=1))
    bounds = (
        (
            timestamp_literal(first),
            timestamp_literal(datetime.combine(last, datetime.max.time())),
        )
        for first, last in date_ranges
    )
    return any_of([timestamp.between(start, end) for start, end in bounds])


def truncate_to_period(timestamp: Column | str, grain: str) -> Column:
    """Return the start date of the day, week (from Monday), month, quarter or year containing `timestamp`."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose one of {', '.join(GRAINS)}"
        )
    return (
        truncate_to_day(timestamp)
        if grain == "day"
        else trunc(truncate_to_day(timestamp), grain)
    )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return truncate_to_period(timestamp, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
