from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal_ordered, create_df, settings
from tillhouse.functions.dates import (
    truncate_to_hour,
    calendar_months_between,
    truncate_to_period,
    timestamp_literal,
    truncate_to_seconds,
)
from tillhouse.functions.draws import DeterministicRandom
from tillhouse.functions.money import line_amount, total, sum_or_zero
from tillhouse.functions.scatter import deterministic_salt
from tillhouse.functions.text import clean_email, is_blank
from tillhouse.schemas import ORDER_ITEMS, TEXT, TIME, schema


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_truncate_to_seconds_rounds_down_in_any_time_zone(spark, zone):
    # DST transitions in New York: 02:30 does not exist on 2024-03-10, and 01:30 is ambiguous on 2024-11-03.
    timestamps = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
    ]
    cases = [
        (ts + fraction, ts)
        for ts in timestamps
        for fraction in ("", ".000001", ".999999")
    ]
    timestamps_df = create_df(
        spark, schema(time=TIME), [(input_ts,) for input_ts, _ in cases] + [(None,)]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal_ordered(
            timestamps_df.select(truncate_to_seconds("time")),
            [(expected_ts,) for _, expected_ts in cases] + [(None,)],
        )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_ts = timestamp_literal(datetime(2024, 3, 10, 2, 30))
    assert_rows_equal_ordered(
        spark.range(1).select(dst_gap_ts, truncate_to_hour(dst_gap_ts)),
        [("2024-03-10 02:30", "2024-03-10 02:00")],
    )


def test_truncate_to_period_returns_first_day(spark):
    sunday_night = timestamp_literal(datetime(2024, 5, 19, 23, 59, 59))
    period_starts = (
        truncate_to_period(sunday_night, grain)
        for grain in ("day", "week", "month", "quarter", "year")
    )
    expected = ("2024-05-19", "2024-05-13", "2024-05-01", "2024-04-01", "2024-01-01")
    assert_rows_equal_ordered(spark.range(1).select(*period_starts), [expected])


def test_truncate_to_period_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        truncate_to_period("date", "fortnight")


def test_calendar_months_between_ignores_day_of_month(spark):
    month_diff = calendar_months_between(
        timestamp_literal(datetime(2024, 1, 1)),
        timestamp_literal(datetime(2023, 12, 31)),
    )
    assert spark.range(1).select(month_diff).first()[0] == 1


def test_clean_email_only_trims_spaces_and_lowercases_ascii(spark):
    emails_df = create_df(
        spark,
        schema(email=TEXT),
        [(" Ab@EXAMPLE.com ",), ("\tÉA ",), ("  ",), ("",), (None,)],
    )
    assert_rows_equal_ordered(
        emails_df.select(clean_email("email"), is_blank("email")),
        [
            ("ab@example.com", False),
            ("\tÉa ", False),
            ("", False),
            ("", True),
            (None, True),
        ],
    )


def test_totals_are_exact_beyond_64_bits(spark):
    lines_df = create_df(
        spark,
        ORDER_ITEMS,
        [(1, 1, 2**31 - 1, "9999999999.99")] * 3 + [(1, 1, None, "5.00")],
    )
    assert (
        int(lines_df.agg(total(line_amount())).first()[0].scaleb(2))
        == 3 * (2**31 - 1) * 999_999_999_999
    )


def test_total_is_null_and_sum_or_zero_is_zero_for_all_null_input(spark):
    lines_df = create_df(spark, ORDER_ITEMS, [(1, 1, None, "5.00")])
    assert_rows_equal_ordered(
        lines_df.agg(total(line_amount()), sum_or_zero(line_amount())), [(None, "0.00")]
    )


def test_deterministic_random_includes_both_bounds_and_respects_weights(spark):
    rng = DeterministicRandom(7, "id")
    samples_df = spark.range(10_000).select(
        rng.integer("die", 1, 6), rng.weighted_choice("coin", {"a": 3, "b": 1})
    )
    die_counts, coin_counts = map(Counter, zip(*samples_df.collect()))
    assert sorted(die_counts) == [1, 2, 3, 4, 5, 6]
    assert coin_counts["a"] == pytest.approx(7_500, abs=200)


@pytest.mark.parametrize(
    ("file_format", "distinct_numbers"), [("parquet", 100), ("json", 4)]
)
def test_salt_distributes_identical_rows_deterministically(
    spark, tmp_path, file_format, distinct_numbers
):
    path = str(tmp_path / "identical")
    spark.range(100, numPartitions=4).select(lit(1).alias("key")).write.save(
        path, file_format
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        duplicates_df = spark.read.load(path, file_format)
        first_salts, second_salts = (
            duplicates_df.select(deterministic_salt(duplicates_df)).collect()
            for _ in range(2)
        )
    assert first_salts == second_salts and len(set(first_salts)) == distinct_numbers
