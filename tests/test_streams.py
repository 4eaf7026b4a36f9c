"""Tests that streams fed in micro-batches, with restarts in between, match a single batch run over all rows."""

import os
import random
import time
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    reopen_warehouse,
    stopping_after,
    write_parquet_file,
)
from tillhouse.changes.marts import LIVE_CATEGORY_SALES, LIVE_SALES_DAILY
from tillhouse.changes.versions import CURRENT_ORDERS
from tillhouse.plain_sql import plain_sql
from tillhouse.schemas import ORDER_FEED
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.streaming import queries
from tillhouse.streaming.counts import HOURLY_STATUS_COUNTS, SIGNUP_QUALITY_GATE
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.orders import DELIVERED_ORDERS, ORDER_TOTALS
from tillhouse.streaming.overdue import OVERDUE_ORDERS

NUM_BATCHES = 3
STREAMED_TABLES = ("order_feed", "customer_signups", "src_orders", "raw_order_items")


def split_randomly(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[batch_index::NUM_BATCHES] for batch_index in range(NUM_BATCHES)]


def split_by_batch_date(feed):
    """Split the feed into three batches of consecutive `batch_date` values."""
    days = sorted({row[-1] for row in feed})
    batch_by_day = {
        day: min(day_index // 30, NUM_BATCHES - 1) for day_index, day in enumerate(days)
    }
    return [
        [row for row in feed if batch_by_day[row[-1]] == batch_index]
        for batch_index in range(NUM_BATCHES)
    ]


def write_batch_file(folder, table, batch_index, rows):
    """Add a file to a table, backdating its mtime to a month before the previous batch's to simulate late arrival."""
    file = folder / f"{table}.parquet" / f"{batch_index}.parquet"
    mtime = time.time() - batch_index * 30 * 86_400
    write_parquet_file(file, INPUT_SCHEMAS[table], rows)
    os.utime(file, (mtime, mtime))


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (queries.stream_incremental_orders, DELIVERED_ORDERS),
        (queries.stream_order_upsert, CURRENT_ORDERS),
        (queries.stream_sales_daily, LIVE_SALES_DAILY),
        (queries.stream_sales_by_day_category, LIVE_CATEGORY_SALES),
        (queries.stream_order_totals, ORDER_TOTALS),
        (queries.stream_hourly_status_counts, HOURLY_STATUS_COUNTS),
        (queries.stream_signup_email_gate, SIGNUP_QUALITY_GATE),
        (queries.stream_overdue_orders, OVERDUE_ORDERS),
    ],
)
def test_stream_result_is_independent_of_batching_and_restarts(
    tmp_path, warehouse, query, spec
):
    folder = tmp_path / "data"
    tables = generate_edge_case_tables(seed=4)
    batches = {table: split_randomly(tables[table]) for table in STREAMED_TABLES}
    if spec is DELIVERED_ORDERS:
        # Exclude orders dated after their batch date so that the cursor advances in every batch.
        batches["order_feed"] = split_by_batch_date(
            [row for row in tables["order_feed"] if row[3].date() <= row[-1]]
        )
    for table in tables.keys() - STREAMED_TABLES:
        write_batch_file(folder, table, 0, tables[table])

    def run_stream():
        STREAM_JOBS[spec.name](
            reopen_warehouse(warehouse), str(folder), None
        ).awaitTermination()

    # A micro-batch commits up to three tables. Crash after the first commit twice, then after the second commit.
    for batch_index, commits_before_crash in enumerate((1, 1, 2)):
        for table in STREAMED_TABLES:
            write_batch_file(folder, table, batch_index, batches[table][batch_index])
        expectation = pytest.raises if commits_before_crash == 1 else suppress
        with stopping_after(commits_before_crash), expectation(StreamingQueryException):
            run_stream()
        run_stream()
    assert_matches_sql(warehouse.read(spec), folder, plain_sql(query))


def test_stream_reads_feed_partitioned_by_batch_date(spark, tmp_path, warehouse):
    versions = [
        (n, n, 1, day, "new", day, day)
        for n, day in enumerate(["2024-03-01", "2024-03-02"])
    ]
    create_df(spark, ORDER_FEED, versions).write.parquet(
        str(tmp_path / "order_feed.parquet"), partitionBy="batch_date"
    )
    STREAM_JOBS[DELIVERED_ORDERS.name](
        warehouse, str(tmp_path), None
    ).awaitTermination()
    assert_rows_equal(
        warehouse.read(DELIVERED_ORDERS),
        [(day, n, 1, day, "new") for n, *_, day in versions],
    )


def test_overdue_alert_fires_without_order_update_and_is_retracted(tmp_path, warehouse):
    feed_dir = tmp_path / "order_feed.parquet"
    feed_dir.mkdir()
    stream = STREAM_JOBS[OVERDUE_ORDERS.name](
        warehouse, str(tmp_path), "100 milliseconds"
    )

    def ingest_and_read_alerts(change_id, order_id, status, changed_at):
        version = (change_id, order_id, 1, changed_at, status, changed_at, "2024-03-09")
        # Write to a temporary file and rename it atomically so the stream never reads a partial file.
        write_parquet_file(tmp_path / "draft", ORDER_FEED, [version])
        (tmp_path / "draft").rename(feed_dir / f"{change_id}.parquet")
        stream.processAllAvailable()
        return warehouse.read(OVERDUE_ORDERS)

    try:
        assert_rows_equal(
            ingest_and_read_alerts(1, 10, "new", "2024-03-01 09:00:00"), []
        )
        assert_rows_equal(
            ingest_and_read_alerts(2, 11, "paid", "2024-03-02 09:00:00"), []
        )
        assert_rows_equal(
            ingest_and_read_alerts(3, 12, "paid", "2024-03-02 09:00:00.000001"),
            [(10, "2024-03-01 09:00:00", None)],
        )
        assert_rows_equal(
            ingest_and_read_alerts(4, 10, "paid", "2024-03-02 09:00:00"), []
        )
    finally:
        stream.stop()


def test_stream_counts_lines_arriving_before_or_after_their_order(tmp_path, warehouse):
    for table in ("order_feed", "src_order_items"):
        (tmp_path / f"{table}.parquet").mkdir()
    stream = STREAM_JOBS[LIVE_SALES_DAILY.name](
        warehouse, str(tmp_path), "100 milliseconds"
    )
    day = "2024-03-01"

    def ingest_and_read_mart(table, row):
        write_parquet_file(tmp_path / "draft", INPUT_SCHEMAS[table], [row])
        (tmp_path / "draft").rename(
            tmp_path / f"{table}.parquet" / f"{time.time_ns()}.parquet"
        )
        stream.processAllAvailable()
        return warehouse.read(LIVE_SALES_DAILY)

    try:
        assert_rows_equal(
            ingest_and_read_mart("src_order_items", (10, 1, 1, "20.00")), []
        )
        assert_rows_equal(
            ingest_and_read_mart("order_feed", (1, 10, 1, day, "paid", day, day)),
            [(day, 1, "20.00")],
        )
        assert_rows_equal(
            ingest_and_read_mart("order_feed", (2, 11, 1, day, "paid", day, day)),
            [(day, 1, "20.00")],
        )
        assert_rows_equal(
            ingest_and_read_mart("src_order_items", (11, 1, 2, "3.00")),
            [(day, 2, "26.00")],
        )
    finally:
        stream.stop()


def test_stream_uses_rocksdb_state_store_with_default_session(
    spark, tmp_path, warehouse
):
    write_batch_file(
        tmp_path,
        "order_feed",
        0,
        [(1, 10, 1, "2024-03-01", "new", "2024-03-01", "2024-03-01")],
    )
    stream = STREAM_JOBS[OVERDUE_ORDERS.name](warehouse, str(tmp_path), None)
    stream.awaitTermination()
    assert "rocksdbPutCount" in stream.recentProgress[0].stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
