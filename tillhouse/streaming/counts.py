"""Streams that count events per period, counting each event exactly once despite duplicate or late delivery.

Without a watermark, `dropDuplicates` would keep every event ID in the state store forever. Events are instead recorded
in a deduplication table sorted by period. Duplicates share a period, so each batch reads only the periods it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import truncate_to_day, truncate_to_hour
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys
from tillhouse.quality.gate import evaluate_email_gate
from tillhouse.schemas import (
    COUNT,
    DATE,
    ID,
    RATIO,
    TEXT,
    TIME,
    TableSpec,
    cast_to_schema,
    schema,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_foreach_batch_query

# Deduplication tables must be sorted by period, then by event ID.
SEEN_CHANGES = TableSpec(
    "seen_changes",
    schema(hour_start=TIME, change_id=ID, status=TEXT, batch_date=DATE),
    sort_key=("hour_start", "change_id"),
)
SEEN_SIGNUPS = TableSpec(
    "seen_signups",
    schema(received_date=DATE, signup_id=ID, email=TEXT),
    sort_key=("received_date", "signup_id"),
)

HOURLY_STATUS_COUNTS = TableSpec(
    "hourly_status_counts",
    schema(hour_start=TIME, status=TEXT, changes=COUNT, late_changes=COUNT),
)
SIGNUP_QUALITY_GATE = TableSpec(
    "signup_gate",
    schema(
        received_date=DATE,
        total_count=COUNT,
        null_count=COUNT,
        null_ratio=RATIO,
        status=TEXT,
    ),
)


def count_status_changes(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of total and late order changes per hour and status. Late means delivered on a later day."""

    def aggregate_changes(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("hour_start", "status").agg(
            count("*").alias("changes"),
            count_if(col("batch_date") > truncate_to_day("hour_start")).alias(
                "late_changes"
            ),
        )

    changes_df = feed.withColumn("hour_start", truncate_to_hour("changed_at"))
    return _start_deduplicated_counts(
        changes_df,
        warehouse.table(SEEN_CHANGES),
        warehouse.table(HOURLY_STATUS_COUNTS),
        aggregate_changes,
        every,
    )


def gate_signups(
    warehouse: Warehouse, signups: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily blank-email quality gate results for sign-ups. A failing day does not stop the stream."""
    dated_signups_df = signups.withColumn(
        "received_date", truncate_to_day("received_at")
    )
    dedup_table = warehouse.table(SEEN_SIGNUPS)
    results_table = warehouse.table(SIGNUP_QUALITY_GATE)
    return _start_deduplicated_counts(
        dated_signups_df,
        dedup_table,
        results_table,
        lambda df: evaluate_email_gate(df, "received_date"),
        every,
    )


def _start_deduplicated_counts(
    events_df: DataFrame,
    dedup_table: Table,
    target_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a query that appends new events to `dedup_table` and recounts their periods. Both steps are idempotent."""
    period_col, event_id_col = dedup_table.spec.sort_key

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return cast_to_schema(batch_df, dedup_table.spec.schema).distinct()

    def write_batch(batch_df: DataFrame) -> None:
        affected_periods = KeySet(
            materialize(batch_df.select(period_col).distinct()), period_col
        )
        dedup_table.append(
            batch_df.join(
                affected_periods.candidates(dedup_table.read_or_empty()),
                event_id_col,
                "left_anti",
            )
        )
        replace_keys(
            target_table,
            affected_periods,
            aggregate(affected_periods.matching(dedup_table.read())),
        )

    return start_foreach_batch_query(
        [target_table, dedup_table],
        events_df,
        write_batch,
        reduce=deduplicate,
        every=every,
    )
