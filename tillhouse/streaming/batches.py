"""Write streams to warehouse tables with `foreachBatch`."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.compaction import compact_small_files
from tillhouse.session import with_settings
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table

# Some streams keep one state row per order, so store state on disk rather than on the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def start_foreach_batch_query(
    tables: Sequence[Table],
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    *,
    reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `reduce` to each micro-batch, materializes it and passes it to `write_batch`.

    A streaming aggregation emits only the updated groups, with their cumulative values. Spark replays an uncommitted
    batch on restart, so `write_batch` must be idempotent on `tables`. The checkpoint is stored with the first table,
    the job's target, because neither is usable without the other.
    """
    target_table = tables[0]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(target_table.spark):
            write_batch(materialize(reduce(batch_df), target_table.spark))
        for table in tables:
            compact_small_files(table)

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts. Cluster-level settings take precedence.
    cluster_conf = stream_df.sparkSession.sparkContext.getConf()
    state_store_settings = {
        key: cluster_conf.get(key, value)
        for key, value in ROCKSDB_STATE_STORE_SETTINGS.items()
    }
    with _query_start_lock, with_settings(stream_df.sparkSession, state_store_settings):
        return writer.start(checkpointLocation=f"{target_table.root}/checkpoint")
