"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import StorageDirectory

_scratch_scope: ContextVar[StorageDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new scratch directory path that every executor can access."""
    return (_scratch_scope.get() or _get_app_scratch_dir(spark)).new_subfolder()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read it back with `spark`, which defaults to the DataFrame's session.

    Like `checkpoint`, this truncates the lineage. Parquet also enables column pruning in later scans and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    return _store(_scratch_scope.get(), spark or rows.sparkSession, rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the directories that `materialize` and `new_scratch_path` allocated within the block.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    outer_dir = _scratch_scope.get()
    inner_dir = _get_app_scratch_dir(spark)
    _scratch_scope.set(inner_dir)
    try:
        yield partial(_store, outer_dir, spark)
    finally:
        _scratch_scope.set(outer_dir)
        inner_dir.discard_made()


def _store(
    folder: StorageDirectory | None, spark: SparkSession, rows: DataFrame
) -> DataFrame:
    path = (folder or _get_app_scratch_dir(spark)).new_subfolder()
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> StorageDirectory:
    """This application's part of `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir()
    return StorageDirectory(spark, f"{checkpoint_dir}/tillhouse-{sc.applicationId}")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
