"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.session import with_settings
from tillhouse.sources.filesystem import StorageDirectory

# Limits the broadcast hash table to about 100 MB. Larger ID sets fall back to a shuffle join.
MAX_BROADCAST_IDS = 2_000_000
DOCUMENT_KEY = ["key_id", "key_hash"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, a composite key that distinguishes documents with null or duplicate IDs."""
    key_id = coalesce(col("doc_id").cast("long"), lit(0))
    return [
        key_id.alias("key_id"),
        xxhash64(text_or_empty(), "doc_id").alias("key_hash"),
    ]


def deterministic_uniform(salt: str, *key_cols: Column | str) -> Column:
    """Hash `salt` and `key_cols` to a uniform value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *key_cols), 11) / float(1 << 53)


def count_by_class(df: DataFrame, label: str) -> dict:
    """Return the row count per class, ordered by descending count and then by name."""
    return dict(
        sorted(df.groupBy(label).count().collect(), key=lambda row: (-row[1], row[0]))
    )


def stratified_sample(
    df: DataFrame, label: str, class_counts: Mapping, per_class: int
) -> DataFrame:
    """Deterministically sample about `per_class` documents per class, keeping smaller classes in full."""
    class_size = coalesce(
        *(when(col(label) == name, count) for name, count in class_counts.items()),
        lit(0),
    )
    return df.filter(
        deterministic_uniform("training sample", "doc_id") * class_size < per_class
    )


def split_into_id_batches(rows: DataFrame, batches: int) -> list[DataFrame]:
    """Split `rows` into at most `batches` ascending `doc_id` ranges of similar size. Null IDs go in the last one."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        rows.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batch_dfs, remaining = [], rows
    for boundary in sorted(set(boundaries or [])):
        batch_dfs.append(remaining.filter(col("doc_id") <= boundary))
        remaining = rows.filter((col("doc_id") > boundary) | col("doc_id").isNull())
    return [*batch_dfs, remaining]


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by a null-safe join on `doc_id` with the materialized `ids`.

    Small ID sets are broadcast to avoid shuffling the text.
    """
    lookup_ids = ids.select(col("doc_id").alias("listed_id")).alias("listed")
    if lookup_ids.count() <= MAX_BROADCAST_IDS:
        lookup_ids = broadcast(lookup_ids)
    docs = documents.alias("given")
    join_condition = col("given.doc_id").eqNullSafe(col("listed.listed_id"))
    return docs.join(lookup_ids, join_condition, "left_semi"), docs.join(
        lookup_ids, join_condition, "left_anti"
    )


def join_results(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Left-join `doc_id` and `text` with the materialized `results` on `DOCUMENT_KEY`.

    Returns the joined rows and, separately, rows known to have no match. If `results` is small enough to broadcast its
    IDs, documents with no matching ID go in the second DataFrame and are not shuffled.
    """
    keyed = documents.select("doc_id", col("text").cast("string"), *document_key())
    candidates = keyed
    unmatched = keyed.filter(lit(False))
    if results.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(results.select("key_id"))
        candidates = keyed.join(ids, "key_id", "left_semi")
        unmatched = keyed.join(ids, "key_id", "left_anti")
    return candidates.join(results, DOCUMENT_KEY, "left"), unmatched.select(
        "doc_id", "text"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each action instead of on garbage collection."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class BucketedTable:
    """Parquet table at `path`, bucketed and sorted by `key` so joins and aggregations on that key avoid a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered under a name derived from its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str,
        key: Sequence[str],
        buckets: int,
    ):
        directory = StorageDirectory(spark, path)
        directory.create()
        self._spark = spark
        self._key = key
        self._buckets = buckets
        self._name = f"sorted_{sha256(directory.path.encode()).hexdigest()[:24]}"
        location = directory.path.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(key)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({fields}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self._spark.table(self._name)

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the table's bucketing."""
        return rows.repartition(self._buckets, *self._key)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, writing one sorted file per bucket."""
        # Input from an identically bucketed table skips the shuffle, so it must be read with a bucketed scan.
        with with_settings(
            self._spark,
            {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
        ):
            self.aligned(rows.select(*self.read().columns)).write.insertInto(self._name)

    def close(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
