"""Exact deduplication against a persistent index of text digests, using only DataFrame operations.

The index is bucketed and sorted by digest. Each new batch is reduced to its distinct digests, and a sort-merge
anti-join finds those missing from the index, which are then appended. Only the new digests are shuffled, never the index.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, struct

from tillhouse.llm.frames import (
    BucketedTable,
    split_into_id_batches,
    split_by_ids,
    pack_row,
    text_or_empty,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizes import get_shuffle_partitions
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.scratch import materialize, scratch_scope

DIGEST_COLUMN = "text_sha256"
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_LAYOUT_FILE = "layout.json"


def text_digest() -> Column:
    """Return the hex SHA-256 of `text` with ASCII whitespace runs collapsed to one space. Null is treated as empty."""
    return sha2(
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    ).alias(DIGEST_COLUMN)


class DigestIndex:
    """Persistent index mapping each text digest seen so far to the ID of its canonical document (`keep_id`).

    Later sessions can reopen the index by `path`. `buckets` applies only when the index is created; allow about five
    million texts per bucket. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        directory = StorageDirectory(spark, path)
        if not directory.has(_LAYOUT_FILE):
            directory.create_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        buckets = json.loads(directory.read_text(_LAYOUT_FILE))["buckets"]
        self._table = BucketedTable(
            spark,
            f"{path}/digests",
            f"{DIGEST_COLUMN} string, keep_id long",
            [DIGEST_COLUMN],
            buckets,
        )

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_) -> None:
        self._table.close()

    def read(self) -> DataFrame:
        """Return all index entries."""
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return each digest that is not yet indexed, with its minimum `doc_id` as `keep_id`."""
        # Without materializing, Spark joins before aggregating, sending all duplicates of a text to one task.
        min_ids = materialize(
            digests.groupBy(DIGEST_COLUMN).agg(F.min("doc_id").alias("keep_id"))
        )
        return self._table.aligned(min_ids).join(
            self.read().hint("merge"), DIGEST_COLUMN, "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the `unseen` digests. Idempotent: a rerun, even after a partial failure, adds only missing entries."""
        with scratch_scope(digests.sparkSession):
            self._table.append(self.unseen(digests))

    def absorb(self, other: "DigestIndex") -> None:
        """Merge in the entries of `other` that are missing from this index. Idempotent, and leaves `other` unchanged.

        Every batch adds one file per bucket. Merging into a new index compacts these to a single sorted file per
        bucket, and allows a higher bucket count.
        """
        self.add(other.read().withColumnRenamed("keep_id", "doc_id"))


def mark_exact_duplicates(
    documents: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Add the documents to `index` and return, per row, `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    The canonical document for a text is the first one indexed; within a call, it is the one with the lowest ID.
    `group_size` counts the text's rows in this call. Documents are indexed in `batches` ascending ID ranges, which
    limits the work lost on failure and does not change the result.

    Null and empty texts are equal, and texts are hashed without truncation. Duplicate rows are each counted and get
    the same result. Null IDs sort last, so they are kept only if no row with a non-null ID has the same text.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        digests = materialize(documents.select("doc_id", text_digest()))
        for batch in split_into_id_batches(digests, batches):
            index.add(batch)
        groups = (
            digests.groupBy(DIGEST_COLUMN)
            .agg(count("*").alias("group_size"))
            .join(index.read(), DIGEST_COLUMN)
        )
        is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return persist_result(
            skew_join(digests, groups, DIGEST_COLUMN).select(
                "doc_id", "keep_id", "group_size", is_canonical, DIGEST_COLUMN
            )
        )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates` with all their columns, deduplicated by ID and text.

    Only duplicated texts are rehashed; unique texts pass straight through.
    """
    dedup_results = mark_exact_duplicates(documents, index, batches)
    duplicates = dedup_results.filter(~col("kept") | (col("group_size") > 1))
    duplicate_docs, unique_docs = split_by_ids(documents, duplicates)
    candidates = duplicate_docs.select(
        struct("doc_id", text_digest()).alias("claim"), pack_row()
    )
    canonical_keys = (
        dedup_results.filter("kept")
        .select(struct("doc_id", DIGEST_COLUMN).alias("claim"))
        .distinct()
    )
    return unique_docs.union(
        candidates.dropDuplicates(["claim"])
        .join(canonical_keys, "claim", "left_semi")
        .select("row.*")
    )
