"""Substring deduplication using sparse suffix arrays organized into a logarithmic number of levels.

Each batch of documents gets a suffix array: a bucketed table of suffixes, sorted by their leading bytes (the head).
A shuffle-free bucketed merge join against the existing levels finds suffixes with matching heads. The array is then
added as level 0, and levels of equal size are merged into the next level, like carries in a binary counter
(Bentley and Saxe, 1980). After n batches, both the level count and the rewrites per suffix are at most log n.

See `suffixes` for why a sparse array finds every repeat. The arrays store only heads and offsets into the corpus.
"""

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.blocks import repartition_by_shard, compute_shard_bits
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    BucketedTable,
    join_results,
    document_key,
    eager_shuffle_cleanup,
    text_or_empty,
)
from tillhouse.llm.suffixes import (
    COMPARISON_FIELDS,
    HEAD_BYTES,
    SPAN_FIELDS,
    STRETCH_FIELDS,
    SUFFIX_FIELDS,
    choose_suffixes,
    compare_pieces,
    compare_stretches,
    cut_out,
    cut_stretches,
)
from tillhouse.llm.texts import map_batches
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizes import get_shuffle_partitions
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.scratch import materialize, scratch_scope

_SORT_COLUMNS = ["head", "piece"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WINDOWS_PER_SHARD = 1 << 21


class SuffixIndex:
    """Persistent suffix array index at `path` for finding repeated substrings of at least `min_bytes`.

    Later sessions can reopen the index by path; `min_bytes` and `buckets` apply only at creation. Concurrent writers
    are not supported. Levels superseded by a merge are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = 200,
        buckets: int | None = None,
    ):
        if min_bytes < HEAD_BYTES:
            raise ValueError(f"a repeat must have at least {HEAD_BYTES} bytes")
        self._spark = spark
        self._folder = StorageDirectory(spark, path)
        self._tables = {}
        state_files = sorted(
            name for name in self._folder.names() if name.endswith(".json")
        )
        initial_state = {
            "min_bytes": min_bytes,
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": [],
            "matches": {},
        }
        self._state = (
            json.loads(self._folder.read_text(state_files[-1]))
            if state_files
            else initial_state
        )

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables.values():
            table.close()

    @property
    def min_bytes(self) -> int:
        """The minimum length of a detectable repeat, in bytes."""
        return self._state["min_bytes"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, largest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, documents: DataFrame, batch_name: str) -> None:
        """Atomically index a batch and record its matches. Does nothing if `batch_name` is already indexed.

        `documents` should be read from storage so that retried tasks see their rows in the same order.
        """
        if batch_name in self._state["matches"]:
            return
        levels = list(self._state["levels"])
        keyed = documents.select(*document_key(), text_or_empty().alias("text"))
        with eager_shuffle_cleanup(self._spark):
            size, array_path = 1, self._store(
                map_batches(
                    keyed, partial(choose_suffixes, self.min_bytes), SUFFIX_FIELDS
                )
            )
            matches_path = self._folder.new_subfolder()
            self._merge_scan(array_path, (path for _, path in levels)).write.parquet(
                matches_path
            )
            while levels and levels[-1][0] == size:
                size, array_path = 2 * size, self._merged(levels.pop()[1], array_path)
        state = self._state | {
            "levels": [*levels, (size, array_path)],
            "matches": self._state["matches"] | {batch_name: matches_path},
        }
        self._folder.create_text(
            f"{len(state['matches']):010d}.json", json.dumps(state)
        )
        self._state = state
        self._folder.discard_made(
            keep=frozenset(
                [*(path for _, path in state["levels"]), *state["matches"].values()]
            )
        )

    def matched_suffixes(self, batch_names: Iterable[str] | None = None) -> DataFrame:
        """Return suffixes from any batch involved in the matches recorded for `batch_names` (default: all batches)."""
        match_paths = [
            self._state["matches"][name]
            for name in (self._state["matches"] if batch_names is None else batch_names)
        ]
        if not match_paths:
            return self._spark.createDataFrame([], SUFFIX_FIELDS)
        heads = materialize(
            self._spark.read.schema("head binary, piece int")
            .parquet(*match_paths)
            .distinct()
        )
        arrays = [self._read(path) for _, path in self._state["levels"]]
        unsalted = (
            array.filter(col("piece") == 0).join(heads, _SORT_COLUMNS, "left_semi")
            for array in arrays
        )
        salted = skew_join(
            union_by_name(arrays).filter(col("piece") != 0),
            heads.select("head"),
            "head",
            "left_semi",
        )
        return union_by_name([*unsalted, salted])

    def _merge_scan(self, array_path: str, level_paths: Iterable[str]) -> DataFrame:
        """Return the heads that are duplicated within the array at `array_path` or also occur in a given level."""
        is_first = col("piece") == 0
        is_duplicate = (count("*") > 1) | bool_or(
            col("repeated") | (col("periodic") > 0)
        )
        heads = (
            self._read(array_path)
            .filter(is_first)
            .groupBy(_SORT_COLUMNS)
            .agg(is_duplicate.alias("matched"))
        )
        for path in level_paths:
            stored_heads = (
                self._read(path)
                .filter(is_first)
                .select(*_SORT_COLUMNS, lit(True).alias("stored"))
            )
            heads = heads.join(stored_heads.hint("merge"), _SORT_COLUMNS, "left")
            heads = heads.select(
                *_SORT_COLUMNS, coalesce("stored", "matched").alias("matched")
            )
        return heads.filter("matched").select(_SORT_COLUMNS).distinct()

    def _merged(self, *level_paths: str) -> str:
        # Spark preserves bucketing in a union only for row-based input, which any filter forces.
        return self._store(
            union_by_name(
                self._read(path).filter(isnotnull("head")) for path in level_paths
            )
        )

    def _store(self, suffixes: DataFrame) -> str:
        path = self._folder.new_subfolder()
        self._table(path).append(suffixes)
        return path

    def _read(self, path: str) -> DataFrame:
        return self._table(path).read()

    def _table(self, path: str) -> BucketedTable:
        if path not in self._tables:
            self._tables[path] = BucketedTable(
                self._spark, path, SUFFIX_FIELDS, _SORT_COLUMNS, self._state["buckets"]
            )
        return self._tables[path]


def remove_repeats(
    documents: DataFrame,
    index: SuffixIndex,
    batch_names: Iterable[str] | None = None,
    piece_size: int = 1024,
) -> DataFrame:
    """Remove every repeated substring of at least `index.min_bytes` from the indexed `documents`.

    Returns one row per input row with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as `start` and `end`
    byte offsets) and `kept` (the remaining bytes). A span boundary can split a multibyte character. All occurrences are
    removed, including overlapping ones and those within one document, but matches never cross document boundaries.
    If `batch_names` is given, only matches involving those batches are processed.

    Null text is treated as empty. Short texts are unchanged and long texts are searched in full. Duplicate rows count
    as repeats of each other, and null or duplicate IDs are allowed. Groups of more than `piece_size` suffixes with the
    same head are split across tasks.
    """
    with scratch_scope(documents.sparkSession) as keep, eager_shuffle_cleanup(
        documents.sparkSession
    ):
        spans = _find_repeated_spans(
            documents,
            materialize(index.matched_suffixes(batch_names)),
            index.min_bytes,
            piece_size,
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_document = keep(
            spans.groupBy(DOCUMENT_KEY).agg(sorted_spans.alias("spans"))
        )
    candidates, unmatched = join_results(documents, spans_by_document)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    deduplicated = map_batches(
        candidates.select("doc_id", text_or_empty().alias("text"), "spans"),
        cut_out,
        schema,
    )
    full_text = text_or_empty().cast("binary")
    return deduplicated.union(
        unmatched.select(
            "doc_id",
            length(full_text).cast("long"),
            F.array().cast(_SPANS_TYPE),
            full_text,
        )
    )


def _find_repeated_spans(
    documents: DataFrame, suffixes: DataFrame, window: int, piece_size: int
) -> DataFrame:
    """Extract the stretches of the matched `suffixes` and find duplicate windows among those with the same head."""
    head_stats = suffixes.groupBy("head").agg(
        ceil(count("*") / piece_size).alias("pieces"),
        F.sum("windows").alias("all_windows"),
    )
    skewed_heads = materialize(head_stats.filter(col("pieces") > 1))
    shard_bits = compute_shard_bits(
        skewed_heads.agg(F.sum("all_windows")).first()[0] or 0, _WINDOWS_PER_SHARD
    )

    start = (col("position") - col("lead")).cast("long").alias("start")
    group_key = xxhash64(
        "head", pmod(xxhash64("key_hash", "position"), "pieces")
    ).alias("group")
    request = struct(
        group_key, col("pieces").isNotNull().alias("is_split"), start, "windows"
    )
    # Deduplicate requests from duplicate rows; after the join, each copy still emits its own stretch.
    requests = skew_join(suffixes, skewed_heads, "head", "left").groupBy(DOCUMENT_KEY)
    texts = join_results(
        documents, materialize(requests.agg(collect_set(request).alias("wanted")))
    )[0]
    texts = texts.filter(col("wanted").isNotNull()).select(
        *DOCUMENT_KEY, "text", "wanted"
    )
    stretches = map_batches(texts, partial(cut_stretches, window), STRETCH_FIELDS)

    grouped = stretches.repartition("group").sortWithinPartitions("group")
    compared = materialize(
        map_batches(
            grouped, partial(compare_stretches, window, shard_bits), COMPARISON_FIELDS
        )
    )
    blocks = repartition_by_shard(
        compared.filter(col("shard").isNotNull()).select("shard", "hashes", "numbers"),
        shard_bits,
    )
    return union_by_name(
        [
            compared.filter(col("shard").isNull()).select(
                *DOCUMENT_KEY, "start", "end"
            ),
            map_batches(blocks, partial(compare_pieces, window), SPAN_FIELDS),
            suffixes.filter("periodic > 0").select(
                *DOCUMENT_KEY, start, (start + col("periodic")).alias("end")
            ),
        ]
    )
