"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame operations.

Each benchmark item is split into sliding word windows, each represented as a set of positional shingles. For any
ordering of that set, a document span with enough overlap must contain one of its first few shingles (the prefix).
Ordering by ascending corpus frequency makes chance matches rare, so only the prefix is joined with the documents.
Each match determines the window's alignment. Length and position filters prune candidates that cannot fit or reach
the required overlap, and the rest are verified word by word.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import ascii_lower
from tillhouse.llm.frames import split_by_ids, text_or_empty
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_scope

# Words are delimited by any non-alphanumeric ASCII character.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limits the broadcast hash table to about 100 MB. Larger benchmarks take one corpus scan per chunk of this size.
SHINGLES_PER_PASS = 4_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 3,
    containment: float = 1.0,
    min_hit_percent: int = 5,
    shingles_per_pass: int = SHINGLES_PER_PASS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_words` (0-based positions), `item_ids` and `contaminated` per document.

    `benchmark` has `item_id` and `text`. A window is any `window_words` consecutive words of an item, or the whole
    item if it is shorter. It matches an equal-length document span that has at least the `containment` fraction of its
    shingles at the same offsets; 1 requires an exact match. Every word in a matching span is a hit. A document is
    contaminated if it has hits and they cover at least `min_hit_percent` of its words. Case is ignored for A-Z.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same ID and text produce one
    row; null is treated like any other ID. Items with a null ID produce hits but are omitted from `item_ids`. An empty
    benchmark produces no hits.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    with scratch_scope(documents.sparkSession) as persist_result:
        window_shingles = materialize(
            _window_shingles(
                _build_benchmark_windows(benchmark, window_words, shingle_words)
            )
        )
        widths = sorted(window_shingles.agg(collect_set("width")).first()[0]) or [
            shingle_words
        ]
        doc_shingles = _document_shingles(documents, widths, window_words)

        matches = (
            doc_shingles.join(chunk, "shingle", "left_semi")
            for chunk in _split_for_broadcast(window_shingles, shingles_per_pass)
        )
        frequencies = materialize(
            union_by_name(matches).groupBy("shingle").agg(count("*").alias("uses"))
        )
        prefixes = materialize(
            _select_prefix_shingles(
                skew_join(window_shingles, frequencies, "shingle", "left"), containment
            )
        )

        flagged = union_by_name(
            doc_shingles.join(chunk, "shingle", "left")
            for chunk in _split_for_broadcast(prefixes, shingles_per_pass)
        )
        # Keep each document's first row even if unmatched, to avoid a separate scan for clean documents.
        probes = materialize(
            flagged.filter(col("is_listed") | (coalesce("place", lit(0)) == 0))
        )
        return persist_result(
            _aggregate_by_document(
                skew_join(probes, prefixes, "shingle", "left"), min_hit_percent
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, and any rows sharing their IDs, preserving all columns."""
    return split_by_ids(
        documents,
        find_contamination(documents, benchmark, **options).filter("contaminated"),
    )[1]


def _tokenize() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), _SEPARATORS), "").alias(
        "words"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each distinct `window` with its `item_ids` and shingle `width`."""
    items = benchmark.select("item_id", _tokenize()).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.select("item_id", "words", explode(starts).alias("start"))
    by_window = exploded.groupBy(
        F.slice("words", "start", lit(window_words)).alias("window")
    )
    windows = by_window.agg(collect_set("item_id").alias("item_ids"))
    return windows.withColumn("width", least(size("window"), lit(shingle_words)))


def _window_shingles(windows: DataFrame) -> DataFrame:
    exploded = windows.withColumn(
        "offset", explode(sequence(lit(0), size("window") - col("width")))
    )
    return exploded.withColumn(
        "shingle", xxhash64(F.slice("window", col("offset") + 1, "width"))
    )


def _document_shingles(
    documents: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Return each `shingle`, its position (`place`) and the context a window could span (`nearby`, `nearby_from`)."""
    tokenized = documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), _tokenize()
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    # Hashing the words as separate arguments gives the same hash as their array, without allocating it.
    next_words = [get("words", col("place") + step) for step in range(1, max(widths))]
    hashes = [xxhash64("word", *next_words[: width - 1]) for width in widths]
    context_start = greatest(col("place") - window_words + 1, lit(0))
    return exploded.select(
        "doc_id",
        "text_hash",
        size("words").alias("n_words"),
        "place",
        (hashes[0] if len(hashes) == 1 else explode(array(*hashes))).alias("shingle"),
        context_start.alias("nearby_from"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )


def _split_for_broadcast(df: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split the distinct shingles of the materialized `df` into chunks small enough to broadcast."""
    distinct = materialize(df.select("shingle").distinct()).withColumn(
        "is_listed", lit(True)
    )
    num_chunks = max(math.ceil(distinct.count() / chunk_size), 1)
    return [
        broadcast(distinct.filter(pmod("shingle", num_chunks) == i))
        for i in range(num_chunks)
    ]


def _select_prefix_shingles(
    window_shingles: DataFrame, containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed.

    `missed` holds the offsets of the rarer prefix shingles. Shingles absent from the corpus fill the prefix first and
    are excluded from the join.
    """
    entry = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    ordered = window_shingles.groupBy("window", "item_ids", "width").agg(
        sort_array(collect_list(entry)).alias("order")
    )
    min_overlap = ceil(size("order") * containment - 1e-9).cast("int")
    prefix = F.slice("order", 1, size("order") - min_overlap + 1)
    prefix_shingles = ordered.select(
        "*", min_overlap.alias("needed"), posexplode(prefix).alias("rank", "entry")
    )
    return prefix_shingles.filter(col("entry.uses") > 0).select(
        "window",
        "item_ids",
        "width",
        "needed",
        "entry.offset",
        "entry.shingle",
        F.slice("order.offset", lit(1), "rank").alias("missed"),
    )


def _window_start() -> Column:
    return col("place") - col("offset")


def _is_window_match() -> Column:
    """Check that the window, aligned on the joined shingle, fits in the document and meets the minimum overlap.

    A match containing several prefix shingles is reported only for the rarest one.
    """

    def shingle_matches(offset: Column) -> Column:
        doc_shingle = F.slice(
            "nearby", _window_start() - col("nearby_from") + offset + 1, "width"
        )
        return doc_shingle == F.slice("window", offset + 1, "width")

    overlap = size(
        F.filter(sequence(lit(0), size("window") - col("width")), shingle_matches)
    )
    in_bounds = (size("window") <= col("n_words")) & _window_start().between(
        0, col("n_words") - size("window")
    )
    return when(
        in_bounds, ~exists("missed", shingle_matches) & (overlap >= col("needed"))
    )


def _aggregate_by_document(candidates: DataFrame, min_hit_percent: int) -> DataFrame:
    def union_over_matches(array_col: Column) -> Column:
        return sort_array(
            array_distinct(flatten(collect_set(when(col("occurs"), array_col))))
        )

    positions = sequence(_window_start(), _window_start() + size("window") - 1)
    by_document = candidates.withColumn("occurs", _is_window_match()).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    aggregated = by_document.agg(
        union_over_matches(positions).alias("hit_words"),
        union_over_matches(col("item_ids")).alias("item_ids"),
    )
    n_words = col("n_words").cast("long")
    n_hit = size("hit_words").cast("long")
    contaminated = ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
        "contaminated"
    )
    return aggregated.select(
        "doc_id", n_words, n_hit.alias("n_hit"), "hit_words", "item_ids", contaminated
    )
