"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained on the full corpus.

Training makes one pass per order, from the highest down, with one shuffle per pass. Lower orders need statistics over
*distinct* higher-order n-grams. Instead of reshuffling those by prefix and suffix, each pass looks them up in the table
written by the previous pass and weights each of an n-gram's c occurrences by 1/c. Records are therefore keyed only by
their own hash, so frequent words do not cause skew. No n-grams are pruned.

Scoring needs no shuffle: workers memory-map the stored arrays, and the operating system handles sharing and eviction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length

from tillhouse.llm.arrays import combine_hashes, mix64, run_offsets
from tillhouse.llm.blocks import (
    BLOCK_FIELDS,
    repartition_by_shard,
    pack_blocks,
    compute_shard_bits,
    unpack_blocks,
)
from tillhouse.llm.frames import eager_shuffle_cleanup, text_or_empty
from tillhouse.llm.hash_arrays import HashArrays
from tillhouse.llm.texts import (
    PassthroughColumns,
    Texts,
    annotate,
    map_batches,
    slice_batches,
)
from tillhouse.sources.filesystem import StorageDirectory

# Column indices of the per-n-gram statistics. ADJUSTED is the continuation count (distinct preceding words), or the raw
# count at the highest order, which stores only COUNT. FOLLOWERS and DISCOUNTED describe the n-gram as a context: they
# sum the adjusted counts and the discounts of the n-grams that extend it.
COUNT = 0
FOLLOWERS = 1
DISCOUNTED = 2
ADJUSTED = -1
# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
BASELINE_PRIOR = 0.1
_BEGIN, _END = mix64(np.array([1, 2], np.uint64))
_CHUNK_BYTES = 6 << 20
_SUMMARY_COLUMNS = (
    "tokens",
    "adjusted",
    "grams",
    "once",
    "twice",
    "thrice",
    "four_times",
)


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram table for one order. `grams` is the distinct count; `adjusted` and `discounted` are table totals."""

    arrays: HashArrays
    shards: frozenset[int]
    discounts: tuple[float, ...]
    tokens: int
    grams: int
    adjusted: int
    discounted: float

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the stored statistics for each n-gram, or zeros if it is unseen."""
        return self.arrays.look_up(ngrams, self.shards)

    def discount(self, adjusted_counts: np.ndarray) -> np.ndarray:
        """Return the discount for each adjusted count."""
        return np.array(self.discounts)[np.minimum(adjusted_counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class KneserNeyModel:
    """A lightweight handle to the stored model that can be pickled for later sessions. `levels` starts at unigrams."""

    levels: tuple[NgramLevel, ...]

    def score(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's token count, in-vocabulary token count, and baseline and model log10 probabilities."""
        tokens, begin_indices = _tokenize(column)
        unigrams = self.levels[0]
        ngrams, stats = tokens, unigrams.look_up(tokens)
        counts = stats[:, COUNT].copy()
        # Interpolate unigrams with a uniform distribution over the vocabulary plus one unknown word.
        discounted_counts = stats[:, ADJUSTED] - unigrams.discount(stats[:, ADJUSTED])
        probs = (
            (discounted_counts + unigrams.discounted / (unigrams.grams + 1))
            / unigrams.adjusted
            if unigrams.grams
            else np.ones(len(discounted_counts))
        )
        for level in self.levels[1:]:
            context_totals = np.roll(stats[:, FOLLOWERS], 1)
            discount_mass = np.roll(stats[:, DISCOUNTED], 1)
            ngrams = _extend_ngrams(ngrams, tokens, begin_indices)
            stats = level.look_up(ngrams)
            discounted_counts = stats[:, ADJUSTED] - level.discount(stats[:, ADJUSTED])
            np.divide(
                discounted_counts + discount_mass * probs,
                context_totals,
                out=probs,
                where=context_totals > 0,
            )
        baseline = (counts + BASELINE_PRIOR) / (
            unigrams.tokens + BASELINE_PRIOR * (unigrams.grams + 1)
        )
        probs[begin_indices] = baseline[begin_indices] = 1
        per_token = ((counts > 0).astype(np.int64), np.log10(baseline), np.log10(probs))
        return [
            np.diff(begin_indices, append=len(tokens)) - 1,
            *(np.add.reduceat(values, begin_indices) for values in per_token),
        ]


def fit_kneser_ney(
    documents: DataFrame, path: str, order: int = 3, shard_bytes: int = 8 << 20
) -> KneserNeyModel:
    """Fit a model on all of `text` and write it to new subdirectories of `path`, which all executors must reach.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text yields only
    the end token, and duplicate rows are all counted. Each reduce task aggregates about `shard_bytes` of input text.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))
    shard_bits = compute_shard_bits(
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0, shard_bytes
    )
    model_dir = StorageDirectory(spark, path)
    levels = []
    for n in range(order, 0, -1):
        level_dir = StorageDirectory(spark, model_dir.new_subfolder())
        level_dir.create()
        # Store the full hash for unigrams, since vocabulary counts are reported.
        arrays = HashArrays(
            level_dir.path,
            shard_bits,
            width=4 if levels else 1,
            tail_bits=64 if n == 1 else 32,
        )
        blocks = map_batches(
            texts,
            partial(_count_ngrams, n, levels[0] if levels else None, shard_bits),
            BLOCK_FIELDS,
        )
        schema = ", ".join(f"{name} long" for name in ("shard", *_SUMMARY_COLUMNS))
        shard_summaries = map_batches(
            repartition_by_shard(blocks, shard_bits), partial(_store, arrays), schema
        )
        with eager_shuffle_cleanup(spark):
            written_shards, *totals = shard_summaries.agg(
                collect_set("shard"), *map(F.sum, _SUMMARY_COLUMNS)
            ).first()
        arrays.distribute(spark)
        levels.insert(
            0, _build_level(arrays, written_shards, *(total or 0 for total in totals))
        )
    return KneserNeyModel(tuple(levels))


def score_texts(
    documents: DataFrame, model: KneserNeyModel, carry: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns with `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text, including the end token. `base_score` is the same under a
    unigram baseline with add-0.1 smoothing. Null texts are treated as empty, and duplicate rows are preserved. A model
    fitted on an empty corpus assigns probability 1 to every text.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = annotate(documents, model.score, schema, carry, _CHUNK_BYTES)
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all((n1, n2, n3, n4)):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _build_level(
    arrays: HashArrays,
    shards: list[int],
    n_tokens: int,
    adjusted_total: int,
    n_distinct: int,
    *count_of_counts: int,
) -> NgramLevel:
    discounts = estimate_discounts(*count_of_counts)
    discount_mass = (
        discounts[1] * count_of_counts[0]
        + discounts[2] * count_of_counts[1]
        + discounts[3] * (n_distinct - count_of_counts[0] - count_of_counts[1])
    )
    return NgramLevel(
        arrays,
        frozenset(shards),
        discounts,
        n_tokens,
        n_distinct,
        adjusted_total,
        discount_mass,
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with begin and end tokens around each text, and the indices of the begin tokens."""
    token_chunks = []
    for chunk in slice_batches([pa.record_batch({"text": column})]):
        words = Texts.of(chunk["text"]).words()
        token_chunks.append(
            np.insert(
                words.hashes(),
                np.repeat(words.bounds, 2)[1:-1],
                np.tile([_BEGIN, _END], len(chunk)),
            )
        )
    tokens = np.concatenate(token_chunks)
    return tokens, np.flatnonzero(tokens == _BEGIN)


def _extend_ngrams(
    ngrams: np.ndarray, tokens: np.ndarray, begin_indices: np.ndarray
) -> np.ndarray:
    """Extend (n-1)-gram hashes to the n-grams ending at each token. Texts are left-padded with begin tokens."""
    extended = combine_hashes(np.roll(ngrams, 1), tokens)
    extended[begin_indices] = _BEGIN
    return extended


def _count_ngrams(
    n: int, above: NgramLevel | None, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunk in slice_batches(batches, _CHUNK_BYTES):
        tokens, begin_indices = _tokenize(chunk["text"])
        ngrams = tokens
        for _ in range(n - 1):
            ngrams = _extend_ngrams(ngrams, tokens, begin_indices)
        stats = [(tokens != _BEGIN).astype(np.float32)]
        if above:
            stats += _higher_order_contributions(
                above, _extend_ngrams(ngrams, tokens, begin_indices), stats[COUNT]
            )
        order = np.argsort(ngrams)
        ngrams = ngrams[order]
        run_starts = run_offsets(ngrams)[:-1]
        sums = [
            np.add.reduceat(column[order], run_starts, dtype=np.float64).astype(
                np.float32
            )
            for column in stats
        ]
        yield pack_blocks(ngrams[run_starts], np.column_stack(sums), shard_bits)


def _higher_order_contributions(
    above: NgramLevel, extended_ngrams: np.ndarray, is_token: np.ndarray
) -> list[np.ndarray]:
    """Return each occurrence's contribution to FOLLOWERS, DISCOUNTED and ADJUSTED."""
    stats = above.look_up(extended_ngrams)
    weights = is_token / np.maximum(stats[:, COUNT], 1)
    context_stats = (
        weights * stats[:, ADJUSTED],
        weights * above.discount(stats[:, ADJUSTED]),
    )
    return [
        *(np.roll(values.astype(np.float32), -1) for values in context_stats),
        weights.astype(np.float32),
    ]


def _store(arrays: HashArrays, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    ngrams, partial_stats = unpack_blocks(batches, np.float32, arrays.width)
    if not len(ngrams):
        return
    run_starts = run_offsets(ngrams)[:-1]
    stats = np.column_stack(
        [
            np.add.reduceat(column, run_starts, dtype=np.float64)
            for column in partial_stats.T
        ]
    )
    for column in range(arrays.width):
        stats[:, column] = (
            stats[:, column].astype(np.float32)
            if column == DISCOUNTED
            else np.rint(stats[:, column])
        )
    arrays.write_shard(ngrams[run_starts], stats)
    adjusted_counts = stats[:, ADJUSTED]
    count_of_counts = (
        np.count_nonzero(adjusted_counts == count) for count in (1, 2, 3, 4)
    )
    summary = (
        ngrams[0] >> (64 - arrays.shard_bits),
        stats[:, COUNT].sum(),
        adjusted_counts.sum(),
        np.count_nonzero(adjusted_counts),
    )
    yield [[int(value)] for value in (*summary, *count_of_counts)]
