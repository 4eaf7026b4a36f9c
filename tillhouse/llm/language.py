"""Language identification with a bit-sliced Bloom filter of n-grams.

Each slot holds one bit per language, so ANDing an n-gram's probed slots gives all languages that contain it. A text's
n-gram hits are counted per language and corrected for expected false positives, and the highest-scoring language is
predicted. The filter has a fixed size, and classification needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.llm.arrays import LOW_BYTE_MASKS, mix64, sliding_uint64, group_indices
from tillhouse.llm.frames import count_by_class, stratified_sample, pack_row
from tillhouse.llm.texts import (
    SPACE,
    PassthroughColumns,
    Texts,
    annotate,
    map_batches,
    slice_batches,
)
from tillhouse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
NUM_PROBES = 3
_COUNT_CHUNK_BYTES = 1 << 20
_PROBE_FACTORS = mix64(np.arange(1, NUM_PROBES + 1, dtype=np.uint64)) | 1
# Translation table that maps every non-letter ASCII character to a space.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
_BITS_OF_MASK = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter in which `masks[g, s]` holds the bits of slot s for languages 8g to 8g + 7.

    Languages with more training documents come first.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams_by_lang: dict[str, np.ndarray], slot_bits: int
    ) -> "LanguageFilter":
        """Build a filter from each language's n-grams."""
        bits = np.zeros((len(ngrams_by_lang), 1 << slot_bits), bool)
        for row, ngrams in zip(bits, ngrams_by_lang.values()):
            for slots in _probe_slots(ngrams, slot_bits):
                row[slots] = True
        return cls(
            tuple(ngrams_by_lang),
            np.packbits(bits, axis=0, bitorder="little"),
            bits.mean(axis=1) ** NUM_PROBES,
        )

    def coverage(self, column: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(column), len(self.masks), 8))
        totals = np.zeros(len(column))
        for ngrams, text_indices in _grams(column):
            probes = _probe_slots(ngrams, self.masks.shape[1].bit_length() - 1)
            for group, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks[slots] for slots in probes])
                histogram = np.bincount(
                    (text_indices << 8) | hit_masks, minlength=len(column) << 8
                ).reshape(-1, 256)
                hits[:, group] += histogram @ _BITS_OF_MASK
            totals += np.diff(np.searchsorted(text_indices, np.arange(len(column) + 1)))
        hit_rates = (
            hits.reshape(len(column), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its coverage for each text."""
        if not self.languages:
            return np.full(len(column), UNDETERMINED), np.zeros(len(column))
        has_letter = (
            pc.match_substring_regex(column, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        coverage = self.coverage(column)
        predictions = np.array(self.languages, object)[coverage.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            coverage.max(axis=1) * has_letter,
        )


def fit_language_filter(
    labelled: DataFrame,
    *,
    sample_per_language: int = 5_000,
    min_share: float = 2e-6,
    min_share_of_best: float = 0.25,
    slot_bits: int = 21,
) -> LanguageFilter:
    """Fit a filter on `doc_id`, `text` and `lang`, sampling about `sample_per_language` documents per language.

    An n-gram is added to a language if its relative frequency is at least `min_share`, which bounds the n-gram count.
    That frequency must also reach `min_share_of_best` times its highest frequency in any language, which filters out
    quotations and label noise. Rows with a null text or language are ignored.
    """
    valid_docs = labelled.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = count_by_class(valid_docs, "lang")
    sample = stratified_sample(
        valid_docs, "lang", doc_counts, sample_per_language
    ).select("text", "lang")
    with scratch_scope(labelled.sparkSession):
        partial_counts = map_batches(
            sample, _count_ngrams, "lang string, gram long, uses long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses")).collect()
        lang_total = coalesce(
            *(when(col("lang") == lang, count) for lang, count in totals), lit(1)
        )
        frequencies = counts.withColumn("share", col("uses") / lang_total).filter(
            col("share") >= min_share
        )
        with_max = frequencies.withColumn(
            "best", F.max("share").over(Window.partitionBy("gram"))
        )
        selected = (
            with_max.filter(col("share") >= min_share_of_best * col("best"))
            .select("lang", "gram")
            .toArrow()
        )
    ngrams_by_lang = {
        lang: selected.filter(pc.field("lang") == lang)["gram"]
        .to_numpy()
        .view(np.uint64)
        for lang in doc_counts
    }
    return LanguageFilter.of(ngrams_by_lang, slot_bits)


def identify_languages(
    documents: DataFrame, model: LanguageFilter, carry: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns, `lang_pred` and `score` (the fraction of its n-grams in that language).

    Predictions use only the text, without truncation. Texts that are null or have no letters get `und` with score 0,
    as do all texts if the model has no languages. Ties go to the language with more training documents. Duplicate rows
    are preserved.
    """
    return annotate(documents, model.predict, "lang_pred string, score double", carry)


def filter_by_language_score(
    documents: DataFrame, model: LanguageFilter, min_score: float = 0.3
) -> DataFrame:
    """Return the documents that score at least `min_score` in a known language, preserving all columns."""
    predictions = identify_languages(documents, model, [pack_row()])
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the byte n-grams of the lowercased, space-padded words and their text indices."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.translated(_LETTERS)
    letter_offsets = np.flatnonzero(data != SPACE)
    # The last text's trailing space wraps around to become the first text's leading space.
    windows = sliding_uint64(np.roll(data, 1))[letter_offsets]
    text_indices = group_indices(np.searchsorted(letter_offsets, texts.bounds))
    for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        yield windows & LOW_BYTE_MASKS[length], text_indices
        extendable = np.flatnonzero(windows.view(np.uint8)[length - 1 :: 8] != SPACE)
        windows = windows[extendable]
        text_indices = text_indices[extendable]


def _probe_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = mix64(ngrams)
    return [
        ((hashes * factor) >> (64 - slot_bits)).view(np.int64)
        for factor in _PROBE_FACTORS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _COUNT_CHUNK_BYTES
            ):
                for ngrams, _ in _grams(chunk["text"]):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    yield [
                        pa.repeat(lang, len(distinct)),
                        distinct.view(np.int64),
                        counts,
                    ]
