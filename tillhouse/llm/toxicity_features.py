"""Dense text features for the tree-based toxicity model, and term counts for lexicon training."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    LOW_BYTE_MASKS,
    combine_hashes,
    binary_search,
    mix64,
    sliding_uint64,
    group_indices,
)
from tillhouse.llm.texts import (
    SPACE,
    Texts,
    Words,
    matrix_to_list_column,
    slice_batches,
)

# Built-in insults (independent of training) and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumb fool fuck idiot imbecile jerk loser moron scum shit stupid
    arschloch depp dummkopf trottel abruti connard crétin salaud cabrón estúpido idiota imbécil
""".split()
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine tu toi vous tú usted".split()
)
# Leetspeak substitutions used to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Lengths, in bytes, of the word prefixes used as stems.
STEM_BYTES = range(4, 9)
# An insult or lexicon match counts as personal if a second-person pronoun is within this many words.
PROXIMITY_WORDS = 4

FEATURES = (
    "log_words",
    "insults",
    "insult_density",
    "lexicon_words",
    "lexicon_density",
    "weighted_lexicon_density",
    "strongest_term",
    "second_person_density",
    "personal_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()
_IS_CAPITAL = bytes(chr(byte) in string.ascii_uppercase for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_LEET_DECODE_TABLE = bytes(
    ord(LEET_SUBSTITUTIONS.get(chr(byte), "\0")) for byte in range(256)
)
_PREFILTER_BITS = 18
_COUNT_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, each with a positive weight."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, weights: np.ndarray) -> "Lexicon":
        """Build a lexicon from term hashes and their weights. The input need not be sorted."""
        order = np.argsort(terms)
        return cls(terms[order], weights[order])

    @classmethod
    def of_words(cls, words: list[str]) -> "Lexicon":
        """Build a lexicon of whole words, each with weight 1."""
        return cls.of(Texts.of(pa.array(words)).words().hashes(), np.ones(len(words)))

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's weight, or 0 if absent. A prefilter on the leading bits avoids most binary searches."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        weights = np.zeros(len(terms))
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(
            prefilter[(terms >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        weights[candidates] = np.append(self.weights, 0)[
            binary_search(self.terms, terms[candidates])
        ]
        return weights


_INSULTS = Lexicon.of_words(INSULTS)
_SECOND_PERSON = Lexicon.of_words(SECOND_PERSON)


def measure(lexicon: Lexicon, column: pa.Array) -> list[pa.Array]:
    """Compute `FEATURES` for each text and return them as a single list column."""
    texts = Texts.of(column)
    words, leet_positions = _normalize_words(texts)
    text_ids = group_indices(words.bounds)
    n_words = np.diff(words.bounds)
    (_, hashes), *stems = _hash_terms(words)
    insults = _INSULTS.weigh(hashes)
    pronouns = _SECOND_PERSON.weigh(hashes)
    weights = lexicon.weigh(hashes)
    for indices, terms in stems:
        weights[indices] = np.maximum(weights[indices], lexicon.weigh(terms))
    matches = np.flatnonzero(insults + weights)
    proximity = 1 / _pronoun_distances(matches, np.flatnonzero(pronouns), text_ids)

    def sum_per_text(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[indices], values, len(column))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(column))
        np.maximum.at(maxima, text_ids[matches], values)
        return maxima

    def rate_per_byte(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, texts.bounds)) / np.diff(texts.bounds)

    per_word = 1 / np.maximum(n_words, 1)
    n_insults = sum_per_text(np.flatnonzero(insults))
    n_lexicon = sum_per_text(np.flatnonzero(weights))
    features = {
        "log_words": np.log1p(n_words),
        "insults": n_insults,
        "insult_density": n_insults * per_word,
        "lexicon_words": n_lexicon,
        "lexicon_density": n_lexicon * per_word,
        "weighted_lexicon_density": sum_per_text(matches, weights[matches]) * per_word,
        "strongest_term": max_per_text(weights[matches]),
        "second_person_density": sum_per_text(np.flatnonzero(pronouns)) * per_word,
        "personal_density": sum_per_text(matches[proximity >= 1 / PROXIMITY_WORDS])
        * per_word,
        "second_person_proximity": max_per_text(proximity),
        "capital_rate": rate_per_byte(
            np.flatnonzero(texts.translated(_IS_CAPITAL).view(bool))
        ),
        "punctuation_rate": rate_per_byte(
            np.flatnonzero(texts.translated(_IS_PUNCTUATION).view(bool))
        ),
        "exclamation_rate": rate_per_byte(np.flatnonzero(texts.data == ord("!"))),
        "obfuscation_rate": rate_per_byte(leet_positions),
    }
    return [
        matrix_to_list_column(np.column_stack([features[name] for name in FEATURES]))
    ]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield term hashes with their toxic and non-toxic counts, from batches with `text` and `toxic` columns.

    Words are deduplicated within each text, so a stem counts once per distinct word and repetition adds nothing.
    """
    for chunk in slice_batches(batches, _COUNT_CHUNK_BYTES):
        words = _normalize_words(Texts.of(chunk["text"]))[0]
        text_ids = group_indices(words.bounds)
        terms = _hash_terms(words)
        is_toxic = chunk["toxic"].to_numpy()[text_ids] == 1
        is_first = np.zeros(len(text_ids), bool)
        is_first[
            np.unique(
                combine_hashes(text_ids.view(np.uint64), terms[0][1]), return_index=True
            )[1]
        ] = True
        for indices, hashes in terms:
            unique_hashes, inverse, counts = np.unique(
                hashes[is_first[indices]], return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[is_toxic[indices[is_first[indices]]]],
                minlength=len(unique_hashes),
            )
            yield [unique_hashes.view(np.int64), toxic_counts, counts - toxic_counts]


def _normalize_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Tokenize into lowercase words, decoding leetspeak between two letters. Also return the decoded byte offsets."""
    letters = texts.translated(_LETTERS).copy()
    decoded = texts.translated(_LEET_DECODE_TABLE)
    candidates = np.flatnonzero(decoded != 0)
    leet_positions = candidates[
        (letters[candidates - 1] != SPACE) & (letters[candidates + 1] != SPACE)
    ]
    letters[leet_positions] = decoded[leet_positions]
    return Texts(letters, texts.bounds).words(), leet_positions


def _hash_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, term hashes) pairs: one for whole words, followed by one per stem length."""
    prefixes = sliding_uint64(words.data)[words.starts]
    terms = [(np.arange(len(words.starts)), words.hashes())]
    for length in STEM_BYTES:
        indices = np.flatnonzero(words.lengths >= length)
        terms.append((indices, mix64(prefixes[indices] & LOW_BYTE_MASKS[length])))
    return terms


def _pronoun_distances(
    word_indices: np.ndarray, pronoun_indices: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each word's distance, in words, to the nearest pronoun in the same text, or infinity if there is none."""
    distances = np.full(len(word_indices), np.inf)
    for offset in (-1, 0) if len(pronoun_indices) else ():
        nearest = pronoun_indices.take(
            np.searchsorted(pronoun_indices, word_indices) + offset, mode="clip"
        )
        gaps = np.where(
            text_ids[nearest] == text_ids[word_indices],
            np.maximum(np.abs(nearest - word_indices), 1),
            np.inf,
        )
        distances = np.minimum(distances, gaps)
    return distances
