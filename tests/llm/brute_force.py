"""Brute-force reference implementations of the corpus operators, for small inputs only."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BEGIN, END = object(), object()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int) -> set:
    words = tokenize(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def near_duplicates(texts: dict, width: int, percent: int = 80) -> dict:
    """Map each document id to its distinct shingle count and the lowest id in its connected component."""
    shingles = {
        doc_id: set(map(hash, get_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def find_repeated_spans(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Return each text's maximal spans covered by repeated `window`-byte substrings, and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in encoded
        for i in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        covered = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                covered[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", covered)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_covered in zip(text, covered) if not is_covered
                ),
            )
        )
    return results


def compute_contamination(
    text: str | None,
    items: list,
    window: int = 13,
    width: int = 3,
    containment: float = 1.0,
) -> tuple:
    """Return the word count, the positions of matched words, and the ids of the matching benchmark items."""

    def split_words(raw_text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").translate(_LOWER)
        )

    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), window)
        span = min(size, width)
        for item_start in range(len(item_words) - size + 1 if item_words else 0):
            for start in range(len(words) - size + 1):
                doc_window, item_window = (
                    words[start : start + size],
                    item_words[item_start : item_start + size],
                )
                matches = [
                    doc_window[k : k + span] == item_window[k : k + span]
                    for k in range(size - span + 1)
                ]
                if sum(matches) >= containment * len(matches) - 1e-9:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


class KneserNey:
    """Reference Kneser-Ney model using the textbook recursion over dictionaries of n-gram counts."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self._grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self._chance(ngram)) for ngram in self._grams(text))

    def _chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_prob = self._chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_prob
        ) / self.totals[context]

    def _grams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + tokenize(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]
