import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import END, KneserNey, tokenize
from tests.llm.corpora import documents
from tillhouse.llm.blocks import get_shard_slices
from tillhouse.llm.hash_arrays import HashArrays
from tillhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, fit_kneser_ney, score_texts


def generate_zipf_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(num_words))


TRAINING_TEXTS = [generate_zipf_text(n, 5 * n) for n in range(60)]
TRAINING_TEXTS += [None, "", "A\ta\x0bÄ ä\xa0b </s>", "x" * 100_000, "w1 w2", "w1 w2"]
UNSEEN_TEXTS = [
    generate_zipf_text(99, 60_000),
    "never seen",
    None,
    " \n",
    "W1\r\nw2",
    "x" * 99_999,
]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_implementation(spark, tmp_path, order):
    model = fit_kneser_ney(
        documents(spark, ((None, text) for text in TRAINING_TEXTS)),
        str(tmp_path / "a b"),
        order,
        40_000,
    )
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    reference_model = KneserNey(TRAINING_TEXTS, order)
    rows = sorted(score_texts(documents(spark, enumerate(texts)), model).collect())
    assert model.levels[-1].discounts != FALLBACK_DISCOUNTS
    assert [row.score for row in rows] == pytest.approx(
        [reference_model.score(text) for text in texts], rel=1e-6
    )

    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize(text), END]
    )
    for row, tokens in zip(rows, ([*tokenize(text), END] for text in texts)):
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score),
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))


def test_model_fit_on_empty_corpus_assigns_probability_one(spark, tmp_path):
    model = fit_kneser_ney(documents(spark, []), str(tmp_path), order=2)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert (
        score_texts(documents(spark, [(None, "a b")] * 2), model).collect()
        == [(None, 3, 0, 0.0, 0.0, 1.0)] * 2
    )


@pytest.mark.parametrize("tail_bits", [32, 64])
@pytest.mark.parametrize("size", [1, 50_000])
def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(
    tmp_path, tail_bits, size
):
    rng = np.random.default_rng(size)
    stored_keys, missing_keys = np.sort(rng.integers(0, 1 << 64, (2, size), np.uint64))
    values = rng.integers(1, 300, (size, 2)).astype(float)
    arrays = HashArrays(f"file://{tmp_path}", 3, 2, tail_bits)
    shards = dict(get_shard_slices(stored_keys, 3))
    for shard_slice in [*shards.values()] * 2:
        arrays.write_shard(stored_keys[shard_slice], values[shard_slice])
    assert (arrays.look_up(stored_keys[::-1], frozenset(shards)) == values[::-1]).all()
    assert not arrays.look_up(missing_keys, frozenset(shards)).any()
