"""Toxicity scoring tests. The insults and the toxic stem "grumpf" are synthetic test data."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import sort_rows, documents, generate_text
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.toxicity_features import FEATURES, Lexicon, measure
from tillhouse.schemas import INTEGER


def labelled_text(n: int) -> tuple:
    toxic_phrase = {0: f"grumpf{generate_text(n, 1)}", 1: "you idiot"}.get(n % 8, "")
    return (
        n,
        f"{generate_text(n, 20)} {toxic_phrase} {generate_text(-n, 10 + n % 40)}",
        int(bool(toxic_phrase)),
    )


def test_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU are an id1ot!", None, "moron", "you", "grumpfka and a b c d you"]
    )
    [features] = measure(Lexicon.of_words(["grumpfka"]), texts)
    shouted, empty, impersonal, _, distant = (
        dict(zip(FEATURES, row)) for row in features.to_pylist()
    )
    assert shouted == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {
            "log_words": np.log(5),
            "insults": 1,
            "second_person_proximity": 1 / 3,
            "capital_rate": 3 / 18,
        }
        | dict.fromkeys(
            ["insult_density", "second_person_density", "personal_density"], 1 / 4
        )
        | dict.fromkeys(
            ["punctuation_rate", "exclamation_rate", "obfuscation_rate"], 1 / 18
        )
    )
    assert not any(empty.values()) and impersonal["second_person_proximity"] == 0
    assert (
        distant["lexicon_words"],
        distant["personal_density"],
        distant["second_person_proximity"],
    ) == (1, 0, 1 / 6)


def test_classifies_held_out_and_edge_case_texts(spark):
    edge_cases = [
        (900, None, 0),
        (901, "kalo", None),
        (None, "kalo", 1),
        (902, "kami", 7),
        *[labelled_text(8)] * 3,
    ]
    train_df = documents(
        spark, [*map(labelled_text, range(480)), *edge_cases], toxic=INTEGER
    )
    model = fit_toxicity(train_df, train_df, trees=5)
    held_out = [
        *map(labelled_text, range(1000, 1200)),
        (None, None, 0),
        *[(1, "", 0)] * 2,
        (2, generate_text(2, 200_000), 0),
    ]
    rows = score_toxicity(documents(spark, held_out, toxic=INTEGER), model).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in rows) == sort_rows(
        (n, toxic) for n, _, toxic in held_out
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.score for row in rows]) == pytest.approx(0.25, abs=0.03)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.0), ([(1, "a", 0)], 0.0), ([(1, "a", 1)], 1.0)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, rows, score):
    train_df = documents(spark, rows, toxic=INTEGER)
    scored_df = score_toxicity(
        documents(spark, [(5, "idiot")]), fit_toxicity(train_df, train_df)
    )
    assert scored_df.collect() == [(5, score, score)]


def test_fits_with_one_distinct_text_per_class(spark):
    train_df = documents(
        spark, [(1, "you idiot", 1), (2, "you idiot", 1), (3, "kalo", 0)], toxic=INTEGER
    )
    rows = score_toxicity(train_df, fit_toxicity(train_df, train_df, trees=2)).collect()
    assert len(rows) == 3 and all(0 <= row.score <= 1 for row in rows)


def test_model_does_not_rely_on_overfitted_lexicon(spark):
    """Each text has twelve variants of a unique stem, so its label can be memorized but not predicted."""
    stems = ["".join(letters) for letters in permutations("abcdef")][::3]
    rows = [
        (n, " ".join(stem + suffix for suffix in "ghijklmnopqr"), int(n % 4 == 0))
        for n, stem in enumerate(stems)
    ]
    train_df = documents(spark, rows, toxic=INTEGER)
    model = fit_toxicity(train_df, train_df, trees=3)
    assert len(model.lexicon.terms) and not any(
        row.predicted for row in score_toxicity(train_df, model).collect()
    )
