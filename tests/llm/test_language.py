import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, sort_rows, documents, generate_text
from tillhouse.llm.language import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
    filter_by_language_score,
)
from tillhouse.schemas import TEXT


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for n, language in enumerate([*SYLLABLES] * 20 + ["bb"])
    ]
    edge_cases = [
        (100, None, "dd"),
        (101, "zzz", None),
        (None, generate_text(0, 80, "cc"), "aa"),
        (102, "", "bb"),
    ]
    return fit_language_filter(documents(spark, rows + edge_cases, lang=TEXT))


def test_identifies_language_of_unseen_text_regardless_of_length_or_case(spark, model):
    cases = [
        (generate_text("new", num_words, language), language)
        for language in SYLLABLES
        for num_words in (2, 50, 200_000)
    ]
    cases += [
        (generate_text("loud", 9, "cc").upper() + "!!", "cc"),
        (f"{generate_text(1, 20, 'aa')} {generate_text(1, 900, 'bb')}", "bb"),
    ]
    rows = identify_languages(
        documents(spark, enumerate(text for text, _ in cases)), model
    ).collect()
    assert [row.lang_pred for row in sorted(rows)] == [
        language for _, language in cases
    ]
    assert all(0.7 < row.score <= 1 for row in rows)


def test_text_without_letters_is_undetermined_and_ties_use_most_frequent_language(
    spark, model
):
    rows = [(1, None), (2, ""), (2, ""), (None, "12 – €"), (4, "中文")]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (2, "und", 0.0),
        (None, "und", 0.0),
        (4, "bb", 0.0),
    ]
    assert sort_rows(
        identify_languages(documents(spark, rows), model).collect()
    ) == sort_rows(expected)


def test_filter_drops_low_scoring_documents_and_preserves_columns(spark, model):
    docs = documents(spark, [(1, generate_text(7, 30)), (2, None), (3, "qqq xxx jjj")])
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_false_positives_do_not_inflate_coverage_of_saturated_filter():
    random_hashes = (
        np.random.default_rng(0).integers(1 << 50, 1 << 60, 3_000).astype(np.uint64)
    )
    saturated_filter = LanguageFilter.of(
        {f"language {n}": random_hashes + np.uint64(n) for n in range(11)}, slot_bits=12
    )
    text = " ".join(
        f"{n * 2654435761:x}".translate(str.maketrans("0123456789", "ghijklmnop"))
        for n in range(2_000)
    )
    assert saturated_filter.false_positive_rates.min() > 0.6
    assert saturated_filter.coverage(pa.array([text])).max() < 0.1


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=TEXT)
    untrained_model = fit_language_filter(empty_df)
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert sort_rows(
        identify_languages(documents(spark, [(1, "word")]), untrained_model).collect()
    ) == [(1, "und", 0.0)]
