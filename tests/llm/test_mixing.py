from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from tests.llm.corpora import sort_rows, documents, generate_text
from tillhouse.llm.domains import fit_domain_classifier
from tillhouse.llm.mixing import sample_mixture, fit_mixture, assign_sampling_rates
from tillhouse.llm.texts import matrix_to_list_column
from tillhouse.schemas import TEXT

DOMAINS = ["aa"] * 400 + ["bb"] * 150 + ["cc"] * 50
SINGLE_DOMAIN_ROWS = [
    (n, generate_text(n, 20 + n % 50, domain), domain)
    for n, domain in enumerate(DOMAINS)
]
MIXED_DOMAIN_ROWS = [
    (1000 + n, f"{generate_text(n, 40, 'aa')} {generate_text(n, 30, 'bb')}", None)
    for n in range(30)
]
EDGE_CASE_ROWS = [
    (2000, None, None),
    (2001, "", None),
    (None, "kalo", None),
    (2002, "kami", None),
    (2002, "kami", None),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, SINGLE_DOMAIN_ROWS + MIXED_DOMAIN_ROWS + EDGE_CASE_ROWS, domain=TEXT
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit_domain_classifier(corpus, corpus.filter("doc_id % 2 = 0"))


def expected_tokens(rows) -> dict:
    return {
        name: sum(row.rate * row.n_tokens * row.posteriors[name] for row in rows)
        for name in ("aa", "bb", "cc")
    }


def fit_stubbed_mixture(spark, texts, weights, **limits):
    """Fit a mixture with a stub classifier that parses each text as a token count and two domain posteriors."""

    def classify(column):
        values = np.array([text.split() for text in column.to_pylist()], float).reshape(
            -1, 3
        )
        return [
            values[:, 0].astype(np.int64),
            matrix_to_list_column(values[:, 1:].copy()),
        ]

    stub_classifier = SimpleNamespace(domains=("aa", "bb"), classify=classify)
    return fit_mixture(
        documents(spark, enumerate(texts)), stub_classifier, weights, **limits
    )


def test_expected_and_sampled_token_counts_match_targets(corpus, classifier):
    mixture = fit_mixture(
        corpus, classifier, {"aa": 1, "bb": 6, "cc": 3, "unknown": 5}, size=0.8
    )
    rows = assign_sampling_rates(corpus, mixture).collect()
    token_budget = 0.8 * sum(row.n_tokens for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    targets = {
        "aa": 0.1 * token_budget,
        "bb": 0.6 * token_budget,
        "cc": 0.3 * token_budget,
    }
    assert expected_tokens(rows) == pytest.approx(targets, rel=2e-3)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        token_budget, rel=0.08
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(
        rows_by_id[n].posteriors[domain] > 0.9 for n, _, domain in SINGLE_DOMAIN_ROWS
    )
    assert any(
        0.2 < rows_by_id[n].posteriors["aa"] < 0.8 for n, _, _ in MIXED_DOMAIN_ROWS
    )
    assert [rows_by_id[n].copies for n in (2000, 2001)] == [0, 0]

    sampled_rows = sample_mixture(corpus, mixture).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )
    assert {row[:-1] for row in sampled_rows} <= set(map(tuple, corpus.collect()))


def test_infeasible_targets_clamp_sampling_rates(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, {"bb": 1, "cc": 9}, max_rate=3)
    rows = assign_sampling_rates(corpus, mixture).collect()
    assert {
        row.rate for row in rows if row.posteriors["cc"] > 0.9 and row.n_tokens
    } == {3}
    assert max(row.rate for row in rows if row.posteriors["aa"] > 0.99) < 0.1
    assert list(expected_tokens(rows).values()) == pytest.approx(mixture.expected)


def test_underrepresented_domain_is_upsampled_to_target(corpus, classifier, caplog):
    rows = assign_sampling_rates(
        corpus, fit_mixture(corpus, classifier, {"aa": 2, "bb": 1, "cc": 7})
    ).collect()
    token_budget = sum(row.n_tokens for row in rows)
    targets = {
        "aa": 0.2 * token_budget,
        "bb": 0.1 * token_budget,
        "cc": 0.7 * token_budget,
    }
    assert sum(row.n_tokens * row.posteriors["cc"] for row in rows) < targets["cc"] / 4
    assert expected_tokens(rows) == pytest.approx(targets, abs=1e-4 * token_budget)
    assert min(row.rate for row in rows) >= 0 and "misses" not in caplog.text


def test_meets_targets_that_require_heavy_downsampling(spark):
    mixture = fit_stubbed_mixture(
        spark, ["1000000 0.5 0.5", "1000000 0 1", "10 1 0"], {"aa": 9, "bb": 1}
    )
    assert mixture.expected == pytest.approx([1_800_000, 200_000], abs=200)


@pytest.mark.parametrize("limit", [{"max_rate": 2}, {"max_steps": 0}])
def test_logs_target_missed_due_to_limit(spark, caplog, limit):
    mixture = fit_stubbed_mixture(
        spark, ["900 1 0", "100 0 1"], {"aa": 1, "bb": 1}, **limit
    )
    assert (
        mixture.miss > 0.29
        and f"bb gets {mixture.expected[1]:.0f} for 500" in caplog.text
    )


def test_missing_domain_is_logged_and_does_not_inflate_mix(spark, caplog):
    mixture = fit_stubbed_mixture(
        spark, ["500 1 0", "500 0.999 0.001"], {"aa": 1, "bb": 1}
    )
    assert (
        mixture.expected == pytest.approx([500, 0], abs=2)
        and "misses a target" in caplog.text
    )


def test_long_text_is_classified_without_truncation(spark, classifier):
    docs = documents(
        spark,
        [(1, f"{generate_text(1, 2_000, 'aa')} {generate_text(1, 200_000, 'cc')}")],
    )
    [row] = assign_sampling_rates(docs, fit_mixture(docs, classifier, {})).collect()
    assert (row.n_tokens, max(row.posteriors, key=row.posteriors.get)) == (
        202_000,
        "cc",
    )


@pytest.mark.parametrize("labelled", ["false", "doc_id < 5"])
def test_samples_each_text_once_with_fewer_than_two_domains(corpus, labelled):
    mixture = fit_mixture(
        corpus, fit_domain_classifier(corpus, corpus.filter(labelled)), {"aa": 1}
    )
    assert sort_rows(
        sample_mixture(corpus, mixture).drop("copy").collect()
    ) == sort_rows(corpus.filter("text != ''").collect())


def test_empty_input(corpus, classifier):
    assert sample_mixture(
        corpus.limit(0), fit_mixture(corpus.limit(0), classifier, {"aa": 1})
    ).isEmpty()
