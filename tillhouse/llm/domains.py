"""Train a classifier on a labelled table and predict per-domain probabilities for each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, get, lit

from tillhouse.llm.arrays import mix64, group_indices
from tillhouse.llm.frames import count_by_class, stratified_sample
from tillhouse.llm.texts import (
    PassthroughColumns,
    Texts,
    annotate,
    matrix_to_list_column,
)
from tillhouse.sources.scratch import materialize, scratch_scope

NUM_BINS = 256
_BYTE_PAIR_TO_BIN = (
    mix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64)) % NUM_BINS
).astype(np.uint8)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on hashed byte bigrams, text length and bigram diversity."""

    domains: tuple[str, ...]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def classify(self, column: pa.Array) -> list:
        """Return each text's token count and its posteriors, in the order of `domains`."""
        token_counts, features = _extract_features(column)
        logits = features @ self.coefficients.T + self.intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return [
            token_counts,
            matrix_to_list_column(exp_logits / exp_logits.sum(axis=1, keepdims=True)),
        ]


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, sample_per_domain: int = 2_000
) -> DomainClassifier:
    """Fit a classifier on `labels` (`doc_id`, `domain`), sampling about `sample_per_domain` documents per domain.

    The sample is reweighted to the original class distribution. Null domains and labels with no matching document are
    ignored. With a single domain, every text is assigned to it; with none, the posteriors are empty.
    """
    valid_labels = labels.select("doc_id", "domain").dropna()
    with scratch_scope(documents.sparkSession):
        class_counts = count_by_class(valid_labels, "domain")
        sampled_labels = broadcast(
            stratified_sample(
                valid_labels, "domain", class_counts, sample_per_domain
            ).distinct()
        )
        texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        features_df = annotate(
            texts, _feature_column, "features array<double>", ["domain"]
        )
        # The sample is bounded and training iterates over it many times, so more partitions would only add overhead.
        sample = materialize(features_df.repartition(2))
        sample_counts = count_by_class(sample, "domain")
        domains = tuple(sorted(sample_counts))
        if len(domains) < 2:
            return DomainClassifier(
                domains, np.zeros((len(domains), NUM_BINS + 2)), np.zeros(len(domains))
            )
        label = array_position(lit(list(domains)), col("domain")) - 1
        weight = get(
            lit([class_counts[domain] / sample_counts[domain] for domain in domains]),
            label.cast("int"),
        )
        train_df = sample.select(array_to_vector("features"), label, weight).toDF(
            "features", "label", "weight"
        )
        model = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=0.003, maxIter=30
        ).fit(train_df)
    return DomainClassifier(
        domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def classify_domains(
    documents: DataFrame,
    classifier: DomainClassifier,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns, `n_tokens` (split on ASCII whitespace) and `posteriors`. Null text counts as empty."""
    return annotate(
        documents, classifier.classify, "n_tokens long, posteriors array<double>", carry
    )


def _feature_column(column: pa.Array) -> list[pa.Array]:
    return [matrix_to_list_column(_extract_features(column)[1])]


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(column)
    token_counts = np.diff(texts.words().bounds)
    byte_pairs = (np.roll(texts.data, 1).astype(np.uint16) << 8) | texts.data
    flat_idx = group_indices(texts.bounds) * NUM_BINS + _BYTE_PAIR_TO_BIN[byte_pairs]
    sqrt_freqs = np.sqrt(
        np.bincount(flat_idx, minlength=len(column) * NUM_BINS).reshape(-1, NUM_BINS)
        / np.diff(texts.bounds)[:, None]
    )
    return token_counts, np.column_stack(
        [sqrt_freqs, np.log1p(token_counts), sqrt_freqs.sum(axis=1)]
    )
