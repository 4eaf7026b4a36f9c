"""Resample a corpus to target domain weights when domain membership is probabilistic.

Document i has t_i tokens, posteriors p_i and sampling rate r_i (its expected number of copies). The rates are fitted so
that the expected tokens per domain, sum(r_i t_i p_i), match the targets in the least-squares sense, with r_i >= 0.

The fit uses projected gradient descent, preconditioned by the inverse of the damped Gram matrix of the posteriors so
that rare domains converge as fast as common ones. Each iteration evaluates many damping factors and keeps the best; the
largest is always stable. A step adds p_i . d to every rate for one short vector d and clips the result, so the list of
these vectors is the entire state: tasks replay it, and no data is rewritten or shuffled. Only per-domain sums are
collected.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, map_from_arrays, sequence

from tillhouse.llm.domains import DomainClassifier, classify_domains
from tillhouse.llm.frames import deterministic_uniform, pack_row, text_or_empty
from tillhouse.llm.texts import (
    PassthroughColumns,
    annotate,
    map_batches,
    list_column_to_matrix,
)
from tillhouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Expressed as fractions of the corpus's total token count.
DAMPING_FACTORS = tuple(0.25**power for power in range(20))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `targets` and `expected` are tokens per domain; the rate bounds may prevent a match."""

    classifier: DomainClassifier
    targets: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    @property
    def miss(self) -> float:
        """The largest absolute error in any domain's expected tokens, as a fraction of the total target."""
        return (
            np.abs(self.targets - self.expected).max() / self.targets.sum()
            if self.targets.any()
            else 0.0
        )

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate by replaying the gradient steps."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = self.moved(rates, posteriors, step)
        return rates

    def moved(
        self, rates: np.ndarray, posteriors: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        """Apply one gradient step and clip the rates to their bounds."""
        return np.clip(rates + posteriors @ step, 0, self.max_rate)

    def rate_texts(self, column: pa.Array) -> list:
        """Return each text's token count, posteriors and sampling rate."""
        token_counts, posteriors = self.classifier.classify(column)
        return [
            token_counts,
            posteriors,
            self.rates(list_column_to_matrix(posteriors)) * (token_counts > 0),
        ]


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    size: float = 1.0,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates on all documents for a mixture of `size` times their tokens, split according to `weights`.

    Domains missing from `weights` get weight 0. Weights for domains unknown to the classifier are ignored and the rest
    are renormalized; if none remain, the original proportions are kept. Unless `max_rate` is set, documents in rare
    domains are upsampled as much as their targets require.

    The fit converges when every domain is within `tolerance` of its target, as a fraction of the mixture. If it stalls
    or reaches `max_steps` first, the best fit is returned and a warning lists each domain's expected and target tokens.
    """
    if min(weights.values(), default=0) < 0 or not 0 < size <= max_rate:
        raise ValueError(
            "weights cannot be negative, and the size must be above 0 and at most max_rate"
        )
    n = len(classifier.domains)
    domain_weights = np.array(
        [weights.get(name, 0.0) for name in classifier.domains], float
    )
    if not domain_weights.any():
        return Mixture(classifier, np.zeros(n), np.zeros(n), size, max_rate)
    with scratch_scope(documents.sparkSession):
        classified = materialize(classify_domains(documents, classifier, carry=[]))
        domain_tokens = _sum_over_batches(
            classified, lambda token_counts, posteriors: token_counts @ posteriors, (n,)
        )
        mixture = Mixture(
            classifier,
            size * domain_tokens.sum() * domain_weights / domain_weights.sum(),
            size * domain_tokens,
            size,
            max_rate,
        )

        def loss(candidate: Mixture) -> float:
            return (residual := candidate.targets - candidate.expected) @ residual

        for _ in range(max_steps):
            if mixture.miss <= tolerance:
                break
            residual, gram = mixture.targets - mixture.expected, _gram_matrix(
                classified, mixture
            )
            steps = [
                np.linalg.solve(
                    gram + damping * domain_tokens.sum() * np.eye(n), residual
                )
                for damping in DAMPING_FACTORS
            ]
            best = min(_evaluate_steps(classified, mixture, steps), key=loss)
            if loss(best) >= (1 - 10 * tolerance) * loss(mixture):
                break
            mixture = best
    if mixture.miss > tolerance:
        totals = zip(classifier.domains, mixture.expected, mixture.targets)
        details = ", ".join(
            f"{name} gets {tokens:.0f} for {target:.0f}"
            for name, tokens, target in totals
        )
        log.warning(
            "the mix misses a target by %.2f%% of its tokens: %s",
            100 * mixture.miss,
            details,
        )
    return mixture


def assign_sampling_rates(
    documents: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns with `n_tokens`, `posteriors` (keyed by domain), `rate` and `copies`.

    `copies` is the rate, stochastically rounded using a hash of `seed`, id and text, so it is identical across runs
    and for duplicate rows. Null and empty texts have rate 0, and long texts are classified without truncation.
    """
    uniform_draw = deterministic_uniform(
        f"mixing {seed}", "doc_id", text_or_empty()
    ).alias("lot")
    schema = "n_tokens long, posteriors array<double>, rate double"
    with_rates = annotate(documents, mixture.rate_texts, schema, [*carry, uniform_draw])
    domain_names = lit(list(mixture.classifier.domains)).cast("array<string>")
    copies = floor(col("rate") + col("lot")).cast("int")
    return with_rates.withColumns(
        {"posteriors": map_from_arrays(domain_names, "posteriors"), "copies": copies}
    ).drop("lot")


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return one row per sampled copy, with all columns and a 1-based `copy` index that replaces any existing one."""
    sampled = assign_sampling_rates(
        documents.drop("copy"), mixture, seed, [pack_row()]
    ).filter(col("copies") > 0)
    return sampled.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _evaluate_steps(
    classified: DataFrame, mixture: Mixture, steps: Sequence[np.ndarray]
) -> list[Mixture]:
    """Return the mixture produced by each candidate step, evaluating all of them in a single pass."""

    def compute_expected_tokens(
        token_counts: np.ndarray, posteriors: np.ndarray
    ) -> np.ndarray:
        rates = mixture.rates(posteriors)
        return np.array(
            [
                (mixture.moved(rates, posteriors, step) * token_counts) @ posteriors
                for step in steps
            ]
        )

    totals = _sum_over_batches(
        classified, compute_expected_tokens, (len(steps), len(mixture.targets))
    )
    return [
        replace(mixture, expected=total, steps=(*mixture.steps, step))
        for step, total in zip(steps, totals)
    ]


def _gram_matrix(classified: DataFrame, mixture: Mixture) -> np.ndarray:
    """Compute the token-weighted Gram matrix of the posteriors, excluding documents whose rate is at a bound."""

    def compute_batch_gram(
        token_counts: np.ndarray, posteriors: np.ndarray
    ) -> np.ndarray:
        rates = mixture.rates(posteriors)
        return (
            posteriors.T * token_counts * ((rates > 0) & (rates < mixture.max_rate))
        ) @ posteriors

    return _sum_over_batches(
        classified, compute_batch_gram, (len(mixture.targets),) * 2
    )


def _sum_over_batches(
    classified: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Apply `batch_fn` to each batch's token counts and posteriors, and sum the resulting small matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        terms = (
            batch_fn(
                batch["n_tokens"].to_numpy(), list_column_to_matrix(batch["posteriors"])
            )
            for batch in batches
            if len(batch)
        )
        yield [np.arange(np.prod(shape)), sum(terms, np.zeros(shape)).ravel()]

    total = np.zeros(shape)
    for cell, value in (
        map_batches(classified, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        total.flat[cell] = value
    return total
