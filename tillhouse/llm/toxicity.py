"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are the densities of lexicon terms, their proximity to second-person pronouns, and the rates of uppercase,
punctuation and obfuscated letters. A short built-in list of insults is supplemented by words and stems learned from the
labels, so the model adapts to any labelled language. Scoring takes one pass and no shuffle.

Both the lexicon and the trees overfit their training data, so each step is cross-fitted: the trees train on features
from out-of-fold lexicons, and the calibration trains on out-of-fold tree predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, percentile, when

from tillhouse.concurrency import gather_results
from tillhouse.llm.frames import (
    count_by_class,
    stratified_sample,
    deterministic_uniform,
    text_or_empty,
)
from tillhouse.llm.texts import PassthroughColumns, annotate, map_batches
from tillhouse.llm.toxicity_features import Lexicon, count_terms, measure
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.scratch import materialize, scratch_scope

# Minimum lift (toxic rate over clean rate) and log-likelihood ratio for a term to be included in the lexicon.
MIN_LIFT, MIN_EVIDENCE = 8.0, 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If either class had no examples, `forests` is empty and every text scores `prior`."""

    prior: float
    lexicon: Lexicon | None = None
    forests: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 5_000,
    folds: int = 3,
    lexicon_terms: int = 2_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model from `labels` (`doc_id`, `toxic`), sampling about `sample_per_class` documents per class.

    The sample is reweighted to the true class proportions. Cross-fitting over `folds` lets all of it train the lexicon,
    the trees and the calibration. Labels other than 0 and 1 and labels without a matching document are excluded from
    training. Null text is treated as empty, and duplicate texts count once.
    """
    if folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    spark = documents.sparkSession
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    class_sizes = count_by_class(valid_labels, "toxic")
    sampled_labels = broadcast(
        stratified_sample(
            valid_labels, "toxic", class_sizes, sample_per_class
        ).distinct()
    )
    with scratch_scope(spark):
        texts = documents.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample = _assign_folds(
            materialize(texts.select("text", "toxic").distinct()), folds
        )
        sample_sizes = count_by_class(sample, "toxic")
        prior = class_sizes.get(1, 0) / max(sum(class_sizes.values()), 1)
        if len(sample_sizes) < 2:
            return ToxicityModel(prior)
        fold_masks = {f"fold {fold}": col("fold") == fold for fold in range(folds)}

        counts = _term_counts(sample, folds)
        train_masks = {name: ~mask for name, mask in fold_masks.items()}
        lexicon_jobs = {
            name: partial(
                _learn_lexicon, sample.filter(mask), counts.filter(mask), lexicon_terms
            )
            for name, mask in (train_masks | {"all": lit(True)}).items()
        }
        lexicons = gather_results(spark, lexicon_jobs)
        fold_features = (
            _extract_features(sample.filter(mask), lexicons[name], ["toxic", "fold"])
            for name, mask in fold_masks.items()
        )
        weight = when(col("toxic") == 1, class_sizes[1] / sample_sizes[1]).otherwise(
            class_sizes[0] / sample_sizes[0]
        )
        # The sample is bounded and boosting scans it many times, so more partitions would only add overhead.
        features = materialize(
            union_by_name(fold_features).withColumn("weight", weight).repartition(2)
        )

        gbt_jobs = {
            name: partial(_fit_gbt, features.filter(mask), trees, depth)
            for name, mask in train_masks.items()
        }
        gbt_models = gather_results(spark, gbt_jobs)
        margins = union_by_name(
            _with_margin(features.filter(mask), [gbt_models[name]])
            for name, mask in fold_masks.items()
        )
        isotonic = IsotonicRegression(
            featuresCol="margin",
            labelCol="toxic",
            weightCol="weight",
            predictionCol="score",
        )
        return ToxicityModel(
            prior, lexicons["all"], tuple(gbt_models.values()), isotonic.fit(margins)
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id`, `score` (toxicity probability) and `predicted` (1 if score >= `threshold`, else 0).

    The score depends only on the full text, so identical texts score the same. Null text is scored as empty text,
    whose features are all 0. Duplicate rows are preserved.
    """
    if model.forests:
        features = _extract_features(documents, model.lexicon, ["doc_id"])
        scored = model.calibration.transform(_with_margin(features, model.forests))
    else:
        scored = documents.select("doc_id", lit(model.prior).alias("score"))
    return scored.select(
        "doc_id", "score", (col("score") >= threshold).cast("int").alias("predicted")
    )


def _assign_folds(sample: DataFrame, folds: int) -> DataFrame:
    """Add a stratified `fold` column to the materialized `sample`.

    Each class is split pseudorandomly into equal parts, starting at a different fold.
    """
    random_value = deterministic_uniform("fold", "text")
    quantiles = [fold / folds for fold in range(1, folds)]
    class_cutoffs = (
        sample.groupBy("toxic").agg(percentile(random_value, quantiles)).collect()
    )
    above_cutoff = (
        ((col("toxic") == label) & (random_value > cutoff)).cast("int")
        for label, cutoffs in class_cutoffs
        for cutoff in cutoffs
    )
    return sample.withColumn("fold", sum(above_cutoff, col("toxic")) % folds)


def _term_counts(sample: DataFrame, folds: int) -> DataFrame:
    """Count occurrences of each `term` in `toxic` and `clean` texts, per `fold`."""

    def count_fold_terms(fold: int) -> DataFrame:
        counts = map_batches(
            sample.filter(col("fold") == fold),
            count_terms,
            "term long, toxic long, clean long",
        )
        return counts.withColumn("fold", lit(fold))

    return materialize(
        _sum_term_counts(
            union_by_name(map(count_fold_terms, range(folds))), "term", "fold"
        )
    )


def _sum_term_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_lexicon(sample: DataFrame, counts: DataFrame, size: int) -> Lexicon:
    """Select up to `size` terms most associated with toxicity, weighted by log-likelihood ratio per toxic text."""
    class_sizes = {0: 1, 1: 1} | count_by_class(sample, "toxic")
    term_counts = _sum_term_counts(counts, "term")
    toxic, clean = col("toxic"), col("clean")

    def llr_component(observed: Column, class_size: int) -> Column:
        expected = (toxic + clean) * class_size / (class_sizes[0] + class_sizes[1])
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    candidates = term_counts.filter(
        toxic / class_sizes[1] >= MIN_LIFT * clean / class_sizes[0]
    )
    scored = candidates.select(
        "term",
        (
            llr_component(toxic, class_sizes[1]) + llr_component(clean, class_sizes[0])
        ).alias("evidence"),
    )
    top_terms = (
        scored.filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(size)
        .toArrow()
    )
    return Lexicon.of(
        top_terms["term"].to_numpy().view(np.uint64),
        top_terms["evidence"].to_numpy() / class_sizes[1],
    )


def _extract_features(
    documents: DataFrame, lexicon: Lexicon, passthrough: PassthroughColumns
) -> DataFrame:
    features = annotate(
        documents, partial(measure, lexicon), "features array<double>", passthrough
    )
    return features.withColumn("features", array_to_vector("features"))


def _fit_gbt(measured: DataFrame, trees: int, depth: int) -> GBTClassificationModel:
    classifier = GBTClassifier(
        labelCol="toxic",
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        seed=0,
    )
    return classifier.fit(measured)


def _with_margin(
    measured: DataFrame, gbt_models: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add a `margin` column with the mean raw prediction of `gbt_models`."""
    scored = measured.withColumn("margin", lit(0.0))
    margin = col("margin") + vector_to_array(col("rawPrediction"))[1] / len(gbt_models)
    for model in gbt_models:
        scored = model.transform(scored).select(
            *measured.columns, margin.alias("margin")
        )
    return scored
