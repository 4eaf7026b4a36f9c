"""Target training data mixture for the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.domains import fit_domain_classifier
from tillhouse.llm.mixing import Mixture, fit_mixture
from tillhouse.sources.scratch import materialize, scratch_scope

OTHER, LOW_QUALITY = "other", "low_quality"
# Token share per domain. High-quality text is split by language; all low-quality text forms one domain.
TARGET_WEIGHTS = {
    "en": 0.42,
    "de": 0.18,
    "fr": 0.18,
    "es": 0.15,
    OTHER: 0.02,
    LOW_QUALITY: 0.05,
}


def domain_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `domain` of each quality-labelled document, or null for high-quality text of unknown language."""
    language = when(col("lang").isin(*TARGET_WEIGHTS), col("lang")).when(
        col("lang").isNotNull(), OTHER
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(col("quality") == 1, language)
    labelled = documents.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return labelled.select("doc_id", domain.alias("domain"))


def fit_target_mixture(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Mixture:
    """Fit sampling rates for the target weights, training the domain classifier on `labels` in `data_dir`."""
    with scratch_scope(spark):
        labels = materialize(
            domain_labels(documents, read_corpus(spark, data_dir, "labels"))
        )
        return fit_mixture(
            documents, fit_domain_classifier(documents, labels), TARGET_WEIGHTS
        )
