"""Queries that run the corpus operators on stored tables. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm.chat import format_chats
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_duplicates import DigestIndex, mark_exact_duplicates
from tillhouse.llm.frames import split_into_id_batches
from tillhouse.llm.kneser_ney import fit_kneser_ney, score_texts
from tillhouse.llm.language import fit_language_filter, identify_languages
from tillhouse.llm.mixing import assign_sampling_rates
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.pseudonyms import replace_personal_data
from tillhouse.llm.recipe import fit_target_mixture
from tillhouse.llm.repeats import SuffixIndex, remove_repeats
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.sources.scratch import new_scratch_path

# Spark config entry for the surrogate secret key. Spark redacts entries with "secret" in their name from its logs.
SURROGATE_SECRET = "spark.tillhouse.surrogates.secret"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5, fold=0)
    predictions = identify_languages(
        documents, fit_language_filter(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a trigram model trained with a 10% holdout."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=10, fold=0)
    model = fit_kneser_ney(documents.filter(~held_out), new_scratch_path(spark))
    train_tokens = lit(model.levels[0].tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    Set `spark.tillhouse.surrogates.secret` for real data. The default key is public, so anyone could use it to check
    a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_SECRET, "rehearsal").encode()
    return replace_personal_data(read_corpus(spark, data_dir, "documents"), key)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, plus its sampling rate and copy count for the target weights."""
    documents = read_corpus(spark, data_dir, "documents")
    return assign_sampling_rates(
        documents, fit_target_mixture(spark, documents, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 80% of their four-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one with the same text, checking the newer half against the older half."""
    with DigestIndex(spark, new_scratch_path(spark)) as index:
        return mark_exact_duplicates(
            read_corpus(spark, data_dir, "documents"), index, batches=2
        )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 200-byte substrings. The index is built in three batches."""
    documents = read_corpus(spark, data_dir, "documents")
    with SuffixIndex(spark, new_scratch_path(spark)) as index:
        for batch_id, batch in enumerate(split_into_id_batches(documents, 3)):
            index.add(batch, f"batch {batch_id}")
        deduplicated = remove_repeats(documents, index)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels to measure accuracy."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    overlap = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with segments and loss flags. Long conversations are split."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return a predicate for documents in the holdout fold. Documents with a null ID are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
