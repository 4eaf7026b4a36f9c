"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]

Each stage takes a SparkSession, the previous stage's output, and the data directory. Stages preserve all input
columns, including extra ones, and return an empty DataFrame for empty input. Texts are never truncated.
Each stage's output is written as Parquet to the shared checkpoint directory to avoid recomputation. With --work,
outputs are written to the work directory instead, and an interrupted run resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tillhouse.llm.language import fit_language_filter, filter_by_language_score
from tillhouse.llm.mixing import sample_mixture
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.recipe import fit_target_mixture
from tillhouse.llm.resumable import run_stages
from tillhouse.session import get_or_create_session
from tillhouse.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, has no letters, or matches no language in the `lang` column.

    An individual document's `lang` label may be null or incorrect. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_filter(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id (nulls last). Null text is treated as empty."""
    with DigestIndex(spark, new_scratch_path(spark)) as index:
        return drop_exact_duplicates(docs, index)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep each cluster's lowest-id rows.

    Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the `benchmark` table.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each domain's target token share, numbering the copies in a `copy` column.

    Texts with no tokens are dropped, and duplicate rows are sampled identically. If there are no labels, each
    remaining row is emitted once.
    """
    return sample_mixture(docs, fit_target_mixture(spark, docs, sf_dir))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized training mix."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `stages` and materialize the result. A stage's scratch files are deleted once the next stage completes."""
    if not stages:
        return read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_scope(spark) as checkpoint:
        return checkpoint(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the training mix. `argv` defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data", help="a folder with one NAME.parquet per table")
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, for a stopped run to go on from",
    )
    args = parser.parse_args(argv)
    spark = get_or_create_session("corpus pipeline")
    if args.work:
        stage_results = run_stages(spark, STAGES, args.data, args.work)
        for result in stage_results:
            print(
                f"{result.stages[-1]}: {result.documents:,} documents, {result.text_bytes:,} bytes of text"
            )
        spark.read.parquet(stage_results[-1].path).write.parquet(args.output)
    else:
        with scratch_scope(spark):
            run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
