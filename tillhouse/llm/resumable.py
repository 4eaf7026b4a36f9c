"""Run pipeline stages with checkpoints so that an interrupted run resumes after its last completed stage.

Spark retries the tasks of a lost executor, but an application failure could cost days of work. Each stage therefore
writes to a new subdirectory of the work directory, then records a checkpoint. Output without one is never read.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.frames import text_or_empty
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.scratch import scratch_scope

# Takes a SparkSession, the previous stage's output documents, and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageCheckpoint:
    """Parquet `path` and size metrics of the output of running `stages` on the documents in `data_dir`."""

    data_dir: str
    stages: list[str]
    path: str
    documents: int
    text_bytes: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> list[StageCheckpoint]:
    """Run the named `stages` that have no checkpoint in `work_dir` yet, and return the checkpoints of all stages.

    A work directory supports one run at a time and assumes the input does not change. Raises ValueError if it was
    started with a different data directory or different stages. Every stage's output is retained so that dropped
    documents can be inspected.
    """
    storage = StorageDirectory(spark, work_dir)
    source_path = StorageDirectory(spark, data_dir).path
    checkpoints = []
    for stage_number, (_, stage) in enumerate(stages, start=1):
        checkpoint_file = f"stage-{stage_number}.json"
        stage_names = [name for name, _ in stages[:stage_number]]
        if not storage.has(checkpoint_file):
            docs = (
                spark.read.parquet(checkpoints[-1].path)
                if checkpoints
                else read_corpus(spark, data_dir, "documents")
            )
            with scratch_scope(spark):
                metadata = _store(stage(spark, docs, data_dir), storage.new_subfolder())
            storage.create_text(
                checkpoint_file,
                json.dumps(
                    asdict(StageCheckpoint(source_path, stage_names, **metadata))
                ),
            )
        checkpoint = StageCheckpoint(**json.loads(storage.read_text(checkpoint_file)))
        if (checkpoint.data_dir, checkpoint.stages) != (source_path, stage_names):
            raise ValueError(
                f"{storage.path} holds the result of {', '.join(checkpoint.stages)} on {checkpoint.data_dir}"
            )
        checkpoints.append(checkpoint)
    return checkpoints


def _store(docs: DataFrame, path: str) -> dict:
    """Write `docs` to Parquet and return the path with the document and byte counts observed during the write."""
    observation = Observation()
    text_bytes = coalesce(F.sum(octet_length(text_or_empty())), lit(0))
    docs.observe(
        observation, count("*").alias("documents"), text_bytes.alias("text_bytes")
    ).write.parquet(path)
    return {"path": path, **observation.get}
