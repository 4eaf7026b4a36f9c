import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.llm.corpora import DOCUMENTS_SCHEMA, sort_rows
from tests.support import write_parquet_file
from tillhouse.llm.resumable import run_stages


def with_text(spark, docs, data_dir):
    return docs.dropna(subset="text")


def twice(spark, docs, data_dir):
    return docs.union(docs)


def nothing(spark, docs, data_dir):
    return docs.filter(lit(False))


def stopping(spark, docs, data_dir):
    return docs.withColumn(
        "text", when(col("doc_id") == 3, raise_error("stopped")).otherwise(col("text"))
    )


@pytest.fixture
def folders(tmp_path):
    write_parquet_file(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(1, "ab"), (2, None), (3, "ü")],
    )
    return str(tmp_path), str(tmp_path / "work")


def test_resumes_after_last_completed_stage_on_write_failure(spark, folders):
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark, [("filter", with_text), ("repeat", stopping)], *folders)
    stage_results = run_stages(
        spark.newSession(), [("filter", stopping), ("repeat", twice)], *folders
    )
    assert [(result.documents, result.text_bytes) for result in stage_results] == [
        (2, 4),
        (4, 8),
    ]
    assert sort_rows(spark.read.parquet(stage_results[-1].path).collect()) == sort_rows(
        [(1, "ab"), (3, "ü")] * 2
    )


def test_rejects_work_dir_from_different_input_or_stages(spark, folders):
    data_dir, work_dir = folders
    run_stages(spark, [("filter", with_text)], data_dir, work_dir)
    for stage_name, source_dir in (
        ("repeat", data_dir),
        ("filter", f"{data_dir}/other"),
    ):
        with pytest.raises(ValueError, match="holds the result of filter"):
            run_stages(spark, [(stage_name, twice)], source_dir, work_dir)


def test_allows_empty_stage_output(spark, folders):
    stage_results = run_stages(
        spark, [("filter", nothing), ("repeat", twice)], *folders
    )
    assert [(result.documents, result.text_bytes) for result in stage_results] == [
        (0, 0)
    ] * 2
