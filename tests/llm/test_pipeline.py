from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, mutate_text, generate_text
from tests.support import write_parquet_file
from tillhouse.schemas import ID, INTEGER, TEXT, extend_schema, schema
from tillhouse.sources.scratch import materialize

QUESTION = generate_text("question", 30)
CLEAN_ROWS = [
    (n, generate_text(n, 100, "aa" if n % 5 else "bb"), "en" if n % 5 else "de")
    for n in range(100)
]
EDGE_CASE_ROWS = [
    (None, generate_text("no id", 50), None),
    (100, generate_text("long", 20_000), None),
]
# Rows that each filter stage is expected to drop.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (200, None, "en"),
        (201, "", None),
        (202, "12 34", "en"),
        (203, "qqqx jjjy", None),
    ],
    "exact_dedup": [(210, CLEAN_ROWS[1][1].replace(" ", "\n "), "en"), CLEAN_ROWS[2]],
    "near_dedup": [
        (220, mutate_text(CLEAN_ROWS[3][1], 0, 1), "en"),
        (221, CLEAN_ROWS[4][1].upper(), "en"),
    ],
    "decontamination": [(230, f"{generate_text(230, 80)} {QUESTION}", "en")],
}
ROWS = (
    CLEAN_ROWS
    + EDGE_CASE_ROWS
    + [row for rows in BAD_ROWS_BY_STAGE.values() for row in rows]
)


@pytest.fixture
def folder(tmp_path):
    write_parquet_file(
        tmp_path / "benchmark.parquet", schema(item_id=ID, text=TEXT), [(1, QUESTION)]
    )
    labels = [(n, 1) for n in range(60)] + [(61, None)]
    write_parquet_file(
        tmp_path / "labels.parquet", schema(doc_id=ID, quality=INTEGER), labels
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    docs = documents(spark, ROWS, lang=TEXT)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, folder))
        before, after = Counter(docs.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and not after - before
        assert Counter(row[:3] for row in (before - after).elements()) == Counter(
            BAD_ROWS_BY_STAGE[name]
        )
        docs = filtered_df
    mixed_df = mix_stage(spark, docs, folder)
    lang_counts = Counter(row.lang for row in mixed_df.collect())
    assert (
        mixed_df.columns == [*docs.columns, "copy"]
        and lang_counts["de"] > 40
        and 0 < lang_counts["en"] < 80
    )


def test_rare_language_is_upsampled_to_target_share(spark, folder):
    rows = [
        (n, generate_text(n, 100, "aa" if n >= 6 else "bb"), "en" if n >= 6 else "de")
        for n in range(300)
    ]
    mixed_df = corpus_pipeline.mix_to_targets(
        spark, documents(spark, rows, lang=TEXT), folder
    )
    assert Counter(row.lang for row in mixed_df.collect()) == pytest.approx(
        {"en": 210, "de": 90}, rel=0.1
    )


@pytest.mark.parametrize("resumable", [False, True])
def test_cli_writes_final_stage_output(spark, folder, monkeypatch, capsys, resumable):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    write_parquet_file(
        f"{folder}/documents.parquet", DOCUMENTS_SCHEMA, [(1, "ka lo"), (2, "ka  lo")]
    )
    corpus_pipeline.main(
        [folder, f"{folder}/mix", *(["--work", f"{folder}/work"] if resumable else [])]
    )
    assert spark.read.parquet(f"{folder}/mix").collect() == [(1, "ka lo")]
    assert ("exact_dedup: 1 documents, 5 bytes" in capsys.readouterr().out) == resumable


def test_empty_corpus_produces_empty_mix(spark, folder):
    write_parquet_file(
        f"{folder}/documents.parquet", extend_schema(DOCUMENTS_SCHEMA, lang=TEXT), []
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == ["doc_id", "text", "lang", "copy"] and mixed_df.isEmpty()
