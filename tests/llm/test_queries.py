"""Validate the built-in corpus queries on sample data against reference SQL, brute force or held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline

from tests.llm import brute_force
from tests.llm.corpora import sort_rows
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.chat import parse_turns
from tillhouse.llm.entities import find_mentions
from tillhouse.llm.recipe import TARGET_WEIGHTS
from tillhouse.plain_sql import plain_sql


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


def column(sf_dir, table, col_name) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{sf_dir}/{table}.parquet", columns=["doc_id", col_name])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.benchmark_contamination]
)
def test_cli_query_matches_reference_sql(spark, test_data, tmp_path, query):
    sf_dir = test_data / "sf0.001"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
    main([query.__name__, "--data", str(sf_dir), "--output", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    expected = connection.sql(plain_sql(query))
    assert (result_df.columns, sort_rows(result_df.collect())) == (
        expected.columns,
        sort_rows(expected.fetchall()),
    )


def test_cli_formats_conversations(spark, sample, tmp_path):
    main(
        [
            "formatted_conversations",
            "--data",
            sample,
            "--output",
            str(tmp_path / "chats"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "chats")).select(
        "conv_id", inline(parse_turns(col("text")))
    )
    source_table = pq.read_table(
        f"{sample}/conversations.parquet", columns=["conv_id", "role", "text"]
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        zip(*source_table.to_pydict().values())
    )


def test_language_id_accuracy_on_held_out_texts(spark, sample):
    languages = column(sample, "documents", "lang")
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: crc32(str(n).encode()) % 5 == 0 for n in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_language_model_beats_baseline_on_held_out_texts(spark, sample):
    rows = queries.language_model_scores(spark, sample).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pseudonymization_replaces_pii_and_preserves_clean_texts(spark, sample):
    texts = column(sample, "documents", "text")
    rows = queries.pseudonymized_documents(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        pii_values = [
            texts[row.doc_id][start:end]
            for start, end, *_ in find_mentions(texts[row.doc_id])
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == texts[row.doc_id]


def test_mix_matches_target_weights(spark, sample):
    rows = queries.mixing_rates(spark, sample).collect()
    weights = {name: TARGET_WEIGHTS[name] for name in rows[0].posteriors}
    total_tokens = sum(row.n_tokens for row in rows)
    for name, weight in weights.items():
        share = (
            sum(row.rate * row.n_tokens * row.posteriors[name] for row in rows)
            / total_tokens
        )
        assert share == pytest.approx(weight / sum(weights.values()), abs=1e-3)


def test_near_duplicates_match_brute_force(spark, sample):
    actual = {
        row.doc_id: row[1:3]
        for row in queries.near_duplicate_groups(spark, sample).collect()
    }
    assert actual == brute_force.near_duplicates(column(sample, "documents", "text"), 4)


def test_repeated_passages_match_brute_force(spark, test_data):
    sf_dir = str(test_data / "sf0.001")
    texts = column(sf_dir, "documents", "text")
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for (n, text), (spans, deduped_bytes) in zip(
            texts.items(), brute_force.find_repeated_spans(list(texts.values()), 200)
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, sf_dir).collect()) == sort_rows(
        expected
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_texts(spark, test_data):
    sf_dir = str(test_data / "sf0.1")
    labels = column(sf_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sf_dir).filter("held_out").collect()
    false_positive_rate, recall = (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.9
