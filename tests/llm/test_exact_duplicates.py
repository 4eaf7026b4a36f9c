from hashlib import sha256

from tests.llm.corpora import sort_rows, documents, generate_text
from tests.support import get_physical_plan
from tillhouse.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
    text_digest,
)

LONG_TEXT = generate_text(1, 200_000)
# (doc_id, text, expected keep_id, expected duplicate group size)
ROWS = [
    (5, "a  b\t\r\nc", 3, 3),
    (3, "a b c", 3, 3),
    (None, "a\x0bb\x0cc", 3, 3),
    (4, " a b c", 4, 1),
    (6, "A b\xa0c", 6, 1),
    (8, None, 7, 2),
    (7, "", 7, 2),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (5, "same id", 5, 1),
    (None, "no id", None, 1),
    (10, LONG_TEXT, 10, 1),
    (11, LONG_TEXT + ".", 11, 1),
]


def test_keeps_lowest_id_per_text_regardless_of_batching(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path / "it's here"), buckets=3) as index:
        rows = mark_exact_duplicates(
            documents(spark, (row[:2] for row in ROWS)), index, batches=3
        ).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (n, keep_id, size, n == keep_id) for n, _, keep_id, size in ROWS
    )
    assert {row.text_sha256 for row in rows if row.keep_id == 3} == {
        sha256(b"a b c").hexdigest()
    }


def test_incremental_dedup_in_new_session_is_idempotent(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path), buckets=3) as index:
        mark_exact_duplicates(documents(spark, [(50, "old")]), index)
    new_session = spark.newSession()
    new_docs = documents(
        new_session,
        [
            (1, "old"),
            (2, "new"),
            (2, "new"),
            (3, "new"),
            (3, "sole"),
            (None, "no id"),
            (4, None),
        ],
    )
    expected = set(
        new_docs.filter(
            "text IS NULL OR text IN ('sole', 'no id') OR doc_id = 2"
        ).collect()
    )
    for _ in range(2):
        with DigestIndex(new_session, str(tmp_path)) as index:
            assert sort_rows(
                drop_exact_duplicates(new_docs, index).collect()
            ) == sort_rows(expected)
            assert index.read().count() == 5


def test_anti_join_does_not_shuffle_index(spark, tmp_path):
    digests_df = documents(spark, [(1, "a"), (2, "b")]).select("doc_id", text_digest())
    with DigestIndex(spark, str(tmp_path), buckets=3) as index:
        index.add(digests_df)
        plan_lines = (
            get_physical_plan(index.unseen(digests_df))
            .partition("\n\n")[0]
            .splitlines()
        )
    assert any("SortMergeJoin LeftAnti" in line for line in plan_lines)
    assert (
        not any("Exchange" in line for line in plan_lines[-3:])
        and "Scan parquet" in plan_lines[-1]
    )


def test_merging_into_new_index_compacts_to_one_file_per_bucket(spark, tmp_path):
    old_index, new_index = (
        DigestIndex(spark, str(tmp_path / name), buckets)
        for name, buckets in (("old", 2), ("new", 3))
    )
    with old_index, new_index:
        for ids in (range(10, 40), range(60)):
            old_index.add(
                documents(spark, ((n, str(n % 50)) for n in ids)).select(
                    "doc_id", text_digest()
                )
            )
        new_index.absorb(old_index)
        assert [
            len(list((tmp_path / name).rglob("*.parquet"))) for name in ("old", "new")
        ] == [4, 3]
        new_index.absorb(old_index)
        assert sort_rows(new_index.read().collect()) == sort_rows(
            (sha256(str(n).encode()).hexdigest(), n) for n in range(50)
        )


def test_empty_input(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path)) as index:
        assert drop_exact_duplicates(documents(spark, []), index, batches=2).isEmpty()
