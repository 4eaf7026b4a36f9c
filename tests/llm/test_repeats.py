import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, documents, mutate_text, generate_text
from tillhouse.llm.repeats import SuffixIndex, remove_repeats

PASSAGE = generate_text("passage", 200)
LONG = generate_text("long", 60_000)
ROWS = [
    *enumerate(
        [
            *(
                f"{generate_text(n, 30)} {PASSAGE[n : 300 + 2 * n]}|{generate_text(-n, 30)}"
                for n in range(1, 40)
            ),
            *(mutate_text(generate_text("near", 300, "cc"), n, 4) for n in range(6)),
            # Duplicate substrings at the window size (200 bytes) and one byte below it.
            *(
                f"{marker}{generate_text(size, 99)[:size]}{marker}"
                for size in (199, 200)
                for marker in "<>"
            ),
            # A substring that occurs elsewhere, split across two documents.
            *(LONG[1000:1150], LONG[1150:1300], LONG + LONG[5000:5400]),
            *(
                "-" * 200,
                "=" * 201,
                "start" + "ab" * 50_000 + "end",
                "0123456789" * 21,
                "short",
                "short",
                "",
                None,
            ),
        ],
        start=1,
    ),
    *[(100, generate_text("twice", 50))] * 2,
    *(
        (doc_id, generate_text(seed, 60))
        for doc_id, seed in [(100, "a"), (None, "b"), (None, "c"), (0, "c")]
    ),
]


def assert_matches_brute_force(result_df, rows, window):
    expected = zip(
        rows, brute_force.find_repeated_spans([text for _, text in rows], window)
    )
    actual = (
        (doc_id, size, list(map(tuple, spans)), bytes(kept))
        for doc_id, size, spans, kept in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, len((text or "").encode()), *deduped)
        for (doc_id, text), deduped in expected
    )


def test_index_levels_merge_like_binary_counter_and_find_all_repeats(spark, tmp_path):
    level_sizes = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        with SuffixIndex(spark, str(tmp_path), buckets=2) as index:
            index.add(documents(spark, ROWS[batch_id::5]), f"day {batch_id}")
            level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2], [2, 1], [4], [4, 1]]
    assert (
        max(
            len(list(level_dir.glob("*.zstd.parquet")))
            for level_dir in tmp_path.iterdir()
        )
        == 2
    )
    with SuffixIndex(spark, str(tmp_path)) as index:
        assert_matches_brute_force(
            remove_repeats(documents(spark, ROWS), index, piece_size=4), ROWS, 200
        )


@pytest.mark.parametrize("window", [24, 31])
def test_random_repeats_in_two_letter_alphabet_match_brute_force(
    spark, tmp_path, window
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", [7, 1], k=rng.randrange(400))))
        for doc_id in range(60)
    ]
    with SuffixIndex(spark, str(tmp_path), window, buckets=2) as index:
        index.add(documents(spark, rows), "all")
        assert_matches_brute_force(
            remove_repeats(documents(spark, rows), index), rows, window
        )


def test_deduplication_can_be_limited_to_repeats_involving_new_batch(spark, tmp_path):
    old_rows = [(1, PASSAGE), (2, LONG[:500]), (3, LONG[:500])]
    new_rows = [(4, PASSAGE)]
    with SuffixIndex(spark, str(tmp_path), buckets=2) as index:
        index.add(documents(spark, old_rows), "old")
        index.add(documents(spark, new_rows), "new")
        deduped_df = remove_repeats(
            documents(spark, old_rows + new_rows), index, ["new"]
        )
    assert {row.doc_id for row in deduped_df.collect() if not row.kept} == {1, 4}


def test_empty_input_returns_empty_result(spark, tmp_path):
    with SuffixIndex(spark, str(tmp_path), buckets=2) as index:
        index.add(documents(spark, []), "nothing")
        assert remove_repeats(documents(spark, []), index).isEmpty()
