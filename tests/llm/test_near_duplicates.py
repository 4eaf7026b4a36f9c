import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, documents, mutate_text, generate_text
from tillhouse.llm.chosen_paths import LEVELS_PER_STEP, MAX_DEPTH, Forest
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def generate_numbered_text(start: int, num_words: int) -> str:
    return " ".join(f"n{n}" for n in range(start, start + num_words))


LONG_TEXT = generate_text("long", 100_000)
TEXTS = [
    *(generate_text(n, 60) for n in range(40)),
    # Variants of one text make up a third of the corpus. Varying the edit count puts many pairs near the threshold.
    *(mutate_text(generate_text("hot", 120), n, n % 7) for n in range(70)),
    # A transitive chain in which only adjacent texts are near duplicates.
    *(generate_numbered_text(1000 + 8 * n, 100) for n in range(12)),
    # One pair at exactly 80% Jaccard similarity and one just below.
    *(
        generate_numbered_text(0, 83),
        generate_numbered_text(0, 103),
        generate_numbered_text(500, 82),
        generate_numbered_text(500, 103),
    ),
    *(f"{generate_text(n, 25)} {generate_text('footer', 60)}" for n in range(100, 150)),
    *[generate_text("copy", 30)] * 20,
    *(
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "ÄB",
        "äb",
        "a a a a a",
        "a a a a a a a",
    ),
    *(LONG_TEXT, f"{LONG_TEXT} end"),
]


@pytest.mark.parametrize("leaf_size", [512, 6])
def test_clusters_match_brute_force(spark, leaf_size):
    texts = {(n * 7919) % 1009 - 500: text for n, text in enumerate(TEXTS)}
    result_df = find_near_duplicates(
        documents(spark, texts.items()), shingle_words=4, leaf_size=leaf_size
    )
    expected = brute_force.near_duplicates(texts, 4)
    assert sort_rows(result_df.collect()) == sort_rows(
        (n, size, min_id, n == min_id) for n, (size, min_id) in expected.items()
    )


def test_pairs_at_threshold_meet_target_recall_at_max_depth():
    forest = Forest.for_recall(1, 80, 0.9)
    num_pairs = 300
    texts = pa.array(
        [
            generate_numbered_text(1000 * pair, num_words)
            for pair in range(num_pairs)
            for num_words in (80, 100)
        ]
    )
    signatures, nodes = forest.sketch(texts)[2], [
        set(range(1, forest.trees + 1))
    ] * len(texts)
    for _ in range(MAX_DEPTH // LEVELS_PER_STEP):
        batch = pa.record_batch(
            {
                "id": range(len(texts)),
                "signature": signatures,
                "nodes": list(map(list, nodes)),
            }
        )
        [(descendants, ids)], nodes = forest.descend([batch]), [set() for _ in texts]
        for node, set_id in zip(descendants.tolist(), ids.to_pylist()):
            nodes[set_id].add(node)
    assert (
        0.86
        <= sum(bool(left & right) for left, right in zip(nodes[::2], nodes[1::2]))
        / num_pairs
        < 0.99
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, mutate_text(text_a, 0, 1)),
        (2, text_b),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        row for row in docs.collect() if row.doc_id not in (2, 3)
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
