import pytest

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, documents, mutate_text, generate_text
from tillhouse.llm import frames
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.schemas import ID, TEXT, schema
from tillhouse.sources.literals import create_literal_df

QUESTION = generate_text("question", 30).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:25])),
    (2, "Größe, don't_panic"),
    (3, "solo"),
    (3, "two words"),
    (4, "ha " * 15),
    (None, "item without an id"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    *(
        " ".join(QUESTION[start:end])
        for start, end in [(0, 30), (0, 12), (0, 13), (17, 30), (6, 20)]
    ),
    *(
        f"{generate_text(n, 20)} {mutate_text(' '.join(QUESTION), n, n % 3)} {generate_text(-n, 5)}"
        for n in range(8)
    ),
    ",\n".join(QUESTION).upper(),
    *(
        "GRößE don T panic",
        "GRÖßE don t panic",
        "ha " * 12,
        "ha " * 40,
        "words two words",
        "two",
    ),
    *(
        "an item without an id",
        f"solo {generate_text(1, 19)}",
        f"solo {generate_text(1, 20)}",
        "",
        None,
        "...",
    ),
]


@pytest.fixture
def benchmark(spark):
    return create_literal_df(spark, ITEMS, schema(item_id=ID, text=TEXT))


@pytest.mark.parametrize(
    "options", [{}, {"containment": 0.7}, {"shingles_per_pass": 8}], ids=str
)
def test_contamination_matches_brute_force(spark, benchmark, as_if_large, options):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        num_words, positions, item_ids = brute_force.compute_contamination(
            text, ITEMS, containment=options.get("containment", 1)
        )
        expected.append(
            (
                doc_id,
                num_words,
                len(positions),
                positions,
                item_ids,
                bool(positions) and 20 * len(positions) >= num_words,
            )
        )
    assert sort_rows(
        find_contamination(
            documents(spark, enumerate(TEXTS)), benchmark, **options
        ).collect()
    ) == sort_rows(expected)


def test_handles_match_at_end_of_long_text_and_duplicate_rows(spark, benchmark):
    rows = [(1, f"{generate_text(1, 200_000)} two words"), *[(None, "solo")] * 2]
    expected = [
        (1, 200_002, 2, [200_000, 200_001], [3], False),
        (None, 1, 1, [0], [3], True),
    ]
    assert sort_rows(
        find_contamination(documents(spark, rows), benchmark).collect()
    ) == sort_rows(expected)


def test_drops_contaminated_documents_above_broadcast_limit(
    spark, benchmark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    docs = documents(
        spark, [(1, "solo"), (None, "two words"), (2, None), (3, "clean"), (3, "clean")]
    )
    assert sort_rows(drop_contaminated(docs, benchmark).collect()) == sort_rows(
        docs.filter("doc_id > 1").collect()
    )


def test_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "solo")]), benchmark.limit(0))
    assert result_df.collect() == [(1, 1, 0, [], [], False)]
