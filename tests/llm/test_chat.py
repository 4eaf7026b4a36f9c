"""Tests for chat formatting and auditing. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import sort_rows
from tests.support import get_physical_plan
from tillhouse.llm.chat import INSTRUCT_TEMPLATE, Turn, format_chats, parse_turns
from tillhouse.llm.chat_audit import audit_chats
from tillhouse.schemas import ID, TEXT, schema
from tillhouse.sources.literals import create_literal_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def turns(spark, rows):
    df = create_literal_df(
        spark, rows, schema(conv_id=ID, turn=ID, role=TEXT, text=TEXT)
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["key", "part", "block", "segments", "turns"], lit("extra"))
    )


def expected_audit_row(conv_id, messages):
    loss_text = "".join(text for role, text in messages if role == "assistant")
    lines = "".join(f"{role}\n{text}\n" for role, text in messages)
    return (
        conv_id,
        len(messages),
        sha256(lines.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_formats_segments_with_loss_flags(spark):
    template = replace(
        INSTRUCT_TEMPLATE,
        roles=INSTRUCT_TEMPLATE.roles
        | {"assistant": Turn("[REPLY]", "</s>", True, True)},
    )
    formatted_df = format_chats(
        turns(spark, [(1, 9, "assistant", "a\\b</s>"), (1, 2, "user", "hi")]), template
    )
    [row] = formatted_df.collect()
    assert row.text == r"<s>[INST]hi[/INST][REPLY]a\\b<\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"a\\b<\/s>",
        "</s>",
    ]
    assert not any(
        operator in get_physical_plan(formatted_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("turns_per_part", [1, 512])
def test_state_machine_validates_turn_order(spark, turns_per_part):
    expected = {
        "sua": (True, True),
        "uaua": (True, True),
        "uau": (True, False),
        "a": (False, True),
    }
    expected |= {
        "uua": (False, True),
        "usua": (False, True),
        "uat": (False, False),
        "s": (True, False),
    }
    rows = [
        (n, turn, ROLES[code], "x")
        for n, sequence in enumerate(expected)
        for turn, code in enumerate(sequence)
    ]
    audit_rows = sorted(
        audit_chats(
            format_chats(turns(spark, rows), turns_per_part=turns_per_part)
        ).collect()
    )
    assert [(row.valid, row.complete) for row in audit_rows] == list(expected.values())


def test_text_with_special_tokens_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/",
        "s>",
        "INST]",
        "\n",
        "$1",
        "😀",
        "",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        n: [
            (rng.choice([*ROLES.values(), fuzz_text()]), fuzz_text())
            for _ in range(1 + n % 9)
        ]
        for n in range(300)
    }
    rows = [
        (n, turn - 3, *message)
        for n, messages in chats.items()
        for turn, message in enumerate(messages)
    ]
    audit_rows = audit_chats(
        format_chats(turns(spark, rows), turns_per_part=4)
    ).collect()
    assert sort_rows(row[:5] for row in audit_rows) == sort_rows(
        expected_audit_row(n, messages) for n, messages in chats.items()
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é</s> " * 300_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 0, "user", None),
        (None, 0, None, "x"),
    ]
    rows += [(None, 1, "user", "b")] * 2
    messages = [
        ("", "x"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    assert [
        row[:5] for row in audit_chats(format_chats(turns(spark, rows))).collect()
    ] == [expected_audit_row(None, messages)]


def test_part_size_is_bounded_with_duplicate_and_null_turn_numbers(spark, any_size):
    rng = random.Random(1)
    rows = [
        (
            1,
            rng.choice([0, 1, 25, None]),
            rng.choice(["user", "assistant"]),
            f"t{n % 40}",
        )
        for n in range(300)
    ]
    rows += [(2, 0, "user", "again")] * 95 + [
        (3, 0, "user", "hi"),
        (3, 1, "assistant", "hello"),
        (1, 12, "user", "x"),
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:]))
    formatted_df = format_chats(turns(spark, rows), turns_per_part=10)
    parts = sorted(
        formatted_df.select(
            "conv_id", "part", F.size(parse_turns(col("text")))
        ).collect()
    )
    assert max(size for *_, size in parts) == 10
    assert [part[1:] for part in parts if part.conv_id == 2] == list(
        enumerate([10] * 9 + [5])
    )
    expected = [
        expected_audit_row(n, [row[2:] for row in sorted_rows if row[0] == n])
        for n in (1, 2, 3)
    ]
    assert sort_rows(
        row[:5] for row in audit_chats(formatted_df).collect()
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert audit_chats(format_chats(turns(spark, []))).isEmpty()


@pytest.mark.parametrize("marker", ["#", "####", "[INST]x", "a\\b", "]x"])
def test_template_rejects_ambiguous_marker(marker):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, begin=marker)
