"""Format conversations as training text with a loss mask, using only DataFrame operations.

A `ChatTemplate` defines each role's markers and a finite-state machine for the turn order. The state is the role of
the previous turn, so a long conversation can be split into parts that are formatted by different tasks: each
needs only the last role of the preceding part.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    get,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number, with_exclusive_prefix_sums
from tillhouse.sources.scratch import materialize

START, UNKNOWN = "(start)", "(unknown)"


@dataclass(frozen=True)
class Turn:
    """The markers around a turn's text, and whether the text and the closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting and validation rules for conversations.

    `transitions` maps each state to the allowed next roles, and `final` lists the states a conversation may end in.
    A role missing from `roles` is rendered with the markers of `other`, with its name and `name_end` before the text.
    """

    begin: str
    roles: Mapping[str, Turn]
    transitions: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]
    other: Turn = Turn("[TURN]", "[/TURN]")
    name_end: str = "[SAYS]"

    def __post_init__(self):
        if len({turn.opening for turn in self.turns.values()}) < len(self.turns):
            raise ValueError("each role needs an opening marker of its own")
        for marker in self.markers:
            overlaps = (
                other.startswith(marker[i:])
                for other in self.markers
                for i in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or "\\" in marker
                or any(overlaps)
                or sum(marker in m for m in self.markers) > 1
            ):
                raise ValueError(
                    f"the marker {marker!r} could not be told from text or from another marker"
                )

    @property
    def turns(self) -> dict[str, Turn]:
        """Turn formats, keyed by the state they transition to."""
        return {**self.roles, UNKNOWN: self.other}

    @property
    def markers(self) -> list[str]:
        """All distinct, non-empty markers in the template."""
        turn_markers = (
            marker
            for turn in self.turns.values()
            for marker in (turn.opening, turn.closing)
        )
        return sorted({self.begin, self.name_end, *turn_markers} - {""})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and escape each marker by inserting a backslash after its first character."""
        return regexp_replace(
            text, rf"(?s)(?=\\|{_regex_alternation(self.markers)}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("[REPLY]", "</s>", loss=True),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into conversation parts of at most `turns_per_part` turns.

    Each output row has `conv_id`, `part` (zero-based), `is_last`, `segments` (structs of `text` and a `loss` flag),
    `text` (the concatenated segments), `bad_turns` (zero-based indices within the part of invalid transitions) and
    `complete` (the conversation ends in this part, in a final state). Out-of-order turns are never dropped.

    Null text and roles become empty strings, and long text is not truncated. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turn_num = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    df = turns.select(
        "conv_id",
        floor(turn_num / turns_per_part).alias("block"),
        turn_num.alias("turn"),
        role,
        text,
    )
    df = _with_pieces(df, turns_per_part).withColumn(
        "key", struct("conv_id", "block", "piece")
    )
    parts = df.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    with_states = parts.join(_compute_entry_states(df, template), "key")

    def get_state_before(index: Column) -> Column:
        return when(index == 0, col("entry_state")).otherwise(
            _state(template, get("turns", index - 1)["role"])
        )

    def get_index_if_invalid(turn: Column, index: Column) -> Column:
        return when(
            ~_is_valid_transition(template, get_state_before(index), turn["role"]),
            index,
        )

    begin = _make_segment(
        when(col("part") == 0, template.begin).otherwise(""), lit(False)
    )
    segments = concat(
        array(begin),
        flatten(transform("turns", lambda turn: _render_segments(template, turn))),
    )
    formatted = with_states.select(
        "key.conv_id",
        "part",
        "is_last",
        F.filter(segments, lambda segment: segment["text"] != "").alias("segments"),
        array_compact(transform("turns", get_index_if_invalid)).alias("bad_turns"),
        (col("is_last") & get_state_before(size("turns")).isin(*template.final)).alias(
            "complete"
        ),
    )
    return formatted.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted `text` into an array of turns, each with its `role` and original `text`."""

    def parse_turn(rendered: Column) -> Column:
        cases = []
        for state, turn in template.turns.items():
            body = rendered.substr(
                lit(len(turn.opening) + 1),
                length(rendered) - len(turn.opening + turn.closing),
            )
            fields = split(body, _regex_alternation([template.name_end]))
            role, content = (
                (template.unescape(fields[0]), fields[1])
                if state == UNKNOWN
                else (lit(state), body)
            )
            parsed = struct(
                role.alias("role"), template.unescape(content).alias("text")
            )
            cases.append(when(rendered.startswith(turn.opening), parsed))
        return coalesce(*cases)

    opening_pattern = _regex_alternation(
        turn.opening for turn in template.turns.values()
    )
    return array_compact(transform(split(text, f"(?={opening_pattern})"), parse_turn))


def extract_trainable_text(segments: Column) -> Column:
    """Concatenate the segments that contribute to the loss, without a separator, and unescape the result."""
    return ChatTemplate.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _with_pieces(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a `piece` column that splits each block of turn numbers into ordered chunks of at most `max_rows` rows.

    A block exceeds `max_rows` only with duplicate or null turn numbers. Such blocks use a distributed sort.
    """
    keyed = df.withColumn("block_hash", xxhash64("conv_id", "block"))
    first_piece = lit(0).cast("long").alias("piece")
    oversized = materialize(
        count_occurrences(keyed, "block_hash", name="turns").filter(
            col("turns") > max_rows
        )
    )
    if oversized.isEmpty():
        return df.select("*", first_piece)
    offsets = materialize(
        with_exclusive_prefix_sums(oversized, ["block_hash"], before=col("turns"))
    )
    numbered = with_row_number(
        skew_join(keyed, offsets, "block_hash"),
        ["block_hash", "turn", "role", "text"],
        "position",
    )
    chunked = numbered.select(
        *df.columns, expr(f"(position - before - 1) div {max_rows}").alias("piece")
    )
    return (
        skew_join(keyed, oversized, "block_hash", "left_anti")
        .select(*df.columns, first_piece)
        .union(chunked)
    )


def _compute_entry_states(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's index and the end state of the preceding part, without reading the text column."""
    last_roles = df.groupBy("key").agg(
        F.max(struct("turn", "role"))["role"].alias("role")
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.block", "key.piece")
    return last_roles.select(
        "key",
        (row_number().over(window) - 1).alias("part"),
        lead("role").over(window).isNull().alias("is_last"),
        lag(_state(template, col("role")), default=START)
        .over(window)
        .alias("entry_state"),
    )


def _state(template: ChatTemplate, role: Column) -> Column:
    return when(role.isin(*template.roles), role).otherwise(UNKNOWN)


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    cases = (
        when(state == source, role.isin(*roles))
        for source, roles in template.transitions.items()
    )
    return coalesce(*cases, lit(False))


def _render_segments(template: ChatTemplate, turn: Column) -> Column:
    def render(fmt: Turn, opening: Column) -> Column:
        return array(
            _make_segment(opening, lit(False)),
            _make_segment(template.escape(turn["text"]), lit(fmt.loss)),
            _make_segment(lit(fmt.closing), lit(fmt.loss_on_closing)),
        )

    fallback_opening = concat(
        lit(template.other.opening),
        template.escape(turn["role"]),
        lit(template.name_end),
    )
    cases = (
        when(turn["role"] == role, render(fmt, lit(fmt.opening)))
        for role, fmt in template.roles.items()
    )
    return coalesce(*cases, render(template.other, fallback_opening))


def _make_segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
