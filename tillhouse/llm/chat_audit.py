"""Checksums of formatted conversations, used to verify that formatting neither dropped nor added content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    parse_turns,
    extract_trainable_text,
)


def audit_chats(
    parts: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one audit row per conversation, computed only from the output of `format_chats`.

    `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn) come from parsing the text.
    `loss_chars` and `loss_sha256` cover the unescaped trainable text, and `formatted_chars` covers all text.
    `valid` means that every transition was allowed, and `complete` that the conversation ends in a final state.

    SHA-256 digests cannot be merged, so all parts of a conversation are collected into one row, limited to 2 GB.
    Single-part conversations skip this shuffle.
    """
    parsed = parts.withColumn("turns", parse_turns(col("text"), template))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    summary = struct(
        "part",
        size("turns").alias("turns"),
        array_join(lines, "").alias("lines"),
        extract_trainable_text(col("segments")).alias("trained"),
        length("text").alias("chars"),
        size("bad_turns").alias("faults"),
        "complete",
    )
    is_single_part = (col("part") == 0) & col("is_last")
    single_part = parsed.filter(is_single_part).select(
        "conv_id", array(summary).alias("read")
    )
    multi_part = (
        parsed.filter(~is_single_part)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(summary)).alias("read"))
    )
    trainable_text = array_join("read.trained", "")
    return single_part.unionByName(multi_part).select(
        "conv_id",
        _array_sum("read.turns").alias("n_turns"),
        sha2(array_join("read.lines", ""), 256).alias("turns_sha256"),
        length(trainable_text).cast("long").alias("loss_chars"),
        sha2(trainable_text, 256).alias("loss_sha256"),
        _array_sum("read.chars").alias("formatted_chars"),
        (_array_sum("read.faults") == 0).alias("valid"),
        array_max("read.complete").alias("complete"),
    )


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0).cast("long"), lambda acc, x: acc + x)
