"""Pseudonymize personal data (PII) with keyed surrogates that preserve readability and referential integrity.

Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never equal an
entity in the corpus. Candidates are generated on the executors, and collisions are resolved by joins over the distinct
entities, so a frequent entity costs no more than a rare one. Only documents with a mention are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    inline,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.entities import PREFILTER_PATTERN, find_mentions
from tillhouse.llm.frames import DOCUMENT_KEY, join_results, document_key
from tillhouse.llm.names import FEMALE, MALE
from tillhouse.llm.surrogates import (
    NARROW_ATTEMPTS,
    generate_surrogate,
    format_surrogate,
)
from tillhouse.llm.texts import annotate, map_batches, slice_batches
from tillhouse.operators.grouping import count_occurrences, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_scope

# Each consecutive pair of bounds is the half-open range of attempt numbers tried in one pass.
ATTEMPT_BOUNDS = (
    0,
    1,
    4,
    *range(2 * NARROW_ATTEMPTS, 32 * NARROW_ATTEMPTS, 2 * NARROW_ATTEMPTS),
)
_ENTITY_KEY = ["kind", "value"]
_MENTIONS_FIELD = (
    "mentions array<struct<start: int, end: int, kind: string, value: string>>"
)
_REPLACED_TYPE = "array<struct<start: int, end: int, kind: string>>"


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text`, `n_replaced` and `replaced` (surrogate kinds and output spans).

    Replaces emails, phone, card, account and social security numbers, IP addresses, secrets and person names. Card and
    account numbers are detected only if their check digits are valid, and their surrogates also have valid ones. The
    output is deterministic for a given `key` and corpus and contains no original values. The scratch directory does
    contain them while the job runs.

    Texts without mentions, including null and empty ones, are returned unchanged, and long texts are scanned in full.
    Duplicate rows are preserved, and null or duplicate ids are supported. When two entities generate the same
    surrogate, it goes to the one with the lower attempt number, then to the one that sorts first.
    """
    if not key:
        raise ValueError("the key must not be empty")
    with scratch_scope(documents.sparkSession) as persist_result:
        annotated = annotate(
            documents, _detect_mentions, _MENTIONS_FIELD, document_key()
        )
        mentions = materialize(annotated.select(*DOCUMENT_KEY, inline("mentions")))
        surrogates = assign_surrogates(
            materialize(_deduplicate_entities(mentions)), key
        )
        resolved = skew_join(
            mentions.select("*", _entity_key()),
            surrogates.select(_entity_key(), "surrogate"),
            "entity",
        )
        edit = struct("start", "end", "kind", "surrogate")
        edits = persist_result(
            resolved.groupBy(DOCUMENT_KEY).agg(
                sort_array(collect_set(edit)).alias("edits")
            )
        )
    matched, unmatched = join_results(documents, edits)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, replaced {_REPLACED_TYPE}"
    edited = map_batches(
        matched.select("doc_id", "text", "edits"), _apply_edits, schema
    )
    result = edited.union(
        unmatched.withColumn("replaced", array().cast(_REPLACED_TYPE))
    )
    return result.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each of the materialized, distinct `entities` (`kind`, `value`).

    The first pass generates one candidate per entity. The few that collide retry with several candidates per pass
    until all are assigned.
    """
    pending, assignments = entities, []
    reserved = entities.select(col("value").alias("surrogate"))
    for attempts in starmap(range, pairwise(ATTEMPT_BOUNDS)):
        schema = "attempt int, kind string, value string, surrogate string"
        candidates = map_batches(
            pending, partial(_generate_candidates, key, attempts), schema
        )
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", *_ENTITY_KEY)).alias("claim")
        )
        available = unique_candidates.join(reserved, "surrogate", "left_anti").select(
            "claim.*", "surrogate"
        )
        assignments.append(
            materialize(
                available.groupBy(_ENTITY_KEY).agg(
                    min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        pending = materialize(pending.join(assignments[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_by_name(assignments)
        reserved = reserved.union(assignments[-1].select("surrogate"))
    raise RuntimeError(
        f"the corpus leaves no free surrogate for some entities of kind {pending.first().kind}"
    )


def _entity_key() -> Column:
    """Build the entity join key. A name gets the same key whichever kind of name each text classifies it as."""
    kind = when(col("kind").endswith("name"), "name").otherwise(col("kind"))
    return concat_ws(":", kind, "value").alias("entity")


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return one row per entity. If a name has conflicting kinds, prefer a gendered kind, then the most frequent."""
    kind_counts = count_occurrences(mentions, *_ENTITY_KEY, name="uses")
    priority = struct(col("kind").rlike(f"^({FEMALE}|{MALE})_"), "uses", "kind")
    return (
        kind_counts.groupBy(_entity_key(), "value")
        .agg(max_by("kind", priority).alias("kind"))
        .select(_ENTITY_KEY)
    )


def _detect_mentions(column: pa.Array) -> list[list]:
    prefilter_mask = pc.match_substring_regex(column, PREFILTER_PATTERN).to_pylist()
    return [
        [
            find_mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(column, prefilter_mask)
        ]
    ]


def _generate_candidates(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        entities = list(zip(batch["kind"].to_pylist(), batch["value"].to_pylist()))
        for attempt in attempts:
            surrogates = [
                generate_surrogate(key, kind, value, attempt)
                for kind, value in entities
            ]
            yield [[attempt] * len(batch), batch["kind"], batch["value"], surrogates]


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in slice_batches(batches):
        yield [
            chunk["doc_id"],
            *map(
                list,
                zip(
                    *map(
                        _edit_text,
                        chunk["text"].to_pylist(),
                        chunk["edits"].to_pylist(),
                    )
                ),
            ),
        ]


def _edit_text(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if not edits:
        return text, []
    segments, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in (edit.values() for edit in edits):
        replacement = format_surrogate(kind, text[start:end], surrogate)
        segments += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
