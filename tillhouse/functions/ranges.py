"""Helpers for range predicates that can be pushed down to a Parquet scan for data skipping."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, so thousands of them do not overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def merge_ranges(ranges: Iterable[Sequence], max_gap) -> list[tuple]:
    """Sort disjoint, inclusive (start, end) ranges and merge those at most `max_gap` apart."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start - merged[-1][1] <= max_gap:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged
