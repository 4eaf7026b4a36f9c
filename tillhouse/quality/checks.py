"""The four types of data test. Each returns its failing rows or values, and passes when the result is empty.

Only `find_null_rows` checks for nulls; the other three ignore them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.grouping import count_occurrences
from tillhouse.operators.joins import skew_join


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that appear in more than one row, with their `occurrences`."""
    return value_counts(df.filter(col(column).isNotNull()), column).filter(
        col("occurrences") > 1
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null. Empty strings do not count as null."""
    return df.filter(col(column).isNull())


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return the values with no exact match in `accepted_values`, with their `occurrences`."""
    return value_counts(df.filter(~col(column).isin(*accepted_values)), column)


def find_orphans(child_df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return the child rows whose non-null foreign key `column` has no matching parent row."""
    non_null_df = child_df.filter(col(column).isNotNull())
    return skew_join(
        non_null_df, parent_df.select(column).distinct(), column, "left_anti"
    ).select(*child_df.columns)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the `occurrences` of each value in `column`, including null."""
    return count_occurrences(df, column, name="occurrences")
