"""Deduplication, aggregation and union helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, count, inline, lit, max_by, min_by, struct


def max_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum `order_by` for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(
        df, key_columns, max_by(_pack_non_key_columns(df, key_columns), order_by)
    )


def min_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum `order_by` for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(
        df, key_columns, min_by(_pack_non_key_columns(df, key_columns), order_by)
    )


def count_occurrences(
    df: DataFrame, *columns: Column | str, name: str = "copies"
) -> DataFrame:
    """Count the rows for each distinct combination of `columns`."""
    return df.groupBy(*columns).agg(count("*").alias(name))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def summary_rows(
    df: DataFrame | GroupedData, *row_specs: Mapping[str, object]
) -> DataFrame:
    """Compute one summary row per spec in a single pass. Each spec maps column names to aggregates or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("_entries")).select(inline("_entries"))


def _pack_non_key_columns(df: DataFrame, key_columns: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in key_columns))


def _select_row_per_key(
    df: DataFrame, key_columns: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = df.groupBy(*key_columns).agg(agg_expr.alias("_chosen"))
    return deduplicated.select(
        *(name if name in key_columns else f"_chosen.{name}" for name in df.columns)
    )
