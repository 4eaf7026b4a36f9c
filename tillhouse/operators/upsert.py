"""Copy-on-write upserts and selective overwrites.

Parquet files are immutable. Each operation finds the files containing affected rows, writes their retained rows along
with the new rows, and commits the result. Other files are untouched, so cost scales with the size of the change rather
than the table. Operations are atomic and idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.keys import KeySet
from tillhouse.schemas import cast_to_schema
from tillhouse.sources.filesystem import normalize_path
from tillhouse.sources.table import Table

_FILE_COLUMN = "_file"


def replace_where(table: Table, condition: Column, rows: DataFrame) -> None:
    """Replace existing rows matching `condition` with `rows`. Rows where the condition is null are retained."""
    base_version = table.current()
    if not base_version.paths:
        table.replace(rows)
        return
    affected_files = _distinct_files(
        table.read_paths(base_version.paths).filter(condition).select(_file_path())
    )
    table.rewrite_files(
        base_version,
        affected_files,
        copied=_exclude_where(condition, table.read_paths(affected_files)),
        added=rows,
    )


def replace_keys(table: Table, keys: KeySet, rows: DataFrame) -> None:
    """Replace all existing rows matching `keys` with `rows`. Keys without replacement rows are deleted."""
    base_version = table.current()
    if not base_version.paths:
        table.replace(rows)
        return
    if keys.is_empty:
        return
    affected_files = _distinct_files(
        keys.matching(
            table.read_paths(base_version.paths).select(keys.key, _file_path())
        )
    )
    existing = table.read_paths(affected_files)
    if keys.is_small:
        table.rewrite_files(
            base_version, affected_files, copied=keys.others(existing), added=rows
        )
    else:
        # The join shuffles the rows within the key ranges, so they must be reclustered.
        merged = keys.others(existing.filter(keys.in_range)).unionByName(
            cast_to_schema(rows, table.spec.schema)
        )
        table.rewrite_files(
            base_version,
            affected_files,
            copied=_exclude_where(keys.in_range, existing),
            added=merged,
        )


def upsert(table: Table, key: str, rows: DataFrame) -> None:
    """Upsert `rows`, replacing all existing rows for their keys. `rows` must be materialized, with few rows per key."""
    replace_keys(table, KeySet(rows, key), rows)


def filter_new_rows(table: Table, key: str, rows: DataFrame) -> DataFrame:
    """Return the `rows` whose key is not yet in the table. Expects one input row per key."""
    return rows.join(table.read_or_empty().select(key).distinct(), key, "left_anti")


def _exclude_where(condition: Column, rows: DataFrame) -> DataFrame:
    return rows.filter(~condition.eqNullSafe(True))


def _file_path() -> Column:
    return col("_metadata.file_path").alias(_FILE_COLUMN)


def _distinct_files(rows: DataFrame) -> list[str]:
    """Collect distinct file paths. Bounded by the table's file list, which the driver already holds to plan the scan."""
    return [
        normalize_path(row[_FILE_COLUMN])
        for row in rows.select(_FILE_COLUMN).distinct().collect()
    ]
