"""Merge-on-read storage for large tables that receive scattered updates.

With changed keys spread across all files, `upsert` would rewrite the entire table. Instead, updates go to a small
changes table that is merged with the base table on read, and compacted into it once they exceed a fraction of its size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys
from tillhouse.schemas import TableSpec, cast_to_schema, extend_schema
from tillhouse.sources.table import TableVersion
from tillhouse.sources.warehouse import Warehouse

COMPACTION_THRESHOLD = 0.2


class OverlaidTable:
    """A merge-on-read table in which the changes table overrides all base rows with the same `key`."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, key: str):
        self.spark = warehouse.spark
        self.spec = spec
        self.key = key
        self.base = warehouse.table(spec)
        changes_schema = extend_schema(spec.schema, is_deleted=BooleanType())
        self.changes = warehouse.table(
            replace(spec, name=f"{spec.name}_changes", schema=changes_schema)
        )

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self.base.exists()

    def current(self) -> tuple[TableVersion, TableVersion]:
        """Return the latest versions of the base and changes tables."""
        return self.base.current(), self.changes.current()

    def read(self) -> DataFrame:
        """Read the base table with changes applied. Filters are pushed down to both scans."""
        changes = self.changes.read_or_empty()
        unchanged = self.base.read().join(
            changes.select(self.key), self.key, "left_anti"
        )
        return cast_to_schema(
            union_by_name([unchanged, changes.filter(isnull("is_deleted"))]),
            self.spec.schema,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Not atomic: if interrupted, rerun before using the table."""
        self.base.replace(df)
        if self.changes.exists():
            self.changes.replace(self.changes.read_paths([]))

    def replace_keys(self, keys: KeySet, df: DataFrame) -> None:
        """Atomically replace all rows matching `keys` with `df`. Interrupted compaction does not affect the contents."""
        if keys.is_empty:
            return
        tombstones = keys.values.distinct().withColumn("is_deleted", lit(True))
        replace_keys(self.changes, keys, union_by_name([df, tombstones]))
        if (
            self.changes.read().filter("is_deleted").count()
            > COMPACTION_THRESHOLD * self.base.read().count()
        ):
            self.replace(self.read())
