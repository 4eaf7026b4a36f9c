"""Access to the tables stored under a warehouse root directory."""

import re
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLE_SPECS_BY_NAME, RAW_TABLE_SPECS, TableSpec, schema
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.inputs import get_input_path
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.table import TableNotFoundError, Table
from tillhouse.sources.views import create_or_alter_view

# Directory with one empty marker file for each catalog namespace kept in sync with the warehouse.
_NAMESPACES = "_namespaces"


class Warehouse:
    """Per-run handle to the tables under `root`, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}
        self._lock = Lock()

    def table(self, spec: TableSpec) -> Table:
        """Return the handle for a table, which need not exist yet."""
        with self._lock:
            if spec.name not in self._tables:
                self._tables[spec.name] = Table(
                    self.spark, f"{self.root}/{spec.name}", spec, self._repoint_views
                )
            return self._tables[spec.name]

    def existing_table(self, name: str) -> Table:
        """Return the handle for a published table, inferring its spec from its files if none is registered."""
        paths = (
            Table(self.spark, f"{self.root}/{name}", TableSpec(name, schema()))
            .current()
            .paths
        )
        if not paths:
            raise TableNotFoundError(f"{name} has not been published under {self.root}")
        partition_columns = (
            entry.partition("=")[0]
            for entry in StorageDirectory(self.spark, paths[0]).names()
            if "=" in entry
        )
        inferred_spec = TableSpec(
            name,
            self.spark.read.parquet(*paths).schema,
            partition_by=next(partition_columns, None),
        )
        return self.table(TABLE_SPECS_BY_NAME.get(name, inferred_spec))

    def follow_in_catalog(self, namespace: str) -> None:
        """Register a view in `namespace` for each raw table and mart. Later runs update the views on publish."""
        if not re.fullmatch(r"[A-Za-z]\w*", namespace):
            raise ValueError(f"{namespace!r} is not a plain name")
        namespaces_dir = StorageDirectory(self.spark, f"{self.root}/{_NAMESPACES}")
        if not namespaces_dir.has(namespace):
            namespaces_dir.create_text(namespace, "")
        for table in filter(
            Table.exists, map(self.table, TABLE_SPECS_BY_NAME.values())
        ):
            self._repoint_views(table)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current snapshot."""
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the published snapshot."""
        self.table(spec).replace(df)
        return self.read(spec)

    def raw_layer(self) -> dict[str, DataFrame]:
        """Return the four raw tables, keyed by name."""
        return {spec.name: self.read(spec) for spec in RAW_TABLE_SPECS.values()}

    def retired(self) -> list[str]:
        """List expired and orphaned directories across all tables; see `Table.retired`."""
        table_names = sorted(
            set(StorageDirectory(self.spark, self.root).names()) - {_NAMESPACES}
        )
        tables = (
            Table(self.spark, f"{self.root}/{name}", TableSpec(name, schema()))
            for name in table_names
        )
        return [directory for table in tables for directory in table.retired()]

    def _repoint_views(self, table: Table) -> None:
        if table.spec.name in TABLE_SPECS_BY_NAME:
            for namespace in StorageDirectory(
                self.spark, f"{self.root}/{_NAMESPACES}"
            ).names():
                create_or_alter_view(
                    self.spark, namespace, table.spec.name, table.as_sql()
                )


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *seed_specs: TableSpec
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, so a job can run without modifying `data_dir`.

    It is seeded with the tables in `data_dir` named by `seed_specs`. These are shallow clones: no row is copied until
    a job rewrites the file that contains it.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark))
    for spec in seed_specs:
        warehouse.table(spec).adopt(get_input_path(data_dir, spec.name))
    return warehouse
