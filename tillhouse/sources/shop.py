"""Source connectors for the shop's four tables, backed by its database or a directory of Parquet extracts."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import gather_results
from tillhouse.schemas import ID, SHOP_TABLES
from tillhouse.sources.database import (
    ALL_ROWS,
    Database,
    extract,
    has_rows,
    insert_rows,
)
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.inputs import get_input_path
from tillhouse.sources.literals import create_literal_df

_GENERATOR_CONFIG_FILE = "recipe_"


class PartiallyPopulatedError(RuntimeError):
    """Raised when the shop already contains rows that would be inconsistent with the seed data."""


class PushdownPredicate(NamedTuple):
    """A filter that compares a column with a timestamp or ID and is pushed down to the source."""

    column: str
    operator: Literal[">", ">=", "<", "<="]
    value: datetime | int

    def sql(self, column_sql: str, timestamp_type: str = "") -> str:
        """Render SQL using the dialect's `column_sql` identifier and `timestamp_type` prefix for timestamp literals."""
        literal = (
            f"{timestamp_type} '{self.value}'"
            if isinstance(self.value, datetime)
            else int(self.value)
        )
        return f"{column_sql} {self.operator} {literal}"


class Shop(Protocol):
    """A source for the customers, products, orders and order_items tables."""

    def read(self, table: str, *predicates: PushdownPredicate) -> DataFrame:
        """Read the rows that match `predicates`. The DataFrame returns the same rows each time it is evaluated."""

    def create_tables(self) -> None:
        """Create any missing shop tables, leaving them empty."""

    def has_rows(self, table: str) -> bool:
        """Return whether the table contains any rows."""

    def fill(self, tables: Mapping[str, DataFrame], generator_config: str) -> None:
        """Seed all four tables of a shop that has no customers. Errors propagate to the caller.

        `generator_config` identifies the seed data. Raises `PartiallyPopulatedError` if existing rows cannot be
        traced to that config.
        """


class RepeatableReadShopSource:
    """A job-scoped view of a shop source in which identical reads return the same rows."""

    def __init__(self, shop: Shop):
        self.read = cache(shop.read)


@dataclass(frozen=True)
class ParquetShopSource:
    """A shop source backed by Parquet extracts named `<prefix><table>.parquet`."""

    spark: SparkSession
    folder: str
    prefix: str = "src_"

    def read(self, table: str, *predicates: PushdownPredicate) -> DataFrame:
        df = self.spark.read.parquet(self._path(table))
        for predicate in predicates:
            df = df.filter(predicate.sql(f"`{predicate.column}`", "TIMESTAMP_NTZ"))
        return df

    def create_tables(self) -> None:
        for table in SHOP_TABLES:
            StorageDirectory(self.spark, self._path(table)).create()

    def has_rows(self, table: str) -> bool:
        return (
            not self.spark.read.schema(SHOP_TABLES[table])
            .parquet(self._path(table))
            .isEmpty()
        )

    def fill(self, tables: Mapping[str, DataFrame], generator_config: str) -> None:
        directory = StorageDirectory(self.spark, self.folder)
        populated_tables = list(filter(self.has_rows, SHOP_TABLES))
        config_files = sorted(
            name
            for name in directory.names()
            if name.startswith(self.prefix + _GENERATOR_CONFIG_FILE)
        )
        if not populated_tables:
            directory.create_text(
                f"{self.prefix}{_GENERATOR_CONFIG_FILE}{len(config_files):06d}",
                generator_config,
            )
        elif (
            not config_files
            or directory.read_text(config_files[-1]) != generator_config
        ):
            raise PartiallyPopulatedError(
                f"the shop has no customers, but {' and '.join(populated_tables)} from elsewhere"
            )
        # Write customers last: the shop is considered empty until it has them, so a rerun resumes interrupted seeding.
        write_tasks = {
            table: partial(tables[table].write.parquet, self._path(table), "append")
            for table in SHOP_TABLES
        }
        gather_results(
            self.spark,
            {
                table: write_tasks[table]
                for table in write_tasks.keys() - {"customers", *populated_tables}
            },
        )
        write_tasks["customers"]()

    def _path(self, table: str) -> str:
        return get_input_path(self.folder, self.prefix + table)


@dataclass(frozen=True)
class JdbcShopSource:
    """A shop source backed by relational database tables named `<prefix><table>`."""

    spark: SparkSession
    database: Database
    prefix: str = ""

    def read(self, table: str, *predicates: PushdownPredicate) -> DataFrame:
        id_columns = [
            field.name for field in SHOP_TABLES[table] if field.dataType == ID
        ]
        conditions = [
            predicate.sql(self.database.column(self.spark, predicate.column))
            for predicate in predicates
        ]
        return extract(
            self.spark,
            self.database,
            self.prefix + table,
            id_columns,
            " AND ".join(conditions) or ALL_ROWS,
        )

    def create_tables(self) -> None:
        for table, schema in SHOP_TABLES.items():
            insert_rows(
                self.database,
                self.prefix + table,
                create_literal_df(self.spark, [], schema),
            )

    def has_rows(self, table: str) -> bool:
        return has_rows(self.spark, self.database, self.prefix + table)

    def fill(self, tables: Mapping[str, DataFrame], generator_config: str) -> None:
        # Each connection commits independently, so a non-empty table may be incomplete and seeding cannot be resumed.
        if populated_tables := list(filter(self.has_rows, SHOP_TABLES)):
            raise PartiallyPopulatedError(
                f"the shop has no customers, but {' and '.join(populated_tables)}"
            )
        # Insert into parent tables first to satisfy the foreign key constraints.
        for table in SHOP_TABLES:
            insert_rows(self.database, self.prefix + table, tables[table])


def open_shop_source(
    spark: SparkSession,
    location: str | Shop,
    properties: Mapping[str, str] | None = None,
) -> Shop:
    """Open a shop from a directory, or a JDBC URL with connection `properties`. Return an existing source unchanged."""
    if not isinstance(location, str):
        return location
    if location.startswith("jdbc:"):
        return JdbcShopSource(spark, Database(location, properties or {}))
    return ParquetShopSource(spark, location)
