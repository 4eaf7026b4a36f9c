"""Create and fully refresh raw tables."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.concurrency import gather_results
from tillhouse.functions.dates import literal, truncate_timestamps
from tillhouse.operators.grouping import with_labels, union_by_name, summary_rows
from tillhouse.schemas import RAW_TABLE_SPECS, SHOP_TABLES, cast_to_schema
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.shop import Shop
from tillhouse.sources.table import Audit, Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def conform(
    df: DataFrame,
    target_schema: StructType,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Cast `df` to `target_schema`, matching columns by name, and truncate timestamps to seconds.

    `defaults` supplies values for columns missing from `df`; any other missing column is an error.
    """
    missing_columns = {
        name: literal(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    return truncate_timestamps(
        cast_to_schema(df.withColumns(missing_columns), target_schema)
    )


def ensure_raw_tables(warehouse: Warehouse) -> None:
    """Create any missing raw tables as empty tables, leaving existing ones unchanged."""
    gather_results(
        warehouse.spark,
        {name: warehouse.table(spec).create for name, spec in RAW_TABLE_SPECS.items()},
    )


def describe_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each raw table, with its stored data type and the table's row count."""
    return union_by_name(
        with_labels(_describe_table(warehouse.table(spec)), table_name=spec.name)
        for spec in RAW_TABLE_SPECS.values()
    )


def full_refresh(
    shop: Shop,
    warehouse: Warehouse,
    table: str,
    *,
    defaults: Mapping[str, object] | None = None,
    audit: Audit | None = None,
    tally: Observation | None = None,
) -> None:
    """Overwrite a raw table with the source `table`, conformed using `defaults` and sorted by its key.

    Readers see the old version until the new one is complete, and it stays in place if the load or its `audit` fails.
    The swap retires the old version, and output from a failed attempt is never committed. The `tally` observation
    records the new table's `row_count`.
    """
    spec = RAW_TABLE_SPECS[table]
    with scratch_scope(warehouse.spark):
        warehouse.table(spec).replace(
            conform(shop.read(table), spec.schema, defaults), audit, tally
        )
    log.info("replaced %s", spec.name)


def load_from_query(shop: Shop, warehouse: Warehouse, query: str, target: str) -> None:
    """Overwrite any existing table with the result of a Spark SQL `query`, with the guarantees of `full_refresh`.

    The query can reference the source tables as customers, products, orders and order_items. Its result is cast to the
    target schema by column name, so column order does not matter and extra columns are ignored.
    """
    table = warehouse.existing_table(target)
    with scratch_scope(warehouse.spark):
        sources = {
            name: shop.read(name)
            for name in SHOP_TABLES
            if re.search(rf"\b{name}\b", query, re.IGNORECASE)
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in sources)
        subquery = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        result_df = warehouse.spark.sql(
            f"WITH {ctes} SELECT * FROM ({subquery}\n)" if sources else query, **sources
        )
        table.replace(conform(result_df, table.spec.schema))
    log.info("replaced %s", target)


def _describe_table(table: Table) -> DataFrame:
    df = table.spark.read.parquet(*table.current().paths)
    columns = (
        {
            "column_name": name,
            "column_number": position,
            "data_type": data_type,
            "row_count": count("*"),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return summary_rows(df, *columns)
