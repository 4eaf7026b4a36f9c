"""Catalog views that expose warehouse tables by name to SQL and BI clients."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def qualify_name(namespace: str, name: str) -> str:
    """Return the quoted, fully qualified view name for use in SQL."""
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def create_or_alter_view(
    spark: SparkSession, namespace: str, name: str, query: str
) -> None:
    """Create a view or atomically update its definition. `CREATE OR REPLACE` would briefly drop the view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)}")
    view_name = qualify_name(namespace, name)
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )


def build_parquet_query(schema: StructType, base_dir: str, paths: Sequence[str]) -> str:
    """Build a SQL query over the Parquet `paths`. Paths under `base_dir` are read in a single scan."""
    relative_paths = [
        path.removeprefix(f"{base_dir}/")
        for path in paths
        if path.startswith(f"{base_dir}/")
    ]
    sources = [path for path in paths if not path.startswith(f"{base_dir}/")] + [
        f"{base_dir}/{{{','.join(relative_paths)}}}"
    ] * bool(relative_paths)
    columns = ", ".join(
        f"CAST({_quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
        for f in schema
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{_quote_identifier(source)}"
        for source in sources
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
