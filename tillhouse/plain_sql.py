"""Reference SQL that defines the expected result of each query.

Each package stores one file per query function in its `sql` directory. The statements target DuckDB and are written
for readability rather than scale. Tests validate the Spark queries against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """Load the reference SQL for a query function, or return None if it has no exact SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
