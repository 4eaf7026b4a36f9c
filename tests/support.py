"""Helpers for building input tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

# Plan small inputs like large ones by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_PARSERS = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def parse_rows(schema, rows):
    """Return `rows` as tuples, parsing strings in timestamp, date and decimal columns."""

    def parse(field, value):
        parser = _PARSERS.get(type(field.dataType))
        return parser(value) if parser and isinstance(value, str) else value

    return [
        tuple(parse(field, value) for field, value in zip(schema, row, strict=True))
        for row in rows
    ]


def create_df(spark, schema, rows):
    return create_literal_df(spark, parse_rows(schema, rows), schema)


def write_parquet_file(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in parse_rows(schema, rows)]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(data_dir, **tables) -> str:
    """Write each input table to `data_dir` as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet_file(
            Path(data_dir) / f"{name}.parquet", schema, tables.pop(name, [])
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def assert_rows_equal(df, expected):
    """Assert that `df` contains exactly the `expected` rows, including duplicates, in any order."""
    _assert_multisets_equal(map(tuple, df.collect()), parse_rows(df.schema, expected))


def assert_rows_equal_ordered(df, expected):
    assert [tuple(row) for row in df.collect()] == parse_rows(df.schema, expected)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same columns, types and rows as the result of `query` in DuckDB."""
    relation = connect_duckdb(data_dir).sql(query)
    dtypes = (str(dtype).lower() for dtype in relation.types)
    columns = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, dtypes)
    ]
    assert df.dtypes == columns, f"{df.dtypes} instead of {columns}"

    float_mask = [dtype == "double" for _, dtype in columns]

    def split_float_columns(rows):
        parts = (
            (
                tuple(v for v, is_float in zip(row, float_mask) if not is_float),
                [v for v, is_float in zip(row, float_mask) if is_float],
            )
            for row in rows
        )
        return (
            sorted(parts, key=lambda part: repr(part[0]))
            if any(float_mask)
            else list(parts)
        )

    actual = split_float_columns(df.collect())
    expected = split_float_columns(relation.fetchall())
    _assert_multisets_equal(
        (exact for exact, _ in actual), (exact for exact, _ in expected)
    )
    for (exact, floats), (_, expected_floats) in zip(actual, expected):
        assert all(
            map(_is_close, floats, expected_floats)
        ), f"{exact} has {floats} instead of {expected_floats}"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stopping_after(publications):
    """Raise `SimulatedCrash` once the block has published `publications` table versions, and on every later attempt."""
    create_text = StorageDirectory.create_text
    published = []

    def publish(directory, name, text):
        if len(published) < publications:
            create_text(directory, name, text)
            published.append(name)
        if len(published) >= publications:
            raise SimulatedCrash

    with patch.object(StorageDirectory, "create_text", publish):
        yield


def reopen_warehouse(warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, as a later run would."""
    return Warehouse(warehouse.spark, warehouse.root)


def list_data_files(table) -> list[Path]:
    return sorted(
        Path(unquote(urlsplit(file).path)) for file in table.read().inputFiles()
    )


def read_sort_keys_by_file(table) -> list[list[tuple]]:
    """Return the sort keys in each non-empty data file of `table`, in stored order."""
    rows_by_file = (
        pq.read_table(file, columns=list(table.spec.sort_key)).to_pylist()
        for file in list_data_files(table)
    )
    return [[tuple(row.values()) for row in rows] for rows in rows_by_file if rows]


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def counting_scans(spark):
    """Count the actions that scan each file within the block. Yield a function returning a table's highest count."""
    scanned_files, df_class = [], type(spark.range(0))

    def track_scans(action):
        def wrapper(df):
            scanned_files.extend(df.inputFiles())
            return action(df)

        return wrapper

    actions = {
        name: track_scans(getattr(df_class, name)) for name in ("collect", "count")
    }
    with patch.multiple(
        df_class, write=property(track_scans(df_class.write.fget)), **actions
    ):
        yield lambda table: max(
            Counter(file for file in scanned_files if f"/{table}" in file).values(),
            default=0,
        )


@contextmanager
def settings(spark, values):
    """Override Spark session settings within the block and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(number, expected):
    return (
        number is expected
        if None in (number, expected)
        else math.isclose(number, expected, rel_tol=1e-9)
    )


def _assert_multisets_equal(actual, expected):
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected {extra[:3]}, {len(missing)} missing {missing[:3]}"
