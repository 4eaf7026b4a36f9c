"""Import orders from another sales channel's untyped CSV exports."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, struct, trim, unix_micros, when
from pyspark.sql.types import DataType

from tillhouse.functions.dates import truncate_to_seconds
from tillhouse.operators.grouping import min_row_per_key
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys
from tillhouse.schemas import (
    COUNT,
    ID,
    ORDER_EXTRACT,
    ORDERS,
    STATUSES,
    TEXT,
    TIME,
    TableSpec,
    extend_schema,
    schema,
)
from tillhouse.sources.filesystem import normalize_path
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each exported `row_id` appears exactly once across these two tables.
IMPORTED_ORDERS = TableSpec(
    "imported_orders", extend_schema(ORDERS, row_id=ID), sort_key=("row_id",)
)
REJECTED_ORDERS = TableSpec(
    "rejected_orders",
    extend_schema(ORDER_EXTRACT, reject_column=TEXT),
    sort_key=("row_id",),
)
# Unparsed rows whose `row_id` already belongs to a different order.
CONFLICTING_ORDERS = TableSpec("conflicting_orders", ORDER_EXTRACT)
IMPORTED_FILES = TableSpec(
    "imported_order_files", schema(path=TEXT, length=COUNT, modified=COUNT)
)

# The exports follow RFC 4180: a header, doubled quotes, and line breaks within quoted fields.
CSV_FORMAT = {"header": True, "escape": '"', "multiLine": True}

# Spark's casts also accept signs, time zones and single-digit months, so validate the format explicitly.
_ID_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def read_order_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV exports with the order fields as strings. Fails on a mismatched header or malformed row."""
    # Override `nullValue`: by default, a quoted empty field is read as null, just like a missing one.
    reader = spark.read.options(
        **CSV_FORMAT, enforceSchema=False, mode="FAILFAST", nullValue="\uffff"
    )
    return reader.csv(paths, schema=ORDER_EXTRACT)


def with_typed_order(raw_df: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed values (null if invalid) and `reject_column`, naming the first invalid column."""
    status = trim("status")
    parsed_order = struct(
        _parse_column("order_id", _ID_PATTERN, ID).alias("order_id"),
        _parse_column("customer_id", _ID_PATTERN, ID).alias("customer_id"),
        truncate_to_seconds("placed").alias("order_ts"),
        when(status.isin(*STATUSES), status).alias("status"),
    )
    first_invalid = coalesce(
        *(when(isnull(f"typed.{column}"), column) for column in ORDERS.names)
    )
    return (
        raw_df.withColumn("placed", _parse_column("order_ts", _TIMESTAMP_PATTERN, TIME))
        .withColumn("typed", parsed_order)
        .withColumn("reject_column", first_invalid)
        .drop("placed")
    )


def import_order_files(warehouse: Warehouse, input_dir: str) -> None:
    """Append valid rows from the exports in `input_dir` to the imported orders, and quarantine the rest.

    Rejected rows keep their raw values and are removed from quarantine when a corrected version arrives. Rows whose
    `row_id` belongs to a different order go to the conflicts table, with a warning. Previously imported files are
    skipped unless they have changed, and the import is safe to retry after a failure.
    """
    spark = warehouse.spark
    file_log = warehouse.table(IMPORTED_FILES)
    listing = spark.read.format("binaryFile").load(input_dir)
    files = listing.select(
        "_metadata.file_path", "length", unix_micros("modificationTime")
    )
    with scratch_scope(spark):
        new_files = materialize(
            files.toDF(*IMPORTED_FILES.schema.names).subtract(file_log.read_or_empty())
        )
        raw_df = read_order_files(
            spark, [normalize_path(file.path) for file in new_files.collect()]
        )
        _ingest_rows(warehouse, materialize(with_typed_order(raw_df)))
        file_log.append(new_files)


def get_import_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all imported and rejected rows with their parsed values and, if rejected, the failing column."""
    rejected_df = with_typed_order(warehouse.read(REJECTED_ORDERS)).select(
        "row_id", "typed.*", "reject_column"
    )
    return rejected_df.unionByName(
        warehouse.read(IMPORTED_ORDERS), allowMissingColumns=True
    )


def _ingest_rows(warehouse: Warehouse, rows: DataFrame) -> None:
    """Route rows to the imported, rejected and conflicts tables.

    For each `row_id`, an already imported order takes precedence, then a valid row, then the lowest raw values.
    """
    imported, rejected, conflicting = map(
        warehouse.table, (IMPORTED_ORDERS, REJECTED_ORDERS, CONFLICTING_ORDERS)
    )
    row_ids = KeySet(rows, "row_id")
    payload = struct(*ORDERS.names)
    is_valid = isnull("reject_column")
    existing_df = materialize(
        row_ids.matching(imported.read_or_empty()).select(
            "row_id", payload.alias("typed")
        )
    )
    deduped_df = materialize(
        min_row_per_key(
            rows.join(existing_df, "row_id", "left_anti"),
            ["row_id"],
            struct(~is_valid, payload),
        )
    )

    join_key = struct("row_id", "typed").alias("identity")
    retained_keys = existing_df.select(join_key).union(deduped_df.select(join_key))
    unmatched_df = (
        rows.select("*", join_key)
        .join(retained_keys, "identity", "left_anti")
        .select(*ORDER_EXTRACT.names)
    )
    new_conflicts = materialize(unmatched_df.subtract(conflicting.read_or_empty()))
    if count := new_conflicts.count():
        log.warning(
            "%d rows differ from the order that has their row_id; see %s",
            count,
            CONFLICTING_ORDERS.name,
        )
        conflicting.append(new_conflicts)
    # Write the imported orders last: once they are stored, a retry skips their row IDs.
    replace_keys(rejected, KeySet(deduped_df, "row_id"), deduped_df.filter(~is_valid))
    imported.append(deduped_df.filter(is_valid).select("row_id", "typed.*"))


def _parse_column(column: str, pattern: str, kind: DataType) -> Column:
    trimmed = trim(column)
    return when(trimmed.rlike(pattern), trimmed.try_cast(kind))
