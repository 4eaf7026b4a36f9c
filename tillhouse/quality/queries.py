"""Data quality reports for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillhouse.loads.cursor import read_cursor
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import build_staging_models
from tillhouse.operators.grouping import with_labels, union_by_name
from tillhouse.quality import (
    checks,
    constraints,
    gate,
    monitoring,
    quarantine,
    reconcile,
    suite,
)
from tillhouse.schemas import SHOP_TABLES, STATUSES
from tillhouse.sources.inputs import read_input, read_inputs, read_raw_layer
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import create_sandbox_warehouse

# Raw columns that correspond to the staging layer's not-null tests.
_REQUIRED_COLUMNS = (
    ("raw_customers", "customer_id"),
    ("raw_customers", "email"),
    ("raw_products", "product_id"),
    ("raw_orders", "order_id"),
    ("raw_order_items", "order_id"),
)


def dq_email_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the blank-email quality gate on warehouse and source customers, and log each result."""
    results_df = union_by_name(
        with_labels(
            gate.evaluate_email_gate(read_input(spark, data_dir, table)),
            table_name=table,
        )
        for table in ("raw_customers", "src_customers")
    )
    results = results_df.collect()
    for result in results:
        gate.log_gate_result(result.table_name, result)
    return create_literal_df(spark, results, results_df.schema)


def dq_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every declared data test. Use `suite.require_passed` to raise if any failed."""
    staging_models = build_staging_models(read_raw_layer(spark, data_dir))
    return suite.run_suite(
        staging_models
        | {mart.spec.name: mart.compute(staging_models) for mart in MARTS}
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key values in the raw tables."""

    def find_duplicate_keys(table: str, key: str) -> DataFrame:
        duplicates_df = checks.find_duplicate_values(
            read_input(spark, data_dir, table), key
        )
        return with_labels(
            duplicates_df.withColumnRenamed(key, "key_value"), table_name=table
        )

    return union_by_name(
        find_duplicate_keys(rules.table, rules.primary_key)
        for rules in constraints.SHOP_CONSTRAINTS
        if rules.primary_key
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail a staging not-null test, with their IDs and an identifying label."""
    raw_tables = read_raw_layer(spark, data_dir)
    failures_df = union_by_name(
        with_labels(
            checks.find_null_rows(raw_tables[table], column),
            table_name=table,
            column_name=column,
        )
        for table, column in _REQUIRED_COLUMNS
    )
    label = coalesce("full_name", "name", "status").alias("label")
    return failures_df.select(
        "table_name", "column_name", "customer_id", "product_id", "order_id", label
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid order statuses and their counts."""
    return checks.find_unexpected_values(
        read_input(spark, data_dir, "raw_orders"), "status", STATUSES
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned order items whose order is missing from the warehouse."""
    return checks.find_orphans(
        *read_inputs(spark, data_dir, "raw_order_items", "raw_orders"), "order_id"
    )


def audit_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the source's primary key, unique email and not-null constraints in the raw tables."""
    return constraints.audit_keys(read_raw_layer(spark, data_dir))


def audit_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the source's check constraints on price, quantity and status in the raw tables."""
    return constraints.audit_checks(read_raw_layer(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the source's foreign keys in the raw tables."""
    return constraints.audit_parents(read_raw_layer(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw tables into valid and quarantined rows, and count the rows written per outcome."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    quarantine.screen(warehouse, read_raw_layer(spark, data_dir))
    return quarantine.outcome_counts(warehouse)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table as a quick check that data was loaded."""
    return monitoring.row_counts(read_raw_layer(spark, data_dir))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse row counts per shop table, including counts of rows found on only one side."""

    def compare_row_counts(entity: str) -> DataFrame:
        source_df, raw_df = read_inputs(
            spark, data_dir, f"src_{entity}", f"raw_{entity}"
        )
        return with_labels(
            reconcile.row_count_differences(source_df, raw_df), entity=entity
        )

    return union_by_name(map(compare_row_counts, SHOP_TABLES))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far warehouse customers and orders lag behind the source to detect stalled loads."""

    def measure_lag(entity: str, timestamp_column: str) -> DataFrame:
        source_df, raw_df = read_inputs(
            spark, data_dir, f"src_{entity}", f"raw_{entity}"
        )
        return with_labels(
            monitoring.measure_freshness(source_df, raw_df, timestamp_column),
            entity=entity,
        )

    return union_by_name(
        [measure_lag("customers", "created_at"), measure_lag("orders", "order_ts")]
    )


def reconcile_day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order checksums between the source and the warehouse without shuffling individual orders."""
    return reconcile.compare_daily_checksums(
        *read_inputs(spark, data_dir, "src_orders", "raw_orders")
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that the incremental load missed, duplicated or left stale, to decide what to backfill."""
    source_df, raw_df, load_state_df = read_inputs(
        spark, data_dir, "src_orders", "raw_orders", "load_state"
    )
    return reconcile.find_order_discrepancies(
        source_df, raw_df, read_cursor(load_state_df)
    )


def reconcile_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's daily revenue against the source's, with the share that repeated orders add."""
    tables = read_inputs(
        spark,
        data_dir,
        "src_orders",
        "src_order_items",
        "raw_orders",
        "raw_order_items",
    )
    return reconcile.daily_revenue_differences(*tables)


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mart's total revenue and the amounts that its joins drop or overcount."""
    tables = read_inputs(
        spark,
        data_dir,
        "raw_customers",
        "raw_products",
        "raw_orders",
        "raw_order_items",
    )
    return reconcile.mart_total_differences(*tables)


def email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose emails differ in the source but collide after normalization in staging."""
    return monitoring.email_collisions(read_input(spark, data_dir, "src_customers"))


def order_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded orders per day and flag anomalies against the baseline for that weekday."""
    return monitoring.detect_volume_anomalies(read_input(spark, data_dir, "raw_orders"))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables."""
    return monitoring.profile_columns(read_raw_layer(spark, data_dir))
