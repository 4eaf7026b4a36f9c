"""CLI subcommands. A command's parameters become its options, and a returned DataFrame becomes its output."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.catalogue import QUERIES
from tillhouse.changes import snapshots
from tillhouse.changes.versions import merge_into_raw_orders
from tillhouse.loads import housekeeping, incremental, order_files, raw, registration
from tillhouse.models import dashboards
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import clean_products, build_staging_models
from tillhouse.operators.grouping import count_occurrences, with_labels, union_by_name
from tillhouse.plans.build import (
    build_models,
    describe_models,
    open_views,
    publish_by_name,
)
from tillhouse.plans.daily import LoadPolicy, report_to_dataframe, run_daily
from tillhouse.plans.maintenance import MART_LEDGER, MartMaintainer
from tillhouse.plans.seed import ShopRecipe, seed_if_empty
from tillhouse.quality import constraints
from tillhouse.quality.quarantine import outcome_counts, screen
from tillhouse.quality.suite import require_passed, run_suite
from tillhouse.schemas import (
    CUSTOMERS_ORDERS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    SALES_BY_CATEGORY,
    SALES_DAILY,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.shop import Shop
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

# Maps each chart name to its query function and source table.
CHARTS = {
    "orders_overview": (dashboards.orders_overview, RAW_ORDERS),
    "order_count_by_status": (dashboards.order_count_by_status, RAW_ORDERS),
    "revenue_trend": (dashboards.revenue_trend, SALES_DAILY),
    "top_categories": (dashboards.top_categories, SALES_BY_CATEGORY),
    "customer_insights": (dashboards.customer_insights, CUSTOMERS_ORDERS),
}


def command(function: Callable) -> Callable:
    """Register `function` as a subcommand. Its docstring is the help text."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def seed(
    spark: SparkSession,
    source: Shop,
    customers: int,
    products: int,
    orders: int,
    random_seed: int,
    now: datetime,
) -> None:
    """Seed an empty source with synthetic customers, products, orders and order lines."""
    seed_if_empty(
        spark, source, ShopRecipe(now, customers, products, orders, random_seed)
    )


@command
def daily(
    source: Shop,
    warehouse: Warehouse,
    reload_orders: bool,
    lookback_days: int | None,
    new_lines_only: bool,
) -> DataFrame:
    """Load the raw tables, run the blank-email quality gate, then build and test the models."""
    policy = LoadPolicy(
        reload_orders=reload_orders,
        lookback_days=lookback_days,
        new_lines_only=new_lines_only,
    )
    return report_to_dataframe(
        warehouse.spark, run_daily(warehouse.spark, source, warehouse.root, policy)
    )


@command
def refresh(source: Shop, warehouse: Warehouse, table: str, now: datetime) -> None:
    """Fully refresh one raw table from the source. Customers exported without a creation time get the current time."""
    raw.full_refresh(source, warehouse, table, defaults={"created_at": now})


@command
def load_query(source: Shop, warehouse: Warehouse, target: str, statement: str) -> None:
    """Overwrite an existing table from a query over the source's customers, products, orders and order_items."""
    raw.load_from_query(source, warehouse, statement, target)


@command
def load_orders(
    source: Shop, warehouse: Warehouse, with_lines: bool, lookback_days: int | None
) -> None:
    """Incrementally load orders newer than the cursor, then advance it."""
    incremental.load_new_orders(
        source, warehouse, lookback_days=lookback_days, with_lines=with_lines
    )


@command
def backfill(
    source: Shop, warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> None:
    """Reload orders for a date range. Does nothing unless both dates are given."""
    housekeeping.backfill_orders(source, warehouse, start_date, end_date)


@command
def repair(source: Shop, warehouse: Warehouse) -> None:
    """Find and reload past days whose orders have drifted from the source."""
    housekeeping.repair_drifted_days(source, warehouse)


@command
def compact(warehouse: Warehouse) -> None:
    """Deduplicate the raw orders to one row per order and rewrite them sorted by time."""
    housekeeping.compact_orders(warehouse)


@command
def merge_changes(data: str, warehouse: Warehouse) -> None:
    """Upsert the latest versions from the order feed into the raw orders."""
    merge_into_raw_orders(warehouse, read_input(warehouse.spark, data, "order_feed"))


@command
def import_orders(files: str, warehouse: Warehouse) -> DataFrame:
    """Import CSV exports of orders, and count all quarantined rows by their first invalid column."""
    order_files.import_order_files(warehouse, files)
    return count_occurrences(
        warehouse.read(order_files.REJECTED_ORDERS), "reject_column", name="row_count"
    )


@command
def register_customers(data: str, warehouse: Warehouse, now: datetime) -> None:
    """Insert sign-ups with a new email into the customer table, initializing it from the source if needed."""
    customers = warehouse.table(registration.REGISTERED_CUSTOMERS)
    if not customers.exists():
        customers.replace(
            read_input(warehouse.spark, data, "src_customers").withColumn(
                "signup_id", lit(None)
            )
        )
    registration.register_customers(
        customers, read_input(warehouse.spark, data, "customer_signups"), now
    )


@command
def snapshot_products(warehouse: Warehouse, now: datetime) -> None:
    """Snapshot today's raw products into the product history. Run this after each product refresh."""
    history = warehouse.table(snapshots.PRODUCT_HISTORY)
    write_snapshot = (
        snapshots.merge_product_snapshot
        if history.exists()
        else snapshots.start_product_history
    )
    write_snapshot(history, clean_products(warehouse.read(RAW_PRODUCTS)), now.date())


@command
def build(warehouse: Warehouse) -> DataFrame:
    """Rebuild the three marts from the raw tables."""
    return describe_models(build_models(warehouse))


@command
def maintain(
    source: Shop, warehouse: Warehouse, lookback_days: int | None, rebuild: bool
) -> None:
    """Load with a lookback window (seven days by default) and update the marts incrementally."""
    maintainer = MartMaintainer(warehouse)
    if rebuild or not warehouse.table(MART_LEDGER).exists():
        maintainer.rebuild()
    maintainer.load(source, 7 if lookback_days is None else lookback_days)
    maintainer.update()


@command
def publish(namespace: str, warehouse: Warehouse) -> None:
    """Register the raw tables, staging views and marts in the catalog, keeping them current after each later load."""
    publish_by_name(warehouse, namespace)


@command
def test(warehouse: Warehouse) -> None:
    """Run the data tests on the published models."""
    marts = {mart.spec.name: warehouse.read(mart.spec) for mart in MARTS}
    require_passed(run_suite(build_staging_models(warehouse.raw_layer()) | marts))
    log.info("all data tests passed")


@command
def audit(warehouse: Warehouse) -> DataFrame:
    """Count the raw rows that violate each source database constraint."""
    tables = warehouse.raw_layer()
    check_violations = with_labels(constraints.audit_checks(tables), kind="check")
    foreign_key_violations = with_labels(
        constraints.audit_parents(tables), kind="foreign_key"
    )
    return union_by_name(
        [constraints.audit_keys(tables), check_violations, foreign_key_violations]
    )


@command
def quarantine(warehouse: Warehouse) -> DataFrame:
    """Split the raw tables into valid and quarantined rows."""
    screen(warehouse, warehouse.raw_layer())
    return outcome_counts(warehouse)


@command
def stream(job: str, data: str, warehouse: Warehouse, every: str | None) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    STREAM_JOBS[job](warehouse, data, every).awaitTermination()


@command
def dashboard(chart: str, warehouse: Warehouse, grain: str) -> DataFrame:
    """Query the published tables for one dashboard chart."""
    chart_query, spec = CHARTS[chart]
    df = (
        partial(chart_query, grain=grain)
        if chart_query is dashboards.revenue_trend
        else chart_query
    )(warehouse.read(spec))
    return df.orderBy("list_position") if "list_position" in df.columns else df


@command
def sql(statement: str, warehouse: Warehouse) -> DataFrame:
    """Run Spark SQL over the raw tables, staging views and marts."""
    open_views(warehouse)
    return warehouse.spark.sql(statement)


@command
def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a data directory without modifying it."""
    return QUERIES[name](spark, data)


@command
def retired(warehouse: Warehouse) -> None:
    """List the directories of superseded table versions and failed writes, safe to delete while no job is running."""
    for directory in warehouse.retired():
        print(directory)
