"""End-to-end jobs and recovery scenarios, run in a sandbox initialized from the tables in a data directory."""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.concurrency import gather_results
from tillhouse.loads.raw import full_refresh
from tillhouse.models.marts import MARTS
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.plans import build, daily, seed
from tillhouse.plans.maintenance import MartMaintainer
from tillhouse.schemas import (
    CUSTOMERS_ORDERS,
    LOAD_STATE,
    RAW_TABLE_SPECS,
    SALES_BY_CATEGORY,
    SALES_DAILY,
    TEXT,
)
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.shop import ParquetShopSource, Shop
from tillhouse.sources.views import qualify_name
from tillhouse.sources.warehouse import Warehouse, create_sandbox_warehouse


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and marts from the raw tables, and return a summary of each."""
    return build.describe_models(
        build.build_models(
            create_sandbox_warehouse(spark, data_dir, *RAW_TABLE_SPECS.values())
        )
    )


def publish_warehouse_by_name(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Query row counts and revenue by SQL name from a second session after a build, a new load and a rebuild."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *RAW_TABLE_SPECS.values())
    shop = ParquetShopSource(spark, data_dir)
    reader_session, namespace = (
        spark.newSession(),
        namespace or f"sandbox_{uuid4().hex}",
    )
    revenue_exprs = {
        f"{layer}_{table}": "NULL"
        for layer in ("raw", "stg")
        for table in RAW_TABLE_SPECS
    }
    revenue_exprs |= {
        mart.spec.name: f"coalesce(sum({mart.revenue}), 0)" for mart in MARTS
    }

    def query_totals(phase: str) -> DataFrame:
        queries = (
            f"SELECT '{phase}' AS phase, '{name}' AS object_name, count(*) AS row_count, "
            f"CAST({revenue_expr} AS DECIMAL(38, 2)) AS revenue FROM {qualify_name(namespace, name)}"
            for name, revenue_expr in revenue_exprs.items()
        )
        return materialize(reader_session.sql(" UNION ALL ".join(queries)), spark)

    build.publish_by_name(warehouse, namespace)
    build.build_models(warehouse)
    after_build = query_totals("built")
    gather_results(
        spark,
        {
            table: partial(full_refresh, shop, warehouse, table)
            for table in RAW_TABLE_SPECS
        },
    )
    after_load = query_totals("loaded")
    build.build_models(warehouse)
    return union_by_name([after_build, after_load, query_totals("rebuilt")])


def maintain_marts_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts, update them incrementally after a load with a 7-day lookback, and return all rows."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *RAW_TABLE_SPECS.values(), LOAD_STATE
    )
    maintainer = MartMaintainer(warehouse)
    maintainer.rebuild()
    maintainer.load(ParquetShopSource(spark, data_dir))
    maintainer.update()
    mart_rows = union_by_name(
        warehouse.read(mart.spec).withColumn("model", lit(mart.spec.name))
        for mart in MARTS
    )
    metrics = (
        "total_orders",
        "total_qty_sold",
        "total_revenue",
        "total_spend",
        "first_order_date",
        "last_order_date",
    )
    return mart_rows.select(
        "model", "date", "category", "customer_id", "full_name", "email", *metrics
    )


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the existing warehouse and return the result of each step."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *RAW_TABLE_SPECS.values(), LOAD_STATE
    )
    return daily.report_to_dataframe(
        spark, _run_and_report(ParquetShopSource(spark, data_dir), warehouse)
    ).drop("detail")


def first_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from scratch and return its customer mart, which is empty if the gate blocked the run."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    _run_and_report(ParquetShopSource(spark, data_dir), warehouse)
    return warehouse.table(CUSTOMERS_ORDERS).read_or_empty()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted before saving its cursor, rerun the whole job, and return the daily mart."""
    shop = ParquetShopSource(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *RAW_TABLE_SPECS.values(), LOAD_STATE
    )
    daily.DailyRun(shop, warehouse).load_raw_tables()
    _run_and_report(shop, warehouse)
    return warehouse.table(SALES_DAILY).read_or_empty()


def daily_run_gate_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the gate by loading the source tables and then the raw tables, and return the published category mart.

    `built_from` identifies the input tables of the last run that passed the gate.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    built_from = None
    for prefix in ("src", "raw"):
        steps = _run_and_report(
            ParquetShopSource(spark, data_dir, f"{prefix}_"),
            warehouse,
            reload_orders=True,
        )
        if any(
            step.name == SALES_BY_CATEGORY.name and step.status == daily.OK
            for step in steps
        ):
            built_from = prefix
    return (
        warehouse.table(SALES_BY_CATEGORY)
        .read_or_empty()
        .withColumn("built_from", lit(built_from).cast(TEXT))
    )


def seed_shop_if_empty(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 7, 1),
    random_seed: int = 0,
) -> DataFrame:
    """Seed a new shop the same size as the source and return its items joined to orders, customers and products."""
    row_counts = (
        table.count()
        for table in read_inputs(
            spark, data_dir, "src_customers", "src_products", "src_orders"
        )
    )
    shop_dir = new_scratch_path(spark)
    seed.seed_if_empty(
        spark,
        ParquetShopSource(spark, shop_dir),
        seed.ShopRecipe(now, *row_counts, seed=random_seed),
    )

    tables = read_inputs(
        spark,
        shop_dir,
        "src_customers",
        "src_products",
        "src_orders",
        "src_order_items",
    )
    customers, products, orders, items = tables
    orders = skew_join(orders, customers.select("customer_id", "email"), "customer_id")
    items = skew_join(items, products.select("product_id", "category"), "product_id")
    return items.join(orders, "order_id").select(
        "order_id",
        "order_ts",
        "status",
        "customer_id",
        "email",
        "product_id",
        "category",
        "qty",
        "item_price",
    )


def _run_and_report(
    shop: Shop, warehouse: Warehouse, reload_orders: bool = False
) -> list[daily.StepResult]:
    """Run the daily job and return its step results, including gate and test failures. Other failures propagate."""
    try:
        return daily.run_daily(
            warehouse.spark,
            shop,
            warehouse.root,
            daily.LoadPolicy(reload_orders=reload_orders),
        )
    except daily.DataQualityFailed as error:
        return error.steps
