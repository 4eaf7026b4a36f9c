"""Publish staging models as views over the raw tables, and marts as tables rebuilt from staging."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.concurrency import gather_results
from tillhouse.functions.money import sum_or_zero
from tillhouse.models.marts import MARTS, Mart, with_order_values
from tillhouse.models.staging import STAGING_COLUMNS, build_staging_models
from tillhouse.operators.grouping import with_labels, union_by_name
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.views import create_or_alter_view, qualify_name
from tillhouse.sources.warehouse import Warehouse


def publish_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the current raw tables and their staging models as temp views, and return the staging models."""
    raw_tables = warehouse.raw_layer()
    staging = build_staging_models(raw_tables)
    _register_temp_views(raw_tables | staging)
    return staging


def publish_mart(
    warehouse: Warehouse, mart: Mart, staging: Mapping[str, DataFrame]
) -> DataFrame:
    """Rebuild and publish a mart, then register it as a temp view. A failed build leaves the previous table intact."""
    published = warehouse.publish(mart.spec, mart.compute(staging))
    _register_temp_views({mart.spec.name: published})
    return published


def build_models(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Publish all seven models and return them keyed by name. A failing mart does not block the others.

    If the current order lines are already aggregated, pass the `inputs` for `Mart.compute` to reuse them.
    """
    staging = publish_staging(warehouse)
    with scratch_scope(warehouse.spark):
        inputs = inputs or with_order_values(staging)
        builds = {
            mart.spec.name: partial(publish_mart, warehouse, mart, inputs)
            for mart in MARTS
        }
        return staging | gather_results(warehouse.spark, builds)


def publish_by_name(warehouse: Warehouse, namespace: str) -> None:
    """Expose the raw tables, staging models and marts as views in `namespace` to all sessions sharing the catalog.

    Only needs to run once. Later loads and builds repoint the views, and the staging views select from the raw views.
    """
    warehouse.follow_in_catalog(namespace)
    for name, columns in STAGING_COLUMNS.items():
        raw_view = qualify_name(namespace, f"raw_{name}")
        create_or_alter_view(
            warehouse.spark,
            namespace,
            f"stg_{name}",
            f"SELECT {columns} FROM {raw_view}",
        )


def open_views(warehouse: Warehouse) -> None:
    """Register a warehouse's raw tables, staging models and existing marts as temp views in a new session."""
    publish_staging(warehouse)
    tables = (warehouse.table(mart.spec) for mart in MARTS)
    _register_temp_views(
        {table.spec.name: table.read() for table in tables if table.exists()}
    )


def mart_totals(mart: Mart, rows: DataFrame) -> DataFrame:
    """Return a single row with the mart's `row_count` and total `revenue`."""
    return rows.agg(
        count("*").alias("row_count"), sum_or_zero(mart.revenue).alias("revenue")
    )


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per published model with its materialization (view or table), row count and, for marts, revenue."""
    marts = {mart.spec.name: mart for mart in MARTS}

    def describe_model(name: str, rows: DataFrame) -> DataFrame:
        if name in marts:
            return with_labels(
                mart_totals(marts[name], rows), model=name, materialized="table"
            )
        return with_labels(
            rows.agg(count("*").alias("row_count")), model=name, materialized="view"
        )

    return union_by_name(describe_model(name, df) for name, df in models.items())


def _register_temp_views(dfs: Mapping[str, DataFrame]) -> None:
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
