"""Snapshot diffs and SCD Type 2 history, capturing changes that a full refresh would otherwise overwrite."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.dates import truncate_to_day, truncate_timestamps
from tillhouse.functions.money import line_amount, total
from tillhouse.models.sales import lines_of_paid_orders
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replace_keys
from tillhouse.schemas import DATE, PRODUCTS, TableSpec, extend_schema
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table

PRODUCT_HISTORY = TableSpec(
    "product_history",
    extend_schema(PRODUCTS, valid_from=DATE, valid_to=DATE),
    sort_key=("product_id", "valid_from"),
)

_CUSTOMER_CHANGE_FLAGS = {
    "full_name": "name_changed",
    "email": "email_changed",
    "created_at": "created_changed",
}
_TRACKED_PRODUCT_COLUMNS = ("name", "category", "price")


def diff_customer_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return the customers inserted, updated or deleted between `old_snapshot` and `new_snapshot`.

    Only `old_snapshot` may have nulls or duplicate ids. A column counts as changed if it differs in any of the id's
    old rows.
    """

    def value_if_consistent(column: str) -> Column:
        is_consistent = (F.min(column) == F.max(column)) & (count(column) == count("*"))
        return when(is_consistent, F.min(column)).alias(f"old_{column}")

    before = (
        truncate_timestamps(old_snapshot.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            count("*").alias("old_rows"),
            *map(value_if_consistent, _CUSTOMER_CHANGE_FLAGS),
        )
    )
    after = truncate_timestamps(new_snapshot).withColumn("is_new", lit(True))
    in_old = isnotnull("old_rows")
    in_new = isnotnull("is_new")
    flags = {
        flag: when(in_old & in_new, ~col(column).eqNullSafe(col(f"old_{column}")))
        for column, flag in _CUSTOMER_CHANGE_FLAGS.items()
    }
    change_type = (
        when(~in_old, "inserted")
        .when(~in_new, "deleted")
        .when(greatest(*flags), "updated")
    )
    return (
        before.join(after, "customer_id", "full")
        .withColumns(flags)
        .select(
            "customer_id",
            change_type.alias("change_kind"),
            *flags,
            coalesce("old_rows", lit(0)).alias("old_rows"),
        )
        .filter(col("change_kind").isNotNull())
    )


def start_product_history(history: Table, products: DataFrame, as_of: date) -> None:
    """Initialize `history` with one open version per product. Duplicate ids are ambiguous and are excluded."""
    history.replace(
        _with_open_validity(
            _collapse_by_product_id(products).filter("is_single"), as_of
        )
    )


def merge_product_snapshot(history: Table, products: DataFrame, as_of: date) -> None:
    """Merge the `products` snapshot into the SCD Type 2 `history`. `as_of` must not precede earlier snapshots.

    Close the open version of changed and deleted products, and open a version for changed and new ones. A version that
    would close on its start date is dropped instead, so a corrected snapshot can be merged again. Duplicate ids are
    ambiguous, so their history is left unchanged.
    """
    stored = history.read_or_empty()
    before = stored.filter(isnull("valid_to")).select(
        "product_id", struct(*_TRACKED_PRODUCT_COLUMNS).alias("before")
    )
    after = _collapse_by_product_id(products).select(
        "product_id", "is_single", struct(*_TRACKED_PRODUCT_COLUMNS).alias("after")
    )
    with scratch_scope(history.spark):
        joined = before.join(after, "product_id", "full").filter(
            ~col("is_single").eqNullSafe(False)
        )
        changes = materialize(
            joined.filter(~col("before").eqNullSafe(col("after"))).drop("before")
        )
        changed_keys = KeySet(changes, "product_id")
        closed_versions = (
            changed_keys.matching(stored)
            .withColumn("valid_to", coalesce("valid_to", lit(as_of)))
            .filter(col("valid_from") != col("valid_to"))
        )
        new_versions = _with_open_validity(
            changes.filter(isnotnull("after")).select("product_id", "after.*"), as_of
        )
        replace_keys(
            history, changed_keys, union_by_name([closed_versions, new_versions])
        )


def compare_historical_category_sales(
    history: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate paid units and revenue by product category as of the sale date and by current category.

    The category mart attributes all past sales to the current category; this shows what gets reclassified. A product's
    first version also covers all earlier dates, and its last all later ones. `category_now` is null after deletion.
    """
    product_window = Window.partitionBy("product_id")
    version_window = product_window.orderBy("valid_from")
    versions = history.select(
        "product_id",
        col("category").alias("category_then"),
        F.max(when(isnull("valid_to"), col("category")))
        .over(product_window)
        .alias("category_now"),
        when(row_number().over(version_window) > 1, col("valid_from")).alias("since"),
        lead("valid_from").over(version_window).alias("until"),
    )
    # Pre-aggregate by day so that best-selling products do not skew the join.
    daily_sales = (
        lines_of_paid_orders(
            orders.withColumn("date", truncate_to_day("order_ts")), lines, "date"
        )
        .groupBy("product_id", "date")
        .agg(F.sum("qty").alias("units"), F.sum(line_amount()).alias("amount"))
    )
    sale_date = col("date")
    return (
        daily_sales.join(versions, "product_id")
        .filter(
            (isnull("since") | (sale_date >= col("since")))
            & (isnull("until") | (sale_date < col("until")))
        )
        .groupBy("category_then", "category_now")
        .agg(
            F.sum("units").alias("total_qty_sold"),
            total("amount").alias("total_revenue"),
        )
    )


def _collapse_by_product_id(products: DataFrame) -> DataFrame:
    """Return one row per product id. Its values are meaningful only when `is_single` is true."""
    aggregations = (F.max(column).alias(column) for column in _TRACKED_PRODUCT_COLUMNS)
    by_id = products.filter(isnotnull("product_id")).groupBy("product_id")
    return by_id.agg((count("*") == 1).alias("is_single"), *aggregations)


def _with_open_validity(products: DataFrame, as_of: date) -> DataFrame:
    return products.withColumns(
        {"valid_from": lit(as_of), "valid_to": lit(None).cast(DATE)}
    )
