"""Marts maintained incrementally from the order feed, recomputing only the affected days or customers.

Each mart has two state tables. The *ledger* holds per-order line aggregates, clustered by the mart's key, so unchanged
orders of an affected day or customer are already aggregated. The *register* holds the latest version of each order,
clustered by order. A refresh therefore needs only the lines of changed orders, and rewrites neither table.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tillhouse.changes.versions import CURRENT_ORDERS
from tillhouse.functions.dates import truncate_to_day, truncate_to_seconds
from tillhouse.functions.money import total
from tillhouse.models.marts import fill_default_metrics
from tillhouse.models.sales import order_category_sums, order_values, filter_paid_orders
from tillhouse.operators.keys import KeySet
from tillhouse.operators.overlay import OverlaidTable
from tillhouse.operators.upsert import replace_keys
from tillhouse.schemas import (
    COUNT,
    DATE,
    ID,
    MONEY,
    ORDERS,
    SALES_DAILY,
    TEXT,
    TIME,
    TableSpec,
    extend_schema,
    schema,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

LIVE_SALES_DAILY = replace(SALES_DAILY, name="live_sales_daily", sort_key=("date",))
LIVE_CUSTOMER_METRICS = TableSpec(
    "live_customer_figures",
    schema(
        customer_id=ID,
        total_orders=COUNT,
        total_spend=MONEY,
        first_order_date=TIME,
        last_order_date=TIME,
    ),
    sort_key=("customer_id",),
)
LIVE_CATEGORY_SALES = TableSpec(
    "live_category_sales",
    schema(
        date=DATE,
        category=TEXT,
        total_orders=COUNT,
        total_qty_sold=COUNT,
        total_revenue=MONEY,
    ),
    sort_key=("date",),
)

DAILY_LEDGER = TableSpec(
    "daily_ledger",
    schema(date=DATE, order_id=ID, order_value=MONEY),
    ("date", "order_id"),
)
CUSTOMER_LEDGER = TableSpec(
    "customer_ledger",
    schema(customer_id=ID, order_id=ID, order_ts=TIME, order_value=MONEY),
    sort_key=("customer_id", "order_id"),
)
CATEGORY_LEDGER = TableSpec(
    "category_ledger",
    schema(date=DATE, order_id=ID, category=TEXT, units=COUNT, amount=MONEY),
    ("date", "order_id"),
)
_VERSION_SCHEMA = extend_schema(ORDERS, change_id=ID)


@dataclass(frozen=True)
class IncrementalMart:
    """A materialized mart whose rows for each value of `key` depend only on the orders with that value.

    `sum_lines` aggregates order lines into the few rows per order that the ledger stores for paid orders, and
    `summarize` aggregates those into mart rows.
    """

    table: Table | OverlaidTable
    ledger: OverlaidTable
    register: OverlaidTable
    key: str
    lines: DataFrame
    sum_lines: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def refresh(self, feed: DataFrame) -> None:
        """Apply order feed rows to the mart. Already applied or stale rows have no effect."""
        with scratch_scope(self.table.spark):
            self.apply(materialize(order_news(feed)))

    def apply(self, updates: DataFrame) -> None:
        """Refresh the mart from the materialized output of `order_news`.

        The register is published last. If a run fails before then, the same versions still count as new, so a retry
        finds the same affected keys, including an order's previous key.
        """
        if self.register.exists():
            self._update(updates)
        else:
            orders = updates.filter(isnotnull("change_id"))
            self.ledger.replace(self._sales(orders, self.lines))
            self.table.replace(self.summarize(self.ledger.read()))
            self.register.replace(orders)

    def _update(self, updates: DataFrame) -> None:
        """Recompute the rows for the previous and current key of each order with a newer version or new lines."""
        version = struct(*_VERSION_SCHEMA.names)
        stored = (
            KeySet(updates, "order_id")
            .candidates(self.register.read())
            .select("order_id", version.alias("former"))
        )
        is_newer = coalesce(
            col("change_id") > col("former.change_id"), isnotnull("change_id")
        )
        joined = updates.join(stored, "order_id", "left").filter(
            is_newer | (col("has_lines") & isnotnull("former"))
        )
        current_version = when(is_newer, version).otherwise(col("former"))
        changed = materialize(joined.select("former", current_version.alias("now")))

        orders = changed.select("now.*")
        order_ids = KeySet(orders, "order_id")
        if order_ids.is_empty:
            return
        self.ledger.replace_keys(
            order_ids,
            materialize(self._sales(orders, order_ids.candidates(self.lines))),
        )
        keys = materialize(
            _with_order_date(orders.union(changed.select("former.*")))
            .select(self.key)
            .dropna()
            .distinct()
        )
        affected_keys = KeySet(keys, self.key)
        rows = materialize(
            self.summarize(affected_keys.candidates(self.ledger.read())).join(
                keys, self.key, "left_semi"
            )
        )
        if isinstance(self.table, OverlaidTable):
            self.table.replace_keys(affected_keys, rows)
        else:
            replace_keys(self.table, affected_keys, rows)
        self.register.replace_keys(order_ids, orders)

    def _sales(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return _with_order_date(filter_paid_orders(orders)).join(
            self.sum_lines(lines), "order_id", "left"
        )


def order_news(events: DataFrame) -> DataFrame:
    """Return each order's latest version in `events` (nulls if it has none) and a `has_lines` flag for new lines.

    An event is either an order feed row or a row with only an `order_id`, which signals a new order line.
    """
    version = struct(
        *(name for name in CURRENT_ORDERS.schema.names if name != "order_id")
    )
    latest_version = max_by(version, "change_id")
    has_lines = bool_or(isnull("change_id"))
    updates = events.groupBy("order_id").agg(
        latest_version.alias("newest"), has_lines.alias("has_lines")
    )
    return updates.select("order_id", "newest.*", "has_lines").withColumn(
        "order_ts", truncate_to_seconds("order_ts")
    )


def create_daily_sales_mart(warehouse: Warehouse, lines: DataFrame) -> IncrementalMart:
    """Create a mart of paid orders and revenue per day. Days with no remaining sales are deleted."""

    def summarize(sales: DataFrame) -> DataFrame:
        by_day = sales.filter(isnotnull("order_value")).groupBy("date")
        return by_day.agg(
            count("*").alias("total_orders"),
            total("order_value").alias("total_revenue"),
        )

    tables = warehouse.table(LIVE_SALES_DAILY), *_open_state_tables(
        warehouse, DAILY_LEDGER
    )
    return IncrementalMart(*tables, "date", lines, order_values, summarize)


def create_customer_metrics_mart(
    warehouse: Warehouse, lines: DataFrame, customers: DataFrame
) -> IncrementalMart:
    """Create a mart of order metrics for each of `customers`, which must have one row per customer."""

    def summarize(sales: DataFrame) -> DataFrame:
        metrics = sales.groupBy("customer_id").agg(
            count("*").alias("total_orders"),
            total("order_value").alias("total_spend"),
            F.min("order_ts").alias("first_order_date"),
            F.max("order_ts").alias("last_order_date"),
        )
        return fill_default_metrics(
            customers.select("customer_id").join(metrics, "customer_id", "left")
        )

    tables = OverlaidTable(
        warehouse, LIVE_CUSTOMER_METRICS, "customer_id"
    ), *_open_state_tables(warehouse, CUSTOMER_LEDGER)
    return IncrementalMart(*tables, "customer_id", lines, order_values, summarize)


def create_category_sales_mart(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame
) -> IncrementalMart:
    """Create a mart of paid orders, units and revenue per day and category. `products` needs one row per product."""

    def summarize(sales: DataFrame) -> DataFrame:
        by_day_and_category = sales.filter(isnotnull("units")).groupBy(
            "date", "category"
        )
        return by_day_and_category.agg(
            count("*").alias("total_orders"),
            F.sum("units").alias("total_qty_sold"),
            total("amount").alias("total_revenue"),
        )

    tables = warehouse.table(LIVE_CATEGORY_SALES), *_open_state_tables(
        warehouse, CATEGORY_LEDGER
    )
    return IncrementalMart(
        *tables,
        "date",
        lines,
        lambda order_lines: order_category_sums(order_lines, products),
        summarize
    )


def with_change_type(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Diff two mart snapshots by `key`, labelling the new metrics 'inserted', 'deleted', 'updated' or 'unchanged'."""
    metrics = struct(*(column for column in after.columns if column != key))
    change_type = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(col("before") != col("after"), "updated")
        .otherwise("unchanged")
    )
    joined = before.select(key, metrics.alias("before")).join(
        after.select(key, metrics.alias("after")), key, "full"
    )
    return joined.select(key, "after.*", change_type.alias("change_kind"))


def _open_state_tables(
    warehouse: Warehouse, ledger_spec: TableSpec
) -> list[OverlaidTable]:
    register_spec = TableSpec(
        ledger_spec.name.replace("ledger", "register"),
        _VERSION_SCHEMA,
        sort_key=("order_id",),
    )
    return [
        OverlaidTable(warehouse, spec, "order_id")
        for spec in (ledger_spec, register_spec)
    ]


def _with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("date", truncate_to_day("order_ts"))
