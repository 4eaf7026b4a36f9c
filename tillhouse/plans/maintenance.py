"""Incremental maintenance of the three materialized marts.

Before a load, the orders it may change are marked as *pending*, along with their dates and customers. Afterwards, only
those orders' previous and current dates and customers are recomputed. Any load affects nearly every category, so that
mart is derived from stored per-product totals instead: the pending orders' items are subtracted before the load and
added back after it. Pending markers and totals share one table and are updated together, so every step is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.concurrency import gather_results
from tillhouse.functions.dates import truncate_to_day, is_on_days
from tillhouse.functions.money import line_amount
from tillhouse.loads.incremental import load_new_orders, orders_in_reach
from tillhouse.loads.raw import full_refresh
from tillhouse.models.marts import (
    ORDER_VALUES,
    PRODUCT_SALES,
    category_totals,
    customers_orders,
    sales_daily,
    with_order_values,
)
from tillhouse.models.sales import line_counts, order_values, filter_paid_orders
from tillhouse.models.staging import (
    clean_customers,
    clean_orders,
    clean_products,
    build_staging_models,
)
from tillhouse.operators.grouping import count_occurrences, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import KeySet
from tillhouse.plans.build import build_models
from tillhouse.schemas import (
    COUNT,
    CUSTOMERS_ORDERS,
    DATE,
    ID,
    MONEY,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    SALES_BY_CATEGORY,
    SALES_DAILY,
    TableSpec,
    schema,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.shop import RepeatableReadShopSource, Shop
from tillhouse.sources.warehouse import Warehouse

# A sum over only nulls is null, so each sum is stored with its count of non-null values.
_SUM_COLUMNS = {
    "lines": COUNT,
    "units": COUNT,
    "unit_terms": COUNT,
    "revenue": MONEY,
    "revenue_terms": COUNT,
}
_ORDER_KEY_COLUMNS = {"order_id": ID, "date": DATE, "customer_id": ID}
# Rows with non-null `lines` hold product totals over paid, non-pending orders. All other rows mark pending orders.
MART_LEDGER = TableSpec(
    "mart_ledger", schema(product_id=ID, **_SUM_COLUMNS, **_ORDER_KEY_COLUMNS)
)


class MartMaintainer:
    """Incrementally updates a warehouse's marts. Call `rebuild` first, and again after any external change."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._ledger = warehouse.table(MART_LEDGER)

    def rebuild(self) -> None:
        """Rebuild the marts and product totals from all raw rows. The category mart reuses the same totals."""
        with scratch_scope(self._warehouse.spark):
            inputs = with_order_values(
                build_staging_models(self._warehouse.raw_layer())
            )
            orders = inputs["stg_orders"]
            items = inputs["stg_order_items"]
            totals = materialize(
                _sum_deltas(
                    [
                        _line_deltas(
                            orders,
                            items,
                            sign=1,
                            counts=line_counts(inputs[ORDER_VALUES]),
                        )
                    ]
                )
            )
            build_models(
                self._warehouse, inputs | {PRODUCT_SALES: _to_product_sales(totals)}
            )
            self._store(totals, notes=[])

    def load(self, shop: Shop, lookback_days: int = 7) -> None:
        """Fully refresh customers and products, and reload new and recent orders with their items."""
        warehouse, shop = self._warehouse, RepeatableReadShopSource(shop)
        with scratch_scope(warehouse.spark):
            self._note(materialize(orders_in_reach(shop, warehouse, lookback_days)))
            loads = {
                "customers": lambda: full_refresh(shop, warehouse, "customers"),
                "products": lambda: full_refresh(shop, warehouse, "products"),
                "orders": lambda: load_new_orders(
                    shop, warehouse, lookback_days=lookback_days, with_lines=True
                ),
            }
            gather_results(warehouse.spark, loads)

    def update(self) -> None:
        """Apply all loads since the last update to the marts. Pending markers are cleared last to survive a failure."""
        with scratch_scope(self._warehouse.spark):
            pending_markers = (
                self._ledger.read().filter(isnull("lines")).select(*_ORDER_KEY_COLUMNS)
            )
            pending_ids = KeySet(pending_markers, "order_id")
            orders, items = self._rows_of(pending_ids)
            affected_keys = materialize(
                union_by_name([pending_markers, _select_order_keys(orders)])
            )
            days = {day for (day,) in affected_keys.select("date").distinct().collect()}
            customer_ids = self._changed_customers(affected_keys)
            daily_orders, customer_orders = self._sales_of(days, customer_ids)
            order_totals = self._values_of(
                pending_markers, daily_orders, customer_orders
            )
            deltas = _line_deltas(
                orders,
                items,
                sign=1,
                counts=line_counts(order_totals).filter(pending_ids.in_range),
            )
            totals = materialize(_sum_deltas([self._sums(), deltas]))
            updates = {
                SALES_DAILY.name: lambda: self._update_days(
                    days, daily_orders, order_totals
                ),
                SALES_BY_CATEGORY.name: lambda: self._update_categories(totals),
                CUSTOMERS_ORDERS.name: lambda: self._update_customers(
                    customer_ids, customer_orders, order_totals
                ),
            }
            gather_results(self._warehouse.spark, updates)
            self._store(totals, notes=[])

    def _note(self, candidate_orders: DataFrame) -> None:
        pending_markers = self._ledger.read().filter(isnull("lines"))
        new_pending_ids = (
            candidate_orders.select("order_id")
            .distinct()
            .join(pending_markers, "order_id", "left_anti")
        )
        orders, items = self._rows_of(KeySet(materialize(new_pending_ids), "order_id"))
        totals = _sum_deltas([self._sums(), _line_deltas(orders, items, sign=-1)])
        self._store(
            totals,
            [
                pending_markers,
                _select_order_keys(candidate_orders),
                _select_order_keys(orders),
            ],
        )

    def _update_days(
        self, days: set[date | None], orders: DataFrame, order_totals: DataFrame
    ) -> None:
        is_affected = when(isnull("date"), None in days).otherwise(
            col("date").isin(days - {None})
        )
        recomputed = sales_daily(
            orders, KeySet(orders, "order_id").candidates(order_totals)
        )
        mart = self._warehouse.table(SALES_DAILY)
        mart.replace(mart.read().filter(~is_affected).unionByName(recomputed))

    def _update_categories(self, totals: DataFrame) -> None:
        products = clean_products(self._warehouse.read(RAW_PRODUCTS))
        self._warehouse.table(SALES_BY_CATEGORY).replace(
            category_totals(_to_product_sales(totals), products)
        )

    def _update_customers(
        self, customer_ids: KeySet, orders: DataFrame, order_totals: DataFrame
    ) -> None:
        mart = self._warehouse.table(CUSTOMERS_ORDERS)
        customers = clean_customers(self._warehouse.read(RAW_CUSTOMERS))
        has_id = isnotnull("customer_id")
        affected = union_by_name(
            [customer_ids.matching(customers), customers.filter(~has_id)]
        )
        mart.replace(
            customer_ids.others(mart.read().filter(has_id)).unionByName(
                customers_orders(affected, orders, order_totals)
            )
        )

    def _changed_customers(self, affected_keys: DataFrame) -> KeySet:
        mart = self._warehouse.read(CUSTOMERS_ORDERS)
        customers = clean_customers(self._warehouse.read(RAW_CUSTOMERS))
        signed_rows = union_by_name(
            [customers.withColumn("sign", lit(1)), mart.withColumn("sign", lit(-1))]
        )
        contact_diff = signed_rows.groupBy("customer_id", "full_name", "email").agg(
            F.sum("sign").alias("surplus")
        )
        changed_ids = (
            union_by_name([affected_keys, contact_diff.filter(col("surplus") != 0)])
            .select("customer_id")
            .distinct()
        )
        return KeySet(materialize(changed_ids), "customer_id")

    def _sales_of(
        self, days: set[date | None], customer_ids: KeySet
    ) -> list[DataFrame]:
        """Return two DataFrames: paid orders placed on `days`, and paid orders for `customer_ids`."""
        orders = self._warehouse.read(RAW_ORDERS)
        matches_null_date = lit(None in days) & isnull("order_ts")
        subsets = orders.filter(
            is_on_days("order_ts", days - {None}) | matches_null_date
        ), customer_ids.matching(orders)
        return [
            materialize(filter_paid_orders(clean_orders(subset))) for subset in subsets
        ]

    def _values_of(self, *order_dfs: DataFrame) -> DataFrame:
        """Materialize `order_values` covering all of `order_dfs` in a single scan of the order items."""
        order_ids = KeySet(union_by_name(order_dfs), "order_id")
        return materialize(
            order_values(
                order_ids.candidates(self._warehouse.read(RAW_ORDER_ITEMS)),
                counted=True,
            )
        )

    def _rows_of(self, order_ids: KeySet) -> tuple[DataFrame, DataFrame]:
        orders = materialize(order_ids.matching(self._warehouse.read(RAW_ORDERS)))
        return orders, order_ids.candidates(self._warehouse.read(RAW_ORDER_ITEMS))

    def _sums(self) -> DataFrame:
        return self._ledger.read().filter(isnotnull("lines"))

    def _store(self, totals: DataFrame, notes: list[DataFrame]) -> None:
        pending_markers = (
            union_by_name([self._ledger.read_paths([]), *notes])
            .select(*_ORDER_KEY_COLUMNS)
            .distinct()
        )
        self._ledger.replace(union_by_name([totals, pending_markers]))


def _select_order_keys(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", truncate_to_day("order_ts").alias("date"), "customer_id"
    )


def _to_product_sales(totals: DataFrame) -> DataFrame:
    units = when(col("unit_terms") > 0, totals.units)
    revenue = when(col("revenue_terms") > 0, totals.revenue)
    return totals.select("product_id", units.alias("units"), revenue.alias("revenue"))


def _line_deltas(
    orders: DataFrame, items: DataFrame, sign: int, counts: DataFrame | None = None
) -> DataFrame:
    """Compute the delta to the product totals for each item of the paid `orders`. `sign` is 1 to add, -1 to subtract.

    `counts` optionally provides precomputed `line_counts`.
    """
    weight = sign * col("copies")
    qty = col("qty")
    amount = line_amount()
    deltas = (
        weight,
        qty * weight,
        when(qty.isNotNull(), weight),
        amount * weight,
        when(amount.isNotNull(), weight),
    )
    delta_columns = (
        delta.cast(data_type).alias(name)
        for delta, (name, data_type) in zip(deltas, _SUM_COLUMNS.items())
    )
    paid_items = skew_join(
        items,
        count_occurrences(filter_paid_orders(orders), "order_id"),
        "order_id",
        key_counts=counts,
    )
    return paid_items.select("product_id", *delta_columns)


def _sum_deltas(deltas: list[DataFrame]) -> DataFrame:
    totals = (
        union_by_name(deltas)
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return totals.filter(col("lines") != 0)
