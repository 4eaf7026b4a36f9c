"""Schemas for the shop tables, input feeds and warehouse, and the storage layout of each warehouse table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
RATIO = DoubleType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)

# Order statuses, in lifecycle order.
STATUSES = NEW, PAID, CANCELLED = ("new", "paid", "cancelled")


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base_schema: StructType, **columns: DataType) -> StructType:
    """Return `base_schema` with the given columns appended."""
    return StructType([*base_schema, *schema(**columns)])


def cast_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns of `target_schema` by name and cast them to its types. A missing column raises an error."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            (
                f.name
                if source_types.get(f.name) == f.dataType
                else col(f.name).cast(f.dataType).alias(f.name)
            )
            for f in target_schema
        )
    )


CUSTOMERS = schema(customer_id=ID, full_name=TEXT, email=TEXT, created_at=TIME)
PRODUCTS = schema(product_id=ID, name=TEXT, category=TEXT, price=PRICE)
ORDERS = schema(order_id=ID, customer_id=ID, order_ts=TIME, status=TEXT)
ORDER_ITEMS = schema(order_id=ID, product_id=ID, qty=INTEGER, item_price=PRICE)

# The shop's tables, parents before children.
SHOP_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

ORDER_FEED = schema(
    change_id=ID,
    order_id=ID,
    customer_id=ID,
    order_ts=TIME,
    status=TEXT,
    changed_at=TIME,
    batch_date=DATE,
)
CUSTOMER_SIGNUPS = schema(
    signup_id=ID, full_name=TEXT, email=TEXT, created_at=TIME, received_at=TIME
)
ORDER_EXTRACT = schema(
    row_id=ID, order_id=TEXT, customer_id=TEXT, order_ts=TEXT, status=TEXT
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. Data is sorted by `sort_key`, partitioned by `partition_by`, or neither."""

    name: str
    schema: StructType
    sort_key: tuple[str, ...] = ()
    partition_by: str | None = None


RAW_CUSTOMERS = TableSpec("raw_customers", CUSTOMERS, sort_key=("customer_id",))
RAW_PRODUCTS = TableSpec("raw_products", PRODUCTS, sort_key=("product_id",))
RAW_ORDERS = TableSpec("raw_orders", ORDERS, sort_key=("order_ts", "order_id"))
RAW_ORDER_ITEMS = TableSpec("raw_order_items", ORDER_ITEMS, sort_key=("order_id",))
LOAD_STATE = TableSpec("load_state", schema(cursor_name=TEXT, cursor_ts=TIME))

# The raw table that each shop table is loaded into.
RAW_TABLE_SPECS = {
    "customers": RAW_CUSTOMERS,
    "products": RAW_PRODUCTS,
    "orders": RAW_ORDERS,
    "order_items": RAW_ORDER_ITEMS,
}

SALES_DAILY = TableSpec(
    "dm_sales_daily", schema(date=DATE, total_orders=COUNT, total_revenue=MONEY)
)
SALES_BY_CATEGORY = TableSpec(
    "dm_sales_by_category",
    schema(category=TEXT, total_qty_sold=COUNT, total_revenue=MONEY),
)
CUSTOMERS_ORDERS = TableSpec(
    "dm_customers_orders",
    schema(
        customer_id=ID,
        full_name=TEXT,
        email=TEXT,
        total_orders=COUNT,
        total_spend=MONEY,
        first_order_date=TIME,
        last_order_date=TIME,
    ),
)

# The tables that clients can query by name.
TABLE_SPECS_BY_NAME = {
    spec.name: spec
    for spec in (
        *RAW_TABLE_SPECS.values(),
        SALES_DAILY,
        SALES_BY_CATEGORY,
        CUSTOMERS_ORDERS,
    )
}
