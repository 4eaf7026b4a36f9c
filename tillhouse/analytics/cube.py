"""Sales aggregates for every combination of the dashboard's filter dimensions.

A `cube` with two distinct counts would shuffle every line 24 times. Instead, the first row of each order and customer
is flagged in each group. Distinct counts then become sums of flags, and only the finest-grain aggregates are expanded
for the subtotals.

One shuffle by order covers the order aggregates, flags and join; one by customer covers the customer aggregates and flags.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import compress, product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    grouping,
    grouping_id,
    lag,
    row_number,
    when,
)

from tillhouse.functions.dates import literal, truncate_to_month
from tillhouse.functions.money import total
from tillhouse.functions.ranges import any_of
from tillhouse.models.sales import order_category_sums
from tillhouse.operators.joins import Salting, hot_keys
from tillhouse.operators.sizes import estimate_size_bytes, estimate_num_partitions

DIMENSIONS = ("order_month", "category", "status")
# The cube's grouping sets, ordered by Spark's `grouping_id`.
_GROUPING_SETS = [
    list(compress(DIMENSIONS, mask))
    for mask in product((True, False), repeat=len(DIMENSIONS))
]
# Partition count multiplier: a task that both aggregates and sorts holds several copies of its rows.
_TASK_FACTOR = 3


def sales_cube(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact order, customer, unit and amount totals cubed by month, category and status; null means all."""
    salting = Salting("customer_id", hot_keys(orders, "customer_id"))
    is_hot_key = any_of(
        [
            col("customer_id").eqNullSafe(literal(customer_id))
            for customer_id in salting.hot
        ]
    )
    flags = _distinct_customer_flags(*salting.columns)
    base_totals = (
        _aggregate_by_customer(orders, lines, products, salting)
        .withColumns(flags)
        .withColumns(
            {"is_busy": is_hot_key, "customer_id": when(is_hot_key, col("customer_id"))}
        )
        .groupBy("is_busy", "customer_id", *DIMENSIONS)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("orders", "opened_orders", "units", "amount", *flags)
            )
        )
    )
    if salting.hot:
        # Hot customers were flagged once per salt. Their totals were kept separate so they can be reflagged unsalted.
        unsalted_flags = _distinct_customer_flags("is_busy").items()
        base_totals = base_totals.withColumns(
            {
                name: when(base_totals.is_busy, flag).otherwise(col(name))
                for name, flag in unsalted_flags
            }
        )
    return base_totals.cube(*DIMENSIONS).agg(
        when(grouping("category") == 0, F.sum("orders"))
        .otherwise(F.sum("opened_orders"))
        .alias("total_orders"),
        get(array(*map(F.sum, flags)), grouping_id().cast("int")).alias(
            "total_customers"
        ),
        F.sum("units").alias("total_qty"),
        total("amount").alias("total_amount"),
    )


def _aggregate_by_customer(
    orders: DataFrame, lines: DataFrame, products: DataFrame, salting: Salting
) -> DataFrame:
    """Aggregate by customer and all dimensions. Hot keys, such as a guest account, are aggregated per salt."""
    # Use the stored size in bytes as a conservatively high estimate of the row count.
    num_partitions = _TASK_FACTOR * estimate_num_partitions(
        lines.sparkSession, estimate_size_bytes(lines)
    )
    # An order has one month and one status, so only a subtotal over categories could count it twice.
    is_first_in_order = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    return (
        order_category_sums(lines, products, tasks=num_partitions)
        .withColumn("opens_order", is_first_in_order)
        .join(
            orders.withColumn("order_month", truncate_to_month("order_ts")), "order_id"
        )
        .select(
            "order_id", "customer_id", *DIMENSIONS, "opens_order", "units", "amount"
        )
        .transform(salting.split)
        .repartition(num_partitions, "customer_id", *salting.columns)
        .groupBy("customer_id", *salting.columns, *DIMENSIONS)
        .agg(
            count("*").alias("orders"),
            count_if("opens_order").alias("opened_orders"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("amount"),
        )
    )


def _distinct_customer_flags(*partition_cols: str) -> dict[str, Column]:
    return {
        f"customers_{level}": _is_first_in_group(group_cols, partition_cols).cast("int")
        for level, group_cols in enumerate(_GROUPING_SETS)
    }


def _is_first_in_group(
    group_cols: Sequence[str], partition_cols: Sequence[str]
) -> Column:
    """Flag each customer's first row for each combination of `group_cols` and `partition_cols`.

    Every grouping set is a prefix of one of the three rotations of the dimensions, so three sorts cover all eight sets.
    """
    rotations = (
        DIMENSIONS[start:] + DIMENSIONS[:start] for start in range(len(DIMENSIONS))
    )
    sort_cols = next(
        rotation
        for rotation in rotations
        if set(rotation[: len(group_cols)]) == set(group_cols)
    )
    window = Window.partitionBy("customer_id", *partition_cols).orderBy(*sort_cols)
    change_flags = (
        ~col(column).eqNullSafe(lag(column).over(window))
        for column in ("customer_id", *group_cols)
    )
    return reduce(or_, change_flags)
