"""Exact decimal arithmetic on prices. Monetary amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.schemas import MONEY


def line_amount() -> Column:
    """Return an order line's quantity times the price charged at order time, not the current list price."""
    return col("qty") * col("item_price")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0.00 if there are none."""
    return coalesce_zero(F.sum(amount))
