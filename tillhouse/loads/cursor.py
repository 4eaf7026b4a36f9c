"""Cursors that track the high-water mark of incremental loads. An append-only log keeps them monotonic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import EPOCH, timestamp_literal
from tillhouse.operators.compaction import compact_small_files
from tillhouse.schemas import LOAD_STATE
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

ORDERS_CURSOR = "orders_watermark"


def read_cursor(
    load_state: DataFrame, name: str = ORDERS_CURSOR, default: datetime = EPOCH
) -> datetime:
    """Return the maximum timestamp saved for cursor `name`, or `default` if there is none."""
    return (
        load_state.filter(col("cursor_name") == name).agg(F.max("cursor_ts")).first()[0]
        or default
    )


class Cursor:
    """A named cursor backed by a log table with the `load_state` schema."""

    def __init__(self, log_table: Table, name: str, default: datetime = EPOCH):
        self._log = log_table
        self._name = name
        self._default = default

    def read(self) -> datetime:
        """Return the maximum saved timestamp, or the default if there is none."""
        return (
            read_cursor(self._log.read(), self._name, self._default)
            if self._log.exists()
            else self._default
        )

    def save(self, watermark: datetime) -> None:
        """Append `watermark` to the log. Call this only after all rows up to it have been written."""
        self._log.append(
            create_literal_df(
                self._log.spark, [(self._name, watermark)], LOAD_STATE.schema
            )
        )
        compact_small_files(self._log)


def orders_cursor(warehouse: Warehouse) -> Cursor:
    """Return the cursor for the daily orders load."""
    return Cursor(warehouse.table(LOAD_STATE), ORDERS_CURSOR)


def get_orders_since_cursor(orders: Table, cursor: datetime) -> DataFrame:
    """Return the stored orders that a failed run may have appended without advancing `cursor`.

    Stored timestamps have second precision, so the cursor is truncated to match. The scan skips all older files.
    """
    return orders.read_or_empty().filter(
        col("order_ts") >= timestamp_literal(cursor.replace(microsecond=0))
    )
