"""Create customers from sign-up requests, enforcing unique emails and generating surrogate keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.grouping import min_row_per_key
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.upsert import filter_new_rows
from tillhouse.schemas import CUSTOMERS, ID, TableSpec, extend_schema
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Table

# `signup_id` identifies the request that created the customer. It is null for customers from other sources.
REGISTERED_CUSTOMERS = TableSpec("customers", extend_schema(CUSTOMERS, signup_id=ID))


def register_customers(
    customers: Table, signups: DataFrame, load_time: datetime
) -> None:
    """Insert a customer from the first complete sign-up for each email not already in `customers`.

    Emails are matched exactly, and existing customers are never updated. New IDs continue from the current maximum, in
    sign-up order. A missing `created_at` defaults to `load_time`.
    """
    first_signups = min_row_per_key(
        signups.dropna(subset=["email", "full_name"]), ["email"], "signup_id"
    )
    max_id = max(customers.read_or_empty().agg(F.max("customer_id")).first()[0] or 0, 0)
    with scratch_scope(customers.spark):
        new_signups = with_row_number(
            filter_new_rows(customers, "email", first_signups), ["signup_id"], "turn"
        )
        derived_columns = {
            "customer_id": col("turn") + max_id,
            "created_at": coalesce("created_at", timestamp_literal(load_time)),
        }
        customers.append(new_signups.withColumns(derived_columns))
