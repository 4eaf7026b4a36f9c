"""Tests that batch customer registration matches inserting the signups sequentially."""

from datetime import datetime

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_rows_equal, create_df, write_data_folder
from tillhouse.loads import queries
from tillhouse.loads.registration import REGISTERED_CUSTOMERS, register_customers
from tillhouse.schemas import CUSTOMER_SIGNUPS

LOAD_TIME = datetime(2024, 7, 8)


def simulate_sequential_inserts(customers, signups):
    by_email = {customer[2]: (*customer, None) for customer in customers}
    last_id = max([0, *(customer[0] for customer in customers)])
    for signup_id, name, email, created_at, _ in sorted(
        signups, key=lambda signup: signup[0]
    ):
        if name is not None and email is not None and email not in by_email:
            last_id += 1
            by_email[email] = (last_id, name, email, created_at or LOAD_TIME, signup_id)
    return by_email.values()


@pytest.mark.parametrize("existing", ["all", "negative ids", "none"])
def test_registers_first_complete_signup_per_new_email(
    spark, tmp_path, as_if_large, existing
):
    tables = generate_edge_case_tables(seed=3)
    all_customers = tables["src_customers"]
    signups = tables["customer_signups"]
    customers = {
        "all": all_customers,
        "negative ids": [row for row in all_customers if row[0] < 0],
        "none": [],
    }[existing]
    folder = write_data_folder(
        tmp_path, src_customers=customers, customer_signups=signups
    )
    assert_rows_equal(
        queries.register_customers(spark, folder, LOAD_TIME),
        simulate_sequential_inserts(customers, signups),
    )


def test_registration_is_idempotent(spark, warehouse):
    signups = generate_edge_case_tables(seed=3)["customer_signups"]
    customers = warehouse.table(REGISTERED_CUSTOMERS)
    for load_time in (LOAD_TIME, datetime(2030, 1, 1)):
        register_customers(
            customers, create_df(spark, CUSTOMER_SIGNUPS, signups), load_time
        )
    assert_rows_equal(customers.read(), simulate_sequential_inserts([], signups))
