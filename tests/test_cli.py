"""End-to-end CLI tests, from seeding a shop to rendering its dashboard."""

import re
import shlex
from pathlib import Path

import pytest

from tests.small_shop import CUSTOMERS, DAILY_SALES, SIGNUP_TS, LINES, ORDERS
from tests.support import assert_rows_equal, write_data_folder
from tillhouse import cli
from tillhouse.changes.snapshots import PRODUCT_HISTORY
from tillhouse.changes.versions import CURRENT_ORDERS
from tillhouse.commands import CHARTS, COMMANDS
from tillhouse.loads.registration import REGISTERED_CUSTOMERS
from tillhouse.schemas import RAW_ORDER_ITEMS, RAW_ORDERS


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, checks its exit status and returns its stdout."""

    def run(command_line, status=cli.SUCCEEDED):
        assert cli.main(shlex.split(command_line)) == status
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and COMMANDS[command].__doc__.split()[0] in capsys.readouterr().out
    )


def test_end_to_end_from_seed_to_dashboard(run, tmp_path, warehouse):
    source = f"--source {tmp_path}/shop"
    target = f"--warehouse {warehouse.root}"
    run(f"seed {source} --customers 30 --products 20 --orders 200 --now 2024-07-01")
    assert run(f"daily {source} {target}").count(" ok|") == 9
    assert all(run(f"dashboard {chart} {target}").count("\n") > 6 for chart in CHARTS)
    assert "2024-04-01" in run(f"dashboard revenue_trend --grain quarter {target}")
    assert "|200|" in run(f"sql 'SELECT count(*) AS n FROM stg_orders' {target}")
    assert "foreign_key" in run(f"audit {target}")
    assert run(f"quarantine {target}").count("accepted") == 4

    assert run(f"retired {target}") == ""
    run(f"refresh products {source} {target}")
    assert "raw_products/data/" in run(f"retired {target}")


def test_invalid_data_exits_with_rejected_status(run, make_shop, warehouse):
    source = make_shop(order_items=[(99, 1, 1, "1.00")]).folder
    target = f"--warehouse {warehouse.root}"
    assert "relationships" in run(f"daily --source {source} {target}", cli.REJECTED)
    run(f"test {target}", cli.REJECTED)

    run(f"refresh order_items --source {make_shop().folder} {target}")
    assert run(f"build {target}").count("114.46") == 3
    run(f"test {target}")


def test_unreachable_source_exits_with_failed_status(run, tmp_path, warehouse):
    assert "blocked" in run(
        f"daily --source {tmp_path}/nowhere --warehouse {warehouse.root}", cli.FAILED
    )


def test_error_names_unpublished_table(run, warehouse, caplog):
    run(f"dashboard top_categories --warehouse {warehouse.root}", cli.FAILED)
    assert "dm_sales_by_category has not been published" in caplog.text


def test_loads_backfills_repairs_and_compacts_orders(run, make_shop, warehouse):
    def run_and_get_order_ids(command, orders):
        run(
            f"{command} --source {make_shop(orders=orders).folder} --warehouse {warehouse.root}"
        )
        return sorted(row.order_id for row in warehouse.read(RAW_ORDERS).collect())

    assert run_and_get_order_ids("load-orders --with-lines", ORDERS[5:]) == [15]
    assert_rows_equal(warehouse.read(RAW_ORDER_ITEMS), LINES[-1:])
    assert run_and_get_order_ids("load-orders --lookback-days 0", ORDERS) == [14, 15]
    assert run_and_get_order_ids("backfill --start-date 2024-03-02", ORDERS) == [14, 15]
    assert run_and_get_order_ids(
        "backfill --start-date 2024-03-02 --end-date 2024-03-02", ORDERS
    ) == [12, 13, 14, 15]
    assert run_and_get_order_ids("repair", [*ORDERS, ORDERS[0]]) == [
        10,
        10,
        11,
        12,
        13,
        14,
        15,
    ]
    run(f"compact --warehouse {warehouse.root}")
    assert warehouse.read(RAW_ORDERS).count() == 6


def test_ingests_change_feed_signups_and_csv_export(run, tmp_path, warehouse):
    data_dir = write_data_folder(
        tmp_path / "data",
        src_customers=CUSTOMERS,
        order_feed=[(1, 10, 1, SIGNUP_TS, "new", SIGNUP_TS, "2024-01-01")],
        customer_signups=[(1, "Ed", "ed@example.com", None, SIGNUP_TS)],
    )
    for command in (
        "merge-changes",
        "stream current_orders",
        "register-customers --now 2024-07-08",
    ):
        run(f"{command} --data {data_dir} --warehouse {warehouse.root}")
    assert_rows_equal(warehouse.read(RAW_ORDERS), [(10, 1, SIGNUP_TS, "new")])
    assert_rows_equal(
        warehouse.read(CURRENT_ORDERS), [(10, 1, SIGNUP_TS, "new", 1, SIGNUP_TS)]
    )
    new_customers_df = warehouse.read(REGISTERED_CUSTOMERS).filter("customer_id > 5")
    assert_rows_equal(new_customers_df, [(6, "Ed", "ed@example.com", "2024-07-08", 1)])

    Path(data_dir, "export.csv").write_text(
        "row_id,order_id,customer_id,order_ts,status\n1,2,3,soon,new\n"
    )
    assert "order_ts|" in run(
        f"import-orders --files {data_dir}/export.csv --warehouse {warehouse.root}"
    )


def test_snapshot_products_records_history(run, make_shop, warehouse):
    for day, price in [("2024-03-01", "1.00"), ("2024-03-02", "2.00")]:
        source = make_shop(products=[(1, "Atlas", "Books", price)]).folder
        run(f"refresh products --source {source} --warehouse {warehouse.root}")
        run(f"snapshot-products --now {day} --warehouse {warehouse.root}")
    assert_rows_equal(
        warehouse.read(PRODUCT_HISTORY).select("price", "valid_to"),
        [("1.00", "2024-03-02"), ("2.00", None)],
    )


def test_query_writes_result_to_output_dir(spark, run, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", raw_orders=ORDERS, raw_order_items=LINES
    )
    assert (
        run(f"query dm_sales_daily --data {data_dir} --output {tmp_path}/result") == ""
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), DAILY_SALES)


def test_reads_jdbc_properties_from_file(run, tmp_path, monkeypatch):
    shops = []
    monkeypatch.setattr(
        "tillhouse.commands.seed_if_empty",
        lambda spark, shop, seed_config: shops.append(shop),
    )
    # These are dummy credentials for this test.
    (tmp_path / "shop.properties").write_text(
        "# user=nobody\nuser = loader\npassword=a=b\n"
    )
    run(f"seed --source jdbc:example:shop --jdbc-properties {tmp_path}/shop.properties")
    assert shops[0].database.properties == {"user": "loader", "password": "a=b"}
    assert "a=b" not in repr(shops[0])
