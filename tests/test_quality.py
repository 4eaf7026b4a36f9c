"""Tests that each type of data defect is detected by the intended quality checks and no others."""

import pytest

from tests import small_shop
from tests.odd_shop import generate_edge_case_tables
from tests.small_shop import SIGNUP_TS, raw_layer
from tests.support import assert_rows_equal, create_df
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import build_staging_models
from tillhouse.operators.grouping import union_by_name
from tillhouse.quality import gate, monitoring, quarantine, reconcile
from tillhouse.quality.constraints import audit_checks, audit_keys, audit_parents
from tillhouse.quality.suite import ColumnTests, SuiteFailed, require_passed, run_suite
from tillhouse.schemas import CUSTOMERS, ORDERS, RAW_TABLE_SPECS, TEXT, schema

# Each case is (injected rows, expected data test failures, expected audit violations).
DEFECT_CASES = {
    "none": ({}, {}, {}),
    "repeated order": (
        {"orders": small_shop.ORDERS[:1]},
        {("stg_orders", "order_id", "unique"): 1},
        {("raw_orders", "order_id"): 2},
    ),
    "null ids": (
        {
            "customers": [
                (None, "Ed", "ed@example.com", SIGNUP_TS),
                (None, "Fay", "", SIGNUP_TS),
            ]
        },
        {
            ("stg_customers", "customer_id", "not_null"): 2,
            ("dm_customers_orders", "customer_id", "not_null"): 2,
        },
        {("raw_customers", "customer_id"): 2},
    ),
    "stray status": (
        {"orders": [(20, 1, SIGNUP_TS, "PAID"), (21, 1, SIGNUP_TS, "PAID")]},
        {("stg_orders", "status", "accepted_values"): 1},
        {("raw_orders", "status"): 2},
    ),
    "unknown order": (
        {"order_items": [(99, 1, 1, "1.00")] * 2},
        {("stg_order_items", "order_id", "relationships"): 2},
        {("raw_order_items", "order_id"): 2},
    ),
    "only the audits see it": (
        {"orders": [(20, 1, SIGNUP_TS, None)], "order_items": [(10, 99, 0, "0.00")]},
        {},
        {
            ("raw_orders", "status"): 1,
            ("raw_order_items", "product_id"): 1,
            ("raw_order_items", "qty"): 1,
        },
    ),
}


@pytest.mark.parametrize(
    ("extra_rows", "failures", "violations"), DEFECT_CASES.values(), ids=DEFECT_CASES
)
def test_data_tests_and_audits_detect_defects(spark, extra_rows, failures, violations):
    raw = raw_layer(spark, **extra_rows)
    staging = build_staging_models(raw)
    results = run_suite(
        staging | {mart.spec.name: mart.compute(staging) for mart in MARTS}
    ).collect()
    assert len(results) == 17
    assert {
        result[:3]: result.failures for result in results if not result.passed
    } == failures

    audits = union_by_name(
        audit(raw) for audit in (audit_keys, audit_checks, audit_parents)
    ).collect()
    assert {
        audit[:2]: audit.violations for audit in audits if audit.violations
    } == violations


def test_suite_failure_reports_all_failed_tests(spark):
    colours_df = create_df(
        spark, schema(colour=TEXT), [("red",), ("red",), ("mauve",), (None,), (None,)]
    )
    suite = [
        ColumnTests(
            "colours", "colour", unique=True, not_null=True, accepted_values=("red",)
        )
    ]
    with pytest.raises(
        SuiteFailed,
        match=r"accepted_values .* \(1\), not_null .* \(2\), unique .* \(1\)",
    ) as exc_info:
        require_passed(run_suite({"colours": colours_df}, suite))
    assert exc_info.value.failures == 4


@pytest.mark.parametrize(
    ("filled", "others", "status", "words"),
    [
        (0, [], gate.SKIPPED, "is empty"),
        (99, [""], gate.PASS, "1.00%"),
        (98, [""], gate.FAIL, "1.01%"),
        (98, ["", None], gate.FAIL, "2.00%"),
        (95, ["  "] * 5, gate.PASS, "0.00%"),
    ],
)
def test_email_gate_allows_up_to_one_percent_missing(
    spark, filled, others, status, words
):
    customers_df = create_df(
        spark,
        schema(email=TEXT),
        [(email,) for email in ["a@example.com"] * filled + others],
    )
    result = gate.evaluate_email_gate(customers_df).first()
    assert result.status == status
    assert words in gate.log_gate_result("customers", result)


def test_quarantine_splits_valid_and_invalid_rows_without_data_loss(spark, warehouse):
    edge_cases = generate_edge_case_tables(seed=2)
    clean_tables = raw_layer(spark)
    raw = {
        spec.name: clean_tables[spec.name].union(
            create_df(spark, spec.schema, edge_cases[spec.name])
        )
        for spec in RAW_TABLE_SPECS.values()
    }
    quarantine.screen(warehouse, raw)

    valid = {table: quarantine.read_valid_rows(warehouse, table) for table in raw}
    for table, df in raw.items():
        assert not valid[table].isEmpty()
        assert_rows_equal(
            valid[table].union(
                quarantine.read_quarantined_rows(warehouse, table).drop("outcome")
            ),
            df.collect(),
        )
    assert (
        union_by_name(
            audit(valid) for audit in (audit_keys, audit_checks, audit_parents)
        )
        .filter("violations > 0")
        .isEmpty()
    )


def test_checksums_detect_changes_when_row_counts_match(spark):
    days = [f"2024-03-0{day}" for day in range(1, 5)]
    source = [
        (1, 1, f"{days[0]} 09:00:00.5", "new"),
        (2, 1, days[1], "paid"),
        (3, None, days[2], "new"),
    ]
    source += [(4, 1, days[3], "new")] * 2
    raw = [
        (1, 1, f"{days[0]} 09:00:00", "new"),
        (2, 1, days[1], "new"),
        (None, 3, days[2], "new"),
    ]
    raw += [(5, 1, days[3], "new")] * 2
    assert_rows_equal(
        reconcile.compare_daily_checksums(
            create_df(spark, ORDERS, source), create_df(spark, ORDERS, raw)
        ),
        [
            (days[0], 1, 1, True),
            (days[1], 1, 1, False),
            (days[2], 1, 1, False),
            (days[3], 2, 2, False),
        ],
    )


@pytest.mark.parametrize(
    ("newest", "waiting", "status"),
    [
        ("2024-01-01 00:00:00.9", 0, "current"),
        ("2024-01-02 12:00", 1, "behind"),
        ("2024-01-02 12:00:01", 1, "stale"),
    ],
)
def test_freshness_tolerates_daily_load_lag(spark, newest, waiting, status):
    loaded_df = create_df(spark, CUSTOMERS, small_shop.CUSTOMERS)
    source_df = loaded_df.union(
        create_df(spark, CUSTOMERS, [(6, "Ed", "ed@example.com", newest)])
    )
    report_df = monitoring.measure_freshness(source_df, loaded_df, "created_at")
    assert_rows_equal(report_df.select("waiting_rows", "status"), [(waiting, status)])


def test_future_dated_raw_row_does_not_mask_staleness(spark):
    loaded_df = create_df(
        spark,
        CUSTOMERS,
        [*small_shop.CUSTOMERS, (7, "Flo", "flo@example.com", "2099-01-01")],
    )
    source_df = create_df(
        spark,
        CUSTOMERS,
        [*small_shop.CUSTOMERS, (6, "Ed", "ed@example.com", "2024-06-01")],
    )
    assert_rows_equal(
        monitoring.measure_freshness(source_df, loaded_df, "created_at"),
        [("2024-06-01", "2024-01-01", 1, "stale")],
    )
