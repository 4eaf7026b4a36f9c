"""Data tests that every build of the models must pass.

The values of all tested columns are unioned and counted in one shuffle, and every test type is evaluated on these
counts. Parent keys go through the same aggregation, so relationship tests need no join and hot keys cause no skew.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.operators.grouping import union_by_name
from tillhouse.schemas import COUNT, ID, INTEGER, STATUSES, TEXT, schema
from tillhouse.sources.literals import create_literal_df


@dataclass(frozen=True)
class ColumnTests:
    """Tests for one model column. `relationships` names the parent model, which has a column of the same name."""

    model: str
    column: str
    unique: bool = False
    not_null: bool = False
    accepted_values: tuple[object, ...] = ()
    relationships: str | None = None


DECLARED_TESTS = (
    ColumnTests("stg_customers", "customer_id", unique=True, not_null=True),
    ColumnTests("stg_customers", "email", not_null=True),
    ColumnTests("stg_products", "product_id", unique=True, not_null=True),
    ColumnTests("stg_orders", "order_id", unique=True, not_null=True),
    ColumnTests("stg_orders", "status", accepted_values=STATUSES),
    ColumnTests(
        "stg_order_items", "order_id", not_null=True, relationships="stg_orders"
    ),
    ColumnTests("dm_sales_daily", "date", unique=True, not_null=True),
    ColumnTests("dm_sales_daily", "total_revenue", not_null=True),
    ColumnTests("dm_sales_by_category", "category", unique=True, not_null=True),
    ColumnTests("dm_customers_orders", "customer_id", unique=True, not_null=True),
)

# Failure count for each test type, as an aggregate over a column's distinct values.
_FAILURE_EXPRESSIONS = {
    "unique": "count_if(NOT is_null AND occurrences > 1)",
    "not_null": "sum(occurrences) FILTER (WHERE is_null)",
    "accepted_values": "count_if(is_unexpected)",
    "relationships": "sum(occurrences) FILTER (WHERE NOT is_null AND NOT has_parent)",
}
_TESTS_SCHEMA = schema(entry=INTEGER, model=TEXT, column_name=TEXT, test=TEXT)

# Maps (model, column) to a DataFrame of (value, row count), including the count for null.
ValueCounts = Mapping[tuple[str, str], DataFrame]


class SuiteFailed(RuntimeError):
    """Raised when at least one data test fails. `failures` is the total failure count across tests."""

    def __init__(self, message: str, failures: int):
        super().__init__(message)
        self.failures = failures


def run_suite(
    models: Mapping[str, DataFrame],
    suite: Sequence[ColumnTests] = DECLARED_TESTS,
    counted: ValueCounts | None = None,
) -> DataFrame:
    """Return one result row per test. `failures` is the number of rows the matching `checks` function would return.

    Columns with precomputed value counts in `counted` are tested on those counts instead of being scanned again.
    """
    failure_counts_df = (
        _extract_test_values(models, suite, counted or {})
        .groupBy("entry", "number", "text")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            bool_or("is_parent").alias("has_parent"),
            bool_or("is_unexpected").alias("is_unexpected"),
        )
        .withColumn("is_null", isnull("number") & isnull("text"))
        .groupBy("entry")
        .agg(
            *(
                expr(failure_expr).alias(test_type)
                for test_type, failure_expr in _FAILURE_EXPRESSIONS.items()
            )
        )
        .unpivot("entry", list(_FAILURE_EXPRESSIONS), "test", "failures")
    )
    declared_tests = [
        (entry_index, tests.model, tests.column, test_type)
        for entry_index, tests in enumerate(suite)
        for test_type in _FAILURE_EXPRESSIONS
        if getattr(tests, test_type)
    ]
    # An empty model produces no counts, so its tests default to zero failures and pass.
    results_df = (
        create_literal_df(failure_counts_df.sparkSession, declared_tests, _TESTS_SCHEMA)
        .join(failure_counts_df, ["entry", "test"], "left")
        .fillna(0)
    )
    return results_df.select(
        "model",
        "column_name",
        "test",
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def require_passed(results_df: DataFrame) -> None:
    """Raise `SuiteFailed`, listing every failed test, if the `run_suite` results contain any failures."""
    if failed_tests := sorted(
        result for result in results_df.collect() if not result.passed
    ):
        summary = ", ".join(
            f"{r.test} of {r.model}.{r.column_name} ({r.failures})"
            for r in failed_tests
        )
        raise SuiteFailed(
            f"failed tests: {summary}", sum(result.failures for result in failed_tests)
        )


def _extract_test_values(
    models: Mapping[str, DataFrame], suite: Sequence[ColumnTests], counted: ValueCounts
) -> DataFrame:
    """Extract the values needed to evaluate each suite `entry` in a single pass over each model."""
    structs_by_source = defaultdict(list)
    for entry_index, tests in enumerate(suite):
        column = col(tests.column)
        null_literal = lit(None)
        # Most values are IDs, which are much cheaper to shuffle and count as numbers.
        typed_columns = (
            (column, null_literal)
            if models[tests.model].schema[tests.column].dataType == ID
            else (null_literal, column)
        )
        is_unexpected = (
            ~column.isin(*tests.accepted_values) if tests.accepted_values else False
        )
        is_relevant = (
            lit(True)
            if tests.unique or tests.relationships
            else column.isNull() | is_unexpected
        )
        column_key = tests.model, tests.column
        source, occurrences = (
            (column_key, counted[column_key][1])
            if column_key in counted
            else (tests.model, 1)
        )
        structs_by_source[source].append(
            when(
                is_relevant,
                _value_struct(
                    entry_index,
                    *typed_columns,
                    occurrences,
                    is_unexpected=is_unexpected,
                ),
            )
        )
        if tests.relationships:
            structs_by_source[tests.relationships].append(
                _value_struct(
                    entry_index, *typed_columns, occurrences=0, is_parent=True
                )
            )
    source_dfs = {**models, **counted}
    values_df = union_by_name(
        source_dfs[source].select(inline(array(*structs)))
        for source, structs in structs_by_source.items()
    )
    return values_df.filter(isnotnull("entry"))


def _value_struct(
    entry_index: int,
    numeric_value: Column,
    text_value: Column,
    occurrences: Column | int,
    is_parent: bool = False,
    is_unexpected: Column | bool = False,
) -> Column:
    fields = {
        "entry": entry_index,
        "number": numeric_value.cast(ID),
        "text": text_value.cast(TEXT),
    }
    fields |= {
        "occurrences": lit(occurrences).cast(COUNT),
        "is_parent": is_parent,
        "is_unexpected": is_unexpected,
    }
    return struct(*(lit(field).alias(name) for name, field in fields.items()))
