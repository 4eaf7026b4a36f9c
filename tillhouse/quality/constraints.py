"""The constraints enforced by the shop database, and audits of the warehouse against them.

Parquet does not enforce constraints, so retries and manual fixes can leave the raw layer violating any of them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tillhouse.operators.grouping import with_labels, union_by_name, summary_rows
from tillhouse.quality.checks import value_counts
from tillhouse.schemas import STATUSES


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, in addition to an implicit NOT NULL on every column.

    `checks` maps a column to a SQL condition. `parents` maps a foreign key column to the referenced table, whose key
    has the same name.
    """

    table: str
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that must be unique, including the primary key."""
        return (self.primary_key, *self.unique) if self.primary_key else self.unique


# Parent tables are listed before the tables that reference them.
SHOP_CONSTRAINTS = (
    Constraints("raw_customers", primary_key="customer_id", unique=("email",)),
    Constraints(
        "raw_products", primary_key="product_id", checks={"price": "price >= 0"}
    ),
    Constraints(
        "raw_orders",
        primary_key="order_id",
        checks={"status": f"status IN {STATUSES}"},
        parents={"customer_id": "raw_customers"},
    ),
    Constraints(
        "raw_order_items",
        checks={"qty": "qty > 0", "item_price": "item_price >= 0"},
        parents={"order_id": "raw_orders", "product_id": "raw_products"},
    ),
)


def audit_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows and violations for each primary key, unique and NOT NULL constraint.

    Every row with a duplicated value counts as a violation, since there is no way to tell which one is correct.
    """
    return union_by_name(
        with_labels(_audit_keys(raw[rules.table], rules), table_name=rules.table)
        for rules in SHOP_CONSTRAINTS
    )


def audit_checks(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows and violations for each CHECK constraint. As in SQL, nulls are not violations."""

    def build_check_summary(table: str, column: str, condition: str) -> dict:
        violations = count_if(~expr(condition))
        return {
            "table_name": table,
            "column_name": column,
            "checked_rows": count("*"),
            "violations": violations,
        }

    return union_by_name(
        summary_rows(
            raw[rules.table],
            *(
                build_check_summary(rules.table, *check)
                for check in rules.checks.items()
            ),
        )
        for rules in SHOP_CONSTRAINTS
        if rules.checks
    )


def audit_parents(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null child rows, orphaned rows and distinct missing keys for each foreign key."""

    def audit_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        key_counts = _with_orphan_flag(
            value_counts(raw[table], column), raw[parent_table], column
        )
        counts = key_counts.agg(
            _count_rows_where(col(column).isNotNull()).alias("checked_rows"),
            _count_rows_where(col("is_orphan")).alias("violations"),
            count_if("is_orphan").alias("missing_keys"),
        )
        return with_labels(counts, table_name=table, column_name=column)

    return union_by_name(
        audit_foreign_key(rules.table, *fk)
        for rules in SHOP_CONSTRAINTS
        for fk in rules.parents.items()
    )


def _audit_keys(df: DataFrame, rules: Constraints) -> DataFrame:
    def audit_key(column: str) -> DataFrame:
        value = col(column)
        is_duplicate = col("occurrences") > 1
        is_primary = column == rules.primary_key
        counts = value_counts(df, column).agg(
            _count_rows_where(lit(True)).alias("checked_rows"),
            _count_rows_where(
                value.isNull() | is_duplicate
                if is_primary
                else value.isNotNull() & is_duplicate
            ).alias("violations"),
        )
        return with_labels(
            counts, column_name=column, kind="primary_key" if is_primary else "unique"
        )

    def build_not_null_summary(column: str) -> dict:
        null_count = count_if(isnull(column))
        return {
            "column_name": column,
            "kind": "not_null",
            "checked_rows": count("*"),
            "violations": null_count,
        }

    non_pk_columns = (column for column in df.columns if column != rules.primary_key)
    return union_by_name(
        [
            *map(audit_key, rules.keys),
            summary_rows(df, *map(build_not_null_summary, non_pk_columns)),
        ]
    )


def _count_rows_where(condition: Column) -> Column:
    """Aggregate `value_counts` output to count the original rows whose value satisfies `condition`."""
    return coalesce(F.sum(when(condition, col("occurrences"))), lit(0))


def _with_orphan_flag(
    key_counts: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Add `is_orphan` to `value_counts` output, flagging non-null keys that are missing from the parent's `column`."""
    parent_keys = parent_df.select(column).distinct().withColumn("is_known", lit(True))
    is_orphan = col(column).isNotNull() & col("is_known").isNull()
    return key_counts.join(parent_keys, column, "left").select(
        *key_counts.columns, is_orphan.alias("is_orphan")
    )
