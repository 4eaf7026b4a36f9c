"""Split the raw tables into rows that satisfy the source database's constraints and quarantined rows.

Each table is written once, partitioned by outcome. The accepted partition is the valid table and the other partitions
are its quarantine, so both are always published together and reading one never scans the other.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from tillhouse.operators.grouping import count_occurrences, with_labels, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.quality.checks import find_duplicate_values
from tillhouse.quality.constraints import SHOP_CONSTRAINTS, Constraints
from tillhouse.schemas import RAW_TABLE_SPECS, TEXT, TableSpec, extend_schema
from tillhouse.sources.warehouse import Warehouse

ACCEPTED = "accepted"

SCREENED_TABLES = {
    raw_spec.name: TableSpec(
        f"screened_{name}",
        extend_schema(raw_spec.schema, outcome=TEXT),
        partition_by="outcome",
    )
    for name, raw_spec in RAW_TABLE_SPECS.items()
}


def screen(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> None:
    """Validate `raw_tables` and publish each row with its outcome. Rejections cascade to child rows."""
    for constraints in SHOP_CONSTRAINTS:
        parent_dfs = {
            column: read_valid_rows(warehouse, parent)
            for column, parent in constraints.parents.items()
        }
        warehouse.table(SCREENED_TABLES[constraints.table]).replace(
            with_outcome(raw_tables[constraints.table], constraints, parent_dfs)
        )


def read_valid_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the accepted rows of a raw table, unchanged. Together, the four valid tables satisfy all constraints."""
    return (
        warehouse.read(SCREENED_TABLES[table])
        .filter(col("outcome") == ACCEPTED)
        .drop("outcome")
    )


def read_quarantined_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the rejected rows of a raw table, including their `outcome`."""
    return warehouse.read(SCREENED_TABLES[table]).filter(col("outcome") != ACCEPTED)


def outcome_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows written per table and outcome."""
    return union_by_name(
        with_labels(
            count_occurrences(warehouse.read(spec), "outcome", name="row_count"),
            table_name=table,
        )
        for table, spec in SCREENED_TABLES.items()
    )


def with_outcome(
    df: DataFrame, constraints: Constraints, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `outcome` column with each row's first violation type, or 'accepted' if it has none.

    `parent_dfs` maps each foreign key to the accepted rows of its parent table.
    """
    lookups = [
        (key, f"repeated_{key}", find_duplicate_values(df, key))
        for key in constraints.keys
    ]
    lookups += [
        (key, f"known_{key}", parent_df) for key, parent_df in parent_dfs.items()
    ]
    flagged_df = df
    for key, flag, lookup_df in lookups:
        flagged_df = skew_join(
            flagged_df,
            lookup_df.select(key, lit(True).alias(flag)),
            key,
            "left",
            keys_like=df,
        )

    violations = {
        "missing_value": [isnull(column) for column in df.columns],
        "bad_value": [~expr(condition) for condition in constraints.checks.values()],
        "repeated_key": [isnotnull(f"repeated_{key}") for key in constraints.keys],
        "no_parent": [isnull(f"known_{key}") for key in parent_dfs],
    }
    rejection_reasons = (
        when(reduce(or_, conditions), outcome)
        for outcome, conditions in violations.items()
        if conditions
    )
    return flagged_df.select(
        *df.columns, coalesce(*rejection_reasons, lit(ACCEPTED)).alias("outcome")
    )
