"""Tests that every query with reference SQL returns the same rows as that SQL and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
    write_data_folder,
)
from tillhouse.catalogue import QUERIES
from tillhouse.plain_sql import plain_sql

SAMPLE = "sample shop"
ODD = "odd and skewed rows planned as if large"
EMPTY = "empty tables"

# Operators that compare every pair of rows or evaluate Python UDFs outside the JVM.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def checked_write(writer, *arguments, write=DataFrameWriter.parquet, **options):
    """Assert that the plan is scalable before writing, since most of a job's work happens in intermediate writes."""
    assert_scalable_plan(writer._df)
    write(writer, *arguments, **options)


def compare(query, spark, folder):
    result_df = query(spark, folder)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, folder, plain_sql(query))


@pytest.fixture(scope="module")
def comparisons(request, spark, test_data, tmp_path_factory):
    """Run the selected comparisons concurrently and yield their futures. Run serially, they would leave most cores idle."""
    large_session = spark.newSession()
    inputs = {
        SAMPLE: (spark, str(test_data / "sf0.01")),
        ODD: (
            large_session,
            write_data_folder(
                tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
            ),
        ),
        EMPTY: (spark, write_data_folder(tmp_path_factory.mktemp("empty"))),
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(case["query"], case["tables"]) for case in selected_params]
    with (
        settings(large_session, LARGE_DATA_CONF),
        patch.object(DataFrameWriter, "parquet", checked_write),
        ThreadPoolExecutor(max_workers=6) as pool,
    ):
        yield {
            (query, tables): pool.submit(compare, query, *inputs[tables])
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(filter(plain_sql, QUERIES.values())))
@pytest.mark.parametrize("tables", [SAMPLE, ODD, EMPTY])
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[query, tables].result()
