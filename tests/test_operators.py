"""Tests for operators against brute-force Python results, on skewed data where one key has a third of the rows."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, desc_nulls_last, lit, nullif, spark_partition_id

from tests.support import (
    assert_rows_equal,
    max_partition_share,
    create_df,
    get_physical_plan,
    settings,
)
from tillhouse.operators.calendar import fill_date_gaps
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import count_occurrences, max_row_per_key
from tillhouse.operators.joins import hot_keys, many_to_many_join, skew_join
from tillhouse.operators.keys import KeySet
from tillhouse.operators.ordering import (
    repartition_by_range_id,
    split_into_ranges,
    with_row_number,
    with_quantile_groups,
    with_cumulative_counts,
    with_exclusive_prefix_sums,
)
from tillhouse.schemas import COUNT, DATE, ID, TEXT, schema
from tillhouse.sources.scratch import materialize

HOT_KEY = 7
FACTS = [
    (
        HOT_KEY if number % 3 == 0 else None if number % 100 == 1 else number % 400,
        number,
    )
    for number in range(3_000)
]
LABELS = {key: f"label {key}" for key in range(0, 400) if key % 10}


@pytest.fixture
def facts(spark):
    return create_df(spark, schema(key=ID, number=ID), FACTS)


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, schema(key=ID, label=TEXT), [*LABELS.items(), (None, "never matches")]
    )


def test_hot_keys_detects_only_skewed_keys(facts, as_if_large):
    assert list(hot_keys(facts, "key")) == [HOT_KEY]
    assert hot_keys(facts, "number") == {}


def test_skew_join_with_precomputed_counts_skips_hot_key_detection(
    facts, lookup, as_if_large
):
    counts_df = count_occurrences(facts, "key")
    with patch("tillhouse.operators.joins.hot_keys", side_effect=AssertionError):
        joined_df = skew_join(facts, lookup, "key", key_counts=counts_df)
        assert skew_join(
            facts.limit(0), lookup, "key", key_counts=counts_df.limit(0)
        ).isEmpty()
    assert_rows_equal(
        joined_df,
        [(key, number, LABELS[key]) for key, number in FACTS if key in LABELS],
    )
    assert max_partition_share(joined_df) < 1 / 3


def test_hot_key_count_is_not_capped(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            len(hot_keys(spark.range(15_000).selectExpr("id % 150 AS key"), "key"))
            == 150
        )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "inner",
            [(key, number, LABELS[key]) for key, number in FACTS if key in LABELS],
        ),
        ("left", [(key, number, LABELS.get(key)) for key, number in FACTS]),
        ("left_semi", [fact for fact in FACTS if fact[0] in LABELS]),
        ("left_anti", [fact for fact in FACTS if fact[0] not in LABELS]),
    ],
)
def test_skew_join_matches_unsalted_join(facts, lookup, as_if_large, how, expected):
    assert_rows_equal(skew_join(facts, lookup, "key", how), expected)


def test_skew_join_spreads_hot_key_across_partitions(facts, lookup, as_if_large):
    assert max_partition_share(facts.join(lookup, "key")) > 1 / 3
    assert max_partition_share(skew_join(facts, lookup, "key")) < 1 / 4


def test_skew_join_partitioning_is_deterministic(facts, lookup, as_if_large):
    materialized_df = materialize(facts)
    first_df, second_df = (
        skew_join(materialized_df, lookup, "key").select("number", spark_partition_id())
        for _ in range(2)
    )
    assert_rows_equal(second_df, first_df.collect())


def test_left_skew_join_spreads_null_keys_across_partitions(facts, lookup, as_if_large):
    null_skewed_df = facts.withColumn("key", nullif("key", lit(HOT_KEY)))
    assert max_partition_share(skew_join(null_skewed_df, lookup, "key", "left")) < 1 / 4


def test_skew_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, lookup, "key", "full")


def test_many_to_many_join_handles_skew_on_both_sides(spark, as_if_large):
    left_rows = [
        (key, number) for number, key in enumerate([1] * 60 + [2] * 60 + [3, 4, None])
    ]
    right_rows = [
        (key, number) for number, key in enumerate([1] * 40 + [3] * 40 + [2, 5, None])
    ]
    input_dfs = create_df(spark, schema(key=ID, left=ID), left_rows), create_df(
        spark, schema(key=ID, right=ID), right_rows
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key and left_key is not None
    ]
    assert_rows_equal(many_to_many_join(*input_dfs, "key"), expected)


@pytest.mark.parametrize("wanted", [[HOT_KEY, 20, 20, 30], []])
def test_key_set_splits_matched_and_unmatched_rows(spark, facts, any_size, wanted):
    key_set = KeySet(
        create_df(spark, schema(key=ID), [(key,) for key in wanted]), "key"
    )
    matched_rows = [fact for fact in FACTS if fact[0] in wanted]
    assert_rows_equal(key_set.matching(facts), matched_rows)
    assert_rows_equal(
        key_set.others(facts), [fact for fact in FACTS if fact[0] not in wanted]
    )
    assert set(matched_rows) <= set(key_set.candidates(facts).collect())


def test_key_set_pushes_down_range_filter(spark, facts):
    plan = get_physical_plan(
        KeySet(create_df(spark, schema(key=ID), [(20,), (30,)]), "key").matching(
            materialize(facts)
        )
    )
    assert "GreaterThanOrEqual(key,20)" in plan and "LessThanOrEqual(key,30)" in plan


def test_outlier_key_does_not_widen_scan_range(spark, facts):
    key_set = KeySet(
        create_df(
            spark,
            schema(number=ID),
            [(5,), *((number,) for number in range(2_900, 3_000))],
        ),
        "number",
    )
    filtered_df = materialize(facts).filter(key_set.in_range)
    assert (
        filtered_df.count() == 101
        and "GreaterThanOrEqual(number,2900)" in get_physical_plan(filtered_df)
    )


def test_row_numbers_start_at_one_and_follow_sort_order(facts, any_size):
    sorted_facts = sorted(
        FACTS, key=lambda fact: (fact[0] is None, -(fact[0] or 0), fact[1])
    )
    numbered_df = with_row_number(facts, [desc_nulls_last("key"), "number"])
    assert_rows_equal(
        numbered_df,
        [(*fact, row_number) for row_number, fact in enumerate(sorted_facts, start=1)],
    )


def test_tied_rows_get_consecutive_row_numbers_without_partition_skew(
    facts, as_if_large
):
    tied_df = facts.withColumn("key", lit(0))
    assert sorted(
        row.list_position for row in with_row_number(tied_df, ["key"]).collect()
    ) == list(range(1, 3_001))
    assert (
        max_partition_share(
            repartition_by_range_id(split_into_ranges(tied_df, ["key"]))
        )
        < 1 / 5
    )


def test_prefix_sums_accumulate_across_range_partitions(facts, any_size):
    prefix_sums_df = with_exclusive_prefix_sums(
        facts, ["number"], before=col("key")
    ).select("number", "before")
    assert_rows_equal(
        prefix_sums_df,
        zip(range(3_000), accumulate((key or 0 for key, _ in FACTS), initial=0)),
    )


@pytest.mark.parametrize("with_hot_group", [True, False])
def test_cumulative_counts_are_computed_per_group(spark, as_if_large, with_hot_group):
    histogram = [
        (key, number, number % 5 + 1)
        for key, number in FACTS
        if key and (with_hot_group or key != HOT_KEY)
    ]
    group_sizes, cumulative_counts = Counter(), []
    for key, _, frequency in histogram:
        group_sizes[key] += frequency
        cumulative_counts.append(group_sizes[key])
    cumulative_df = with_cumulative_counts(
        create_df(spark, schema(key=ID, number=ID, copies=COUNT), histogram),
        "key",
        "number",
    )
    expected = [
        (*row, cumulative_count, group_sizes[row[0]])
        for row, cumulative_count in zip(histogram, cumulative_counts)
    ]
    assert_rows_equal(
        cumulative_df.select("key", "number", "copies", "reached", "group_size"),
        expected,
    )
    assert max_partition_share(cumulative_df) < 1 / 4


def test_equal_values_share_a_quantile_group(facts, as_if_large):
    keys = sorted(key for key, _ in FACTS if key is not None)
    quintiles_df = with_quantile_groups(facts.dropna(), 5, fifth=col("key")).select(
        "key", "fifth"
    )
    assert_rows_equal(
        quintiles_df, [(key, 1 + 5 * keys.index(key) // len(keys)) for key in keys]
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark, as_if_large):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 270)
    chain = nodes[:64]
    star = nodes[64:260]
    ring = nodes[260:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, schema(one=ID, another=ID), edges)),
        expected,
    )


def test_max_row_per_key_returns_entire_row(facts):
    assert_rows_equal(max_row_per_key(facts, ["key"], "number"), dict(FACTS).items())


def test_date_gaps_are_filled_with_zero(spark):
    series_df = create_df(
        spark, schema(date=DATE, rows=COUNT), [("2024-02-28", 4), ("2024-03-01", 2)]
    )
    expected = [("2024-02-28", 4), ("2024-02-29", 0), ("2024-03-01", 2)]
    assert_rows_equal(fill_date_gaps(series_df, "rows"), expected)
    assert_rows_equal(
        fill_date_gaps(series_df, "rows", through=date(2024, 3, 2)),
        [*expected, ("2024-03-02", 0)],
    )
