"""Tests for duplicate key detection and distinct value counts. The invalid rows are synthetic."""

import pytest

from nutriweave.functions.text import collation_key
from nutriweave.operators.constraints import find_duplicate_keys
from tests.support.sessions import (
    configured,
    plan_of,
    sum_shuffle_metric,
    get_shuffle_stages,
)
from tests.support.tables import assert_rows, make_df

KEYS = ["food", "nutrient"]
ROW_SCHEMA = "food long, nutrient long, amount int"


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_handles_nulls_duplicates_and_conflicts_with_and_without_hot_key(
    spark, hot_rows
):
    unique_rows = [(n, 1, n) for n in range(1000, 4000)]
    null_key_rows = [(None, 1, 1), (1, None, 1), (None, None, None)] * 2
    cases = [
        ([None, None], 0),
        ([None, 0], 1),
        ([5, 5], 1),
        ([5, 6], 2),
        ([5, None, 6, 5, 7], 3),
    ]
    duplicate_groups = [(n, *cases[n % len(cases)]) for n in range(200)]
    duplicate_rows = [
        (n, 1, amount) for n, amounts, _ in duplicate_groups for amount in amounts
    ]
    skewed_rows = [(0, 2, n % 100) for n in range(hot_rows)]
    expected = [
        (n, 1, len(amounts), num_distinct)
        for n, amounts, num_distinct in duplicate_groups
    ]
    if skewed_rows:
        expected.append((0, 2, hot_rows, 100))
    facts_df = make_df(
        spark, ROW_SCHEMA, unique_rows + null_key_rows + duplicate_rows + skewed_rows
    )
    assert_rows(find_duplicate_keys(facts_df, KEYS, "amount"), expected)
    assert_rows(find_duplicate_keys(facts_df, KEYS), [row[:3] for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, 1, 1)], [(None, 1, 1)] * 2])
def test_returns_no_rows_without_duplicate_keys(spark, rows):
    assert_rows(
        find_duplicate_keys(make_df(spark, ROW_SCHEMA, rows), KEYS, "amount"), []
    )


def test_case_and_accent_variants_of_collated_hot_key_are_counted_together(spark):
    names = ["tea"] * 100 + ["Tea", "TEA", "téa", "tEa", "rice"]
    foods_df = make_df(spark, "amount int, name string", enumerate(names))
    duplicates_df = find_duplicate_keys(
        foods_df.withColumn("name", collation_key("name")), "name", "amount"
    )
    assert_rows(duplicates_df.drop("name"), [(104, 104)])


def test_evenly_distributed_keys_are_shuffled_once_without_join(spark):
    facts_df = spark.range(10_010).selectExpr(
        "id % 10000 AS food", "1 AS nutrient", "id AS amount"
    )
    duplicates_df = find_duplicate_keys(facts_df, KEYS, "amount")
    assert_rows(duplicates_df, [(n, 1, 2, 2) for n in range(10)])
    assert sum_shuffle_metric(duplicates_df) <= 10_010 + 20 + 10
    assert "Join" not in plan_of(duplicates_df) and not duplicates_df.inputFiles()


def test_hot_key_does_not_skew_shuffle_partitions(spark):
    facts_df = spark.range(50_000).selectExpr(
        "if(id % 5 = 0, 0, id) AS food", "1 AS nutrient", "xxhash64(id) AS amount"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        duplicates_df = find_duplicate_keys(facts_df, KEYS, "amount")
        assert_rows(duplicates_df, [(0, 1, 10_000, 10_000)])
        stages = get_shuffle_stages(duplicates_df)
    partition_sizes = [
        size for stage in stages for size in stage.mapStats().get().bytesByPartitionId()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 15
