"""Tests for diffing two versions of a keyed table. The invalid rows are synthetic."""

import pytest

from nutriweave.operators.differences import find_changed_rows
from tests.support.sessions import sum_shuffle_metric
from tests.support.tables import assert_rows, make_df

ROW_SCHEMA = "id long, name string, amount int"


def make_range_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id", "id % 7 AS amount")


def test_null_keys_never_match_and_duplicate_keys_join_many_to_many(spark):
    common_rows = [
        (None, None, None),
        (1, "a", 1),
        (1, "b", 1),
        (2, None, None),
        (2, None, None),
    ]
    old_df = make_df(
        spark,
        ROW_SCHEMA,
        [*common_rows, (3, None, 0), (4, "a", 1), (4, "a", 1), (6, "a", 1)],
    )
    new_df = make_df(
        spark,
        ROW_SCHEMA,
        [*common_rows, (3, "", None), (5, "a", 1), (6, "A", 1), *[(7, "a", 1)] * 2],
    )
    assert_rows(
        find_changed_rows(old_df, new_df, "id"),
        [
            (None, 1, 0, ""),
            (None, 0, 1, ""),
            *[(1, 1, 1, "name")] * 2,
            (3, 1, 1, "name,amount"),
            *[(4, 1, 0, "")] * 2,
            (5, 0, 1, ""),
            (6, 1, 1, "name"),
            *[(7, 0, 1, "")] * 2,
        ],
    )


def test_either_version_may_be_empty(spark):
    empty_df = make_df(spark, ROW_SCHEMA, [])
    populated_df = make_df(spark, ROW_SCHEMA, [(-1, "a", 1), (None, "b", 2)])
    assert_rows(
        find_changed_rows(empty_df, populated_df, "id"),
        [(-1, 0, 1, ""), (None, 0, 1, "")],
    )
    assert_rows(
        find_changed_rows(populated_df, empty_df, "id"),
        [(-1, 1, 0, ""), (None, 1, 0, "")],
    )
    assert_rows(find_changed_rows(empty_df, empty_df, "id"), [])


def test_columns_with_changed_types_are_compared_as_strings(spark):
    old_df = make_df(spark, "id string, amount string", [("9", "01"), ("10", "1")])
    new_df = make_df(spark, "id long, amount int", [(9, 1), (10, 1), (11, 1)])
    assert_rows(
        find_changed_rows(old_df, new_df, "id"), [(9, 1, 1, "amount"), (11, 0, 1, "")]
    )


@pytest.mark.parametrize("old_rows", [0, 100])
def test_appended_rows_are_not_shuffled(spark, old_rows):
    changes_df = find_changed_rows(
        make_range_df(spark, old_rows), make_range_df(spark, 1000), "id"
    )
    assert_rows(changes_df, [(n, 0, 1, "") for n in range(old_rows, 1000)])
    assert sum_shuffle_metric(changes_df) == 2 * old_rows


def test_compared_rows_are_shuffled_without_extra_columns(spark):
    changes_df = find_changed_rows(
        make_range_df(spark, 1000), make_range_df(spark, 900), "id"
    )
    # Spark uses eight bytes for each of the two columns, plus eight for the row's null bitmap.
    assert sum_shuffle_metric(changes_df, "dataSize") == 1900 * 3 * 8
