"""Exact diffs between two versions of a table, using null-safe equality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.operators.combine import union_by_name


def count_row_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in each table, as `old_rows` and `new_rows`."""
    combined = union_by_name(
        [old.withColumn("_old", F.lit(1)), new.withColumn("_new", F.lit(1))]
    )
    return combined.groupBy(old.columns).agg(
        F.count("_old").alias("old_rows"), F.count("_new").alias("new_rows")
    )


def find_changed_groups(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with at least one row whose occurrence count differs between the tables."""
    row_counts = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    has_changes = F.bool_or(F.expr("old_rows <> new_rows")).alias("_differs")
    groups = count_row_occurrences(old, new).groupBy(keys).agg(*row_counts, has_changes)
    return groups.filter("_differs").drop("_differs")


def find_changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the primary keys of changed rows, with `old_rows`, `new_rows` and `changed_columns`.

    `changed_columns` is populated only for keys present in both tables. Columns whose data type
    has changed are compared as strings.
    """

    def get_column_pair(name: str) -> list[Column]:
        return [F.col(f"{side}.`{name}`") for side in ("old", "new")]

    def is_changed(name: str) -> Column:
        columns = get_column_pair(name)
        if old.schema[name].dataType != new.schema[name].dataType:
            columns = [column.cast("string") for column in columns]
        return ~F.equal_null(*columns)

    is_known_insert = _is_key_null_or_above_max(old, new, key)
    inserted = new.filter(is_known_insert).select(key, F.lit(0), F.lit(1), F.lit(""))
    old_key, new_key = get_column_pair(key)
    joined = old.alias("old").join(
        new.filter(~is_known_insert).alias("new"), old_key == new_key, "full"
    )
    # Null keys in `new` are excluded from the join, so a row with both keys null comes from `old`.
    in_old = old_key.isNotNull() | new_key.isNull()
    in_new = new_key.isNotNull()
    changed_columns = [
        F.when(in_old & in_new & is_changed(name), name) for name in old.columns
    ]
    compared = joined.select(
        F.coalesce(old_key, new_key).alias(key),
        in_old.cast("long").alias("old_rows"),
        in_new.cast("long").alias("new_rows"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
    )
    return compared.filter("old_rows <> new_rows OR changed_columns <> ''").union(
        inserted
    )


def _is_key_null_or_above_max(old: DataFrame, new: DataFrame, key: str) -> Column:
    """Build a predicate for keys in `new` that are null or above the maximum key in `old`.

    These rows can skip the comparison. Appended rows get ids above the current maximum, so this
    covers most rows added by a release.
    """
    if old.schema[key].dataType != new.schema[key].dataType:
        # The two data types may have different sort orders.
        return F.isnull(key)
    max_key = old.agg(F.max(key)).first()[0]
    return F.lit(True) if max_key is None else F.isnull(key) | (F.col(key) > max_key)
