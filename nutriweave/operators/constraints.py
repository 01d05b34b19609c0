"""Validation of column constraints, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.functions.conditions import not_null
from nutriweave.operators.combine import (
    as_list,
    discard_partitioning,
    combine_single_rows,
    union_by_name,
)
from nutriweave.runtime import collect_bounded, materialize
from nutriweave.specs import ColumnSpec, ForeignKey, TableSpec, TableProvider

# A shuffle partition is skewed if its row count exceeds this multiple of the mean.
_SKEW_FACTOR = 1.5


def violation_conditions(column: ColumnSpec) -> dict[str, str]:
    """Map each of the column's rules to a SQL condition that is true when the rule is violated."""
    name, rules = column.quoted, {}
    if column.required:
        rules["required"] = f"{name} IS NULL" + (
            f" OR {name} = ''" if column.is_text else ""
        )
    if column.max_length is not None:
        # Byte length needs no scan of the string and short-circuits the check for most values.
        limit = column.max_length
        rules["too_long"] = (
            f"octet_length({name}) > {limit} AND length({name}) > {limit}"
        )
    bounds = {"<": column.minimum, ">": column.maximum}
    range_checks = [
        f"{name} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    if range_checks:
        rules["out_of_range"] = " OR ".join(range_checks)
    return rules


def find_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value and violated rule, plus one per duplicate primary key.

    `row_key` is the value of the row's first column.
    """
    rules = [
        (c.name, *rule)
        for c in spec.columns
        for rule in violation_conditions(c).items()
    ]
    rules = rules or [("", "", "false")]
    rule_structs = ", ".join(
        f"('{name}', '{rule}', {condition})" for name, rule, condition in rules
    )
    violations = (
        df.filter(" OR ".join(condition for _, _, condition in rules))
        .selectExpr(spec.columns[0].quoted, f"inline(array({rule_structs}))")
        .toDF("row_key", "column_name", "violation", "broken")
        .filter("broken")
        .drop("broken")
    )
    if spec.key:
        duplicates = find_duplicate_keys(df, spec.key)
        violations = violations.union(
            duplicates.select(spec.key, F.lit(spec.key), F.lit("repeated"))
        )
    return violations.select(F.lit(spec.name).alias("table_name"), "*")


def find_duplicate_keys(
    df: DataFrame, keys: str | Sequence[str], value_col: str | None = None
) -> DataFrame:
    """Return the non-null keys that occur more than once, with their `row_cnt`.

    If `value_col` is given, `distinct_values` counts its distinct non-null values per key, which
    distinguishes exact duplicates from conflicting records.
    """
    keys = as_list(keys)
    row_cnt = F.count("*").alias("row_cnt")
    non_null_df = df.filter(not_null(*keys))
    if value_col is not None:
        duplicates = discard_partitioning(_find_duplicate_rows(non_null_df, keys), keys)
        return duplicates.groupBy(keys).agg(
            row_cnt, F.count_distinct(value_col).alias("distinct_values")
        )
    # Shuffle first: nearly all keys are unique, so map-side aggregation would buffer every key.
    rebalanced_df = non_null_df.select(keys).hint("rebalance", *keys)
    return (
        discard_partitioning(rebalanced_df, keys)
        .groupBy(keys)
        .agg(row_cnt)
        .filter("row_cnt > 1")
    )


def _find_duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return all rows with duplicate keys.

    A window needs only one shuffle, but cannot split a key across tasks. Rows in skewed partitions
    are therefore aggregated and joined instead, which lets Spark split a hot key.
    """

    def find_with_window(input_df: DataFrame) -> DataFrame:
        row_count = F.count("*").over(Window.partitionBy(keys))
        return (
            input_df.withColumn("_copies", row_count)
            .filter("_copies > 1")
            .drop("_copies")
        )

    def find_with_join(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            materialize(find_duplicate_keys(input_df, keys)), keys, "left_semi"
        )

    is_skewed = _in_skewed_partition(df, keys)
    if is_skewed is None:
        return find_with_window(df)
    return union_by_name(
        [find_with_window(df.filter(~is_skewed)), find_with_join(df.filter(is_skewed))]
    )


def _in_skewed_partition(df: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate for rows that `keys` hashes to a skewed partition, or None if no skew."""
    if any("collate" in dtype for _, dtype in df.select(keys).dtypes):
        # `hash` is not collation-aware, so any partition may be skewed.
        return F.lit(True)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_expr = F.pmod(F.hash(*keys), F.lit(num_partitions))
    sizes = dict(
        collect_bounded(
            df.groupBy(partition_expr).count(), num_partitions, "partitions"
        )
    )
    threshold = _SKEW_FACTOR * sum(sizes.values()) / num_partitions
    skewed_partitions = [
        partition_id for partition_id, size in sizes.items() if size > threshold
    ]
    return partition_expr.isin(skewed_partitions) if skewed_partitions else None


def find_missing_parents(tables: TableProvider, fk: ForeignKey) -> DataFrame:
    """Return each orphaned foreign key value, including null, as `missing_key` with its `row_cnt`.

    Child rows are aggregated by key first, so hot keys cannot skew the join.
    """
    parent_keys = tables[fk.parent].select(F.col(fk.parent_column).alias("missing_key"))
    return (
        tables[fk.child]
        .groupBy(F.col(fk.column).alias("missing_key"))
        .agg(F.count("*").alias("row_cnt"))
        .join(parent_keys, "missing_key", "left_anti")
    )


def orphan_keys(tables: TableProvider, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Union `find_missing_parents` across foreign keys, labelled by child table and column."""
    return union_by_name(
        find_missing_parents(tables, fk).select(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            "*",
        )
        for fk in foreign_keys
    )


def count_fk_orphans(
    tables: TableProvider, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return a single row of orphaned child row counts, with one column per foreign key."""
    orphan_count = F.coalesce(F.sum("row_cnt"), F.lit(0))
    return combine_single_rows(
        *[
            find_missing_parents(tables, fk).agg(orphan_count.alias(fk.label))
            for fk in foreign_keys
        ]
    )
