"""Join and union helpers that preserve parallelism when keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    union_df = union_by_name(dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def join_aggregated(
    df: DataFrame,
    aggregated_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a DataFrame aggregated by `keys`, allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning, which prevents the split.
    """
    return df.join(discard_partitioning(aggregated_df, keys), as_list(keys), how)


def discard_partitioning(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Prevent downstream operators from reusing the partitioning of `df` by `keys`.

    By default, Spark does not split a skewed join whose partitioning another operator shares.
    `greatest(key, key)` hides the partitioning from the planner without changing any values, and
    adds no cost to a broadcast join.
    """
    return df.withColumns({key: F.greatest(key, key) for key in as_list(keys)})


def semi_join(df: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`, which may contain duplicate keys."""
    return join_aggregated(df, other.select(keys).distinct(), keys, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`, including rows with a null key."""
    return join_aggregated(df, other.select(keys).distinct(), keys, "left_anti").select(
        df.columns
    )


def flag_key_match(
    df: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    flag_col: str,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean `flag_col` marking the rows whose keys occur in `other`, without join fan-out.

    Set `unique` to skip deduplication when `keys` is known to be the primary key of `other`.
    """
    other_keys = other.select(keys) if unique else other.select(keys).distinct()
    flagged_df = join_aggregated(df, other_keys.withColumn(flag_col, F.lit(True)), keys)
    return flagged_df.withColumn(flag_col, F.isnotnull(flag_col))
