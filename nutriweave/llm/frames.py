"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.operators.combine import join_aggregated

BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, fields)
    columns = {
        field: F.col(struct_col)[field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(struct_col)


def join_with_size_hint(
    rows: DataFrame, summary: DataFrame, count: int, key: str, how: str
) -> DataFrame:
    """Join `rows` to `summary`, a table of `count` narrow, fixed-width rows with unique keys.

    Up to `BROADCAST_ROWS` rows, `summary` is broadcast to avoid shuffling the texts in `rows`.
    Larger tables use a shuffle join that allows skewed keys to be split.
    """
    if count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(summary), key, how)
    return join_aggregated(rows, summary, key, how)
