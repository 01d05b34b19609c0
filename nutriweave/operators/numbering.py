"""Deterministic, gap-free id generation without shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.functions.numbers import long_array
from nutriweave.runtime import collect_bounded, materialize

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_INDEX_BITS = 33
_MAX_PARTITIONS = 1_000_000


def sequence_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str = "id",
    after: int = 0,
) -> DataFrame:
    """Prepend a column of sequential ids in the given order, starting at `after + 1`.

    Rows are range-sorted once and materialized, and each partition's ids are offset by the total
    row count of the preceding partitions. Ties are broken by source partition id, which spreads
    even a heavily skewed sort key across many tasks. If `order_by` is empty, rows are numbered in
    their current partitions, without a shuffle.
    """
    ordered = df
    if order_by:
        ordered = df.withColumn("_origin", F.spark_partition_id()).orderBy(
            *order_by, "_origin"
        )
    indexed = materialize(
        ordered.select(F.monotonically_increasing_id().alias("_slot"), *df.columns)
    )
    partition_id = F.shiftright("_slot", _INDEX_BITS).cast("int")
    partition_sizes = dict(
        collect_bounded(
            indexed.groupBy(partition_id).count(), _MAX_PARTITIONS, "partitions"
        )
    )
    offsets, next_id = [], after + 1
    for partition_index in range(max(partition_sizes, default=0) + 1):
        offsets.append(next_id - (partition_index << _INDEX_BITS))
        next_id += partition_sizes.get(partition_index, 0)
    offset = F.get(long_array(offsets), partition_id)
    return indexed.select((F.col("_slot") + offset).alias(id_column), *df.columns)


def largest_id(df: DataFrame, id_column: str = "id") -> int:
    """Return the maximum id, or 0 if the table is empty."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def assign_sequential_ids(
    incoming: DataFrame,
    existing: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str = "id",
) -> DataFrame:
    """Assign gap-free ids to `incoming`, starting after the maximum id in `existing`."""
    return sequence_ids(
        incoming, order_by, id_column, after=largest_id(existing, id_column)
    )
