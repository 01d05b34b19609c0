"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.functions.numbers import integer_divide
from nutriweave.llm.frames import let
from nutriweave.operators.numbering import sequence_ids

FEISTEL_STEPS = 8


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `shard` (0 to `num_shards - 1`) and `slot` (position in the shard, contiguous from 0).

    Rows are numbered in `order_by` order, and the permuted numbers are assigned round-robin, so
    shard row counts differ by at most one. The result depends on the rows and the seed, not on
    the input partitioning. Duplicate texts are distributed like any other rows.

    Every row gets a unique position. Nulls sort first, and ties on `order_by` are broken
    arbitrarily, so include enough columns to distinguish different rows. Empty input gives an
    empty result. Existing `shard` and `slot` columns are overwritten; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = {f"key_{index}": column for index, column in enumerate(order_by)}
    keyed = df.select(
        *[F.col(column).alias(key) for key, column in sort_keys.items()],
        F.struct("*").alias("row"),
    )
    numbered = sequence_ids(keyed, list(sort_keys), "number", after=-1)
    position = shuffled_position(F.col("number"), numbered.count(), seed)
    sharded_row = (
        F.col("row")
        .withField("shard", (F.col("position") % num_shards).cast("int"))
        .withField("slot", integer_divide(F.col("position"), num_shards))
    )
    return (
        numbered.withColumn("position", position)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def shuffled_position(index: Column, count: int, seed: int) -> Column:
    """Map `index` to its position in a seeded permutation of the integers from 0 to `count - 1`.

    The Feistel network permutes two-digit numbers in the smallest radix whose square is at least
    `count`. Out-of-range results are cycle-walked back into range. Both the length of a walk and
    the number of values that need one are bounded by `radix * radix - count`.
    """
    radix = F.lit(isqrt(max(count - 1, 0)) + 1).cast("long")

    def apply_round(value: Column, round_number: Column) -> Column:
        high = integer_divide(value, radix)
        low = value % radix
        return (
            low * radix
            + (high + F.pmod(F.xxhash64(F.lit(seed), round_number, low), radix)) % radix
        )

    def permute(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_STEPS)), value, apply_round
        )

    def cycle_walk(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), radix * radix - count),
            start,
            lambda value, _: F.when(value < count, value).otherwise(permute(value)),
        )

    permuted = permute(index.cast("long"))
    return let(
        permuted,
        lambda value: F.when(value < count, value).otherwise(cycle_walk(value)),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to `path`, which must not already exist.

    Multiple tasks write each shard. Reading its files in name order yields rows in `slot` order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
