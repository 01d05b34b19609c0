"""Top-k and ranking operators. The added `place` column is a 1-based rank without gaps or ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.operators.combine import as_list, union_by_name
from nutriweave.operators.numbering import sequence_ids
from nutriweave.runtime import materialize

Order = Sequence[Column | str]

GROUP_ROWS_PER_TASK = 50_000


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: str | Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group.

    For a small `k`, Spark keeps only `k` rows per group and task before the shuffle, so skewed
    groups cost no more than others. A larger `k` falls back to `rank_within`.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    rank_fn = _rank_in_one_task if k <= group_limit_threshold else rank_within
    return rank_fn(df, keys, order_by).filter(F.col("place") <= k)


def first_per_key(
    df: DataFrame, keys: str | Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def rank_all(
    df: DataFrame, order_by: Order, rows_per_task: int = GROUP_ROWS_PER_TASK
) -> DataFrame:
    """Rank rows globally, using a single task only if there are at most `rows_per_task` rows."""
    if df.count() <= rows_per_task:
        return df.select(
            F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
        )
    return sequence_ids(df, order_by, "place").withColumn(
        "place", F.col("place").cast("int")
    )


def rank_within(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Order,
    rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Rank all rows within their group.

    A window processes each group in a single task, so group sizes are checked for skew first.
    Groups with more than `rows_per_task` rows are instead numbered consecutively by a range sort,
    and each group's offset is subtracted to get the rank.
    """
    keyed = df.withColumn("_group", F.struct(as_list(keys)))
    large_group_sizes = (
        keyed.groupBy("_group").count().filter(F.col("count") > rows_per_task)
    )
    if large_group_sizes.isEmpty():
        return _rank_in_one_task(df, keys, order_by)
    offset = F.sum("count").over(Window.orderBy("_group")) - F.col("count")
    large_groups = materialize(
        large_group_sizes.select("_group", offset.alias("_before"))
    )
    large_group_rows = sequence_ids(
        keyed.join(large_groups, "_group"), ["_before", *order_by], "_number"
    )
    small_group_rows = _rank_in_one_task(
        keyed.join(large_groups, "_group", "left_anti"), keys, order_by
    )
    ranked = union_by_name(
        [
            small_group_rows,
            large_group_rows.withColumn("place", F.expr("int(_number - _before)")),
        ]
    )
    return ranked.select(*df.columns, "place")


def _rank_in_one_task(
    df: DataFrame, keys: str | Sequence[str], order_by: Order
) -> DataFrame:
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    )
