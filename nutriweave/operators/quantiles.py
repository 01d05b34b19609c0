"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.functions.conditions import not_null
from nutriweave.functions.numbers import exact_ratio
from nutriweave.runtime import materialize

# Positions are 1-based. For an odd total, the lower and upper median positions are the same.
_CONTAINS_MEDIAN_SQL = "last >= (total + 1) div 2 AND last - count < total div 2 + 1"


def exact_median(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Compute a decimal column's `median` per key. Null values are ignored; null keys form a group.

    Values are bucketed by their signed square root. The first pass counts rows per bucket to find
    the one or two buckets containing the median; the second counts the values in those buckets.
    Only counts are shuffled, and window partition size is bounded by roughly the square root of
    the column's range.
    """
    dtype = df.schema[value_column].dataType
    unscaled_value = F.col(value_column).cast("double") * 10**dtype.scale
    bucket = (F.signum(unscaled_value) * F.sqrt(F.abs(unscaled_value))).cast("long")
    bucketed = (
        df.filter(not_null(value_column))
        .select(key, bucket, value_column)
        .toDF("key", "band", "value")
    )
    key_window = Window.partitionBy("key")
    median_buckets = materialize(
        bucketed.groupBy("key", "band")
        .count()
        .withColumn("last", F.sum("count").over(key_window.orderBy("band")))
        .withColumn("total", F.sum("count").over(key_window))
        .filter(_CONTAINS_MEDIAN_SQL)
        .selectExpr(
            "key AS middle_key",
            "band AS middle_band",
            "total",
            "last - count AS skipped",
        )
    )
    bucket_window = Window.partitionBy("key", "band").orderBy("value")
    return (
        bucketed.join(
            median_buckets, F.expr("key <=> middle_key AND band = middle_band")
        )
        .groupBy("key", "band", "total", "skipped", "value")
        .count()
        .withColumn("last", F.col("skipped") + F.sum("count").over(bucket_window))
        .filter(_CONTAINS_MEDIAN_SQL)
        .groupBy(F.col("key").alias(key))
        .agg(
            exact_ratio(F.min("value") + F.max("value"), F.lit(2), dtype).alias(
                "median"
            )
        )
    )
