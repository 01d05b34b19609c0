"""Row predicates and conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def sum_where(column: str, condition: Column | bool = True) -> Column:
    """Sum pre-aggregated counts over rows matching `condition`, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(F.lit(condition), F.col(column))))
