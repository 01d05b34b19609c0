"""Runtime utilities for scratch tables, function serialization and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from nutriweave.sources import filesystem

T = TypeVar("T")

_SCRATCH_NAME = f"nutriweave-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_path(spark: SparkSession, name: str | None = None) -> str:
    """Return a path under the session's checkpoint directory, accessible to all executors."""
    return f"{_get_process_scratch_root(spark)}/{name or uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only when no result still depends on them."""
    filesystem.remove(spark, _get_process_scratch_root(spark))


def _get_process_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="nutriweave-"))
        checkpoint_dir = context.getCheckpointDir()
    return filesystem.qualify(spark, f"{checkpoint_dir}/{_SCRATCH_NAME}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back to avoid recomputation.

    The table survives executor loss and gives later steps column pruning and accurate size
    statistics. Spark can then plan a broadcast join up front, instead of shuffling the other
    side while it waits for an aggregate's runtime size.
    """
    path = get_scratch_path(df.sparkSession)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[table] = path
    return table


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Call only after their last use."""
    for table in tables:
        filesystem.remove(table.sparkSession, _MATERIALIZED_PATHS.pop(table))


def materialize_and_measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named aggregate metrics during the same write."""
    observation = Observation()
    observed = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed), observation.get


def collect_bounded(df: DataFrame, limit: int, row_description: str) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {row_description}")
    return rows


def run_concurrently(jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs can use idle cores."""
    spark = SparkSession.active()
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def portable(function: T) -> T:
    """Register the function's module for pickling by value so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
