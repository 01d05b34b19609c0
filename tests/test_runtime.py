"""Tests for scratch storage and concurrent job execution."""

from pathlib import Path

import pytest

from nutriweave.runtime import (
    clear_scratch,
    run_concurrently,
    delete_materialized,
    materialize,
)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_clear_scratch_removes_only_scratch_tables_from_checkpoint_dir(spark):
    scratch_files = [
        local_path(uri) for uri in materialize(spark.range(1)).inputFiles()
    ]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_files and all(
        local_path(checkpoint_dir) in path.parents for path in scratch_files
    )
    unrelated_df = spark.range(3).checkpoint()
    clear_scratch(spark)
    assert not any(path.exists() for path in scratch_files)
    assert unrelated_df.count() == 3


def test_only_materialized_dataframes_can_be_deleted(spark):
    deleted_df = materialize(spark.range(1))
    retained_df = materialize(spark.range(2))
    files = [local_path(uri) for uri in deleted_df.inputFiles()]
    delete_materialized(deleted_df)
    assert not any(path.exists() for path in files)
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(*retained_df.inputFiles()))
    assert retained_df.count() == 2


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark.range(n).count for n in (3, 1, 2)) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently([spark.range(1).count, lambda: 1 / 0])
