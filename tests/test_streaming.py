"""Tests that streams match batch results regardless of micro-batching, input order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nutriweave import Warehouse
from nutriweave.catalog import FACT
from nutriweave.errors import IntegrityError, MissingTableError
from nutriweave.sql_equivalents import load_equivalent_sql
from nutriweave.streaming import runner
from nutriweave.streaming.change_feed import stream_daily_changes, stream_food_upserts
from nutriweave.streaming.fact_files import stream_fact_files
from nutriweave.streaming.staged_values import (
    stream_integrate_values,
    stream_match_rate,
)
from tests.support.deliveries import csv_bytes, write_landing
from tests.support.sessions import configured
from tests.support.tables import (
    to_arrow_table,
    assert_rows,
    assert_same_table,
    read_table,
    run_sql,
)


def stop_after_next_release(patch):
    """Inject a worst-case failure: after the batch is published but before Spark commits it."""
    original_publish = Warehouse.publish

    def publish_then_fail(warehouse, **report):
        original_publish(warehouse, **report)
        raise InterruptedError

    patch.setattr(Warehouse, "publish", publish_then_fail)


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_integrate_values, "flavval"),
        (stream_match_rate, "flavval"),
        (stream_food_upserts, "food_changes"),
        (stream_daily_changes, "food_changes"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dirs, tmp_path, out_dir, monkeypatch, job, table
):
    monkeypatch.setattr(runner, "FOLDERS_PER_MERGE", 2)
    rows = read_table(data_dirs["awkward"], table)
    Random(4).shuffle(rows)
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    bridge_file = "survey_fndds_food.parquet"
    pq.write_table(
        pq.read_table(f"{data_dirs['awkward']}/{bridge_file}"), tmp_path / bridge_file
    )

    def write_parts_and_run(*parts):
        for part in parts:
            pq.write_table(
                to_arrow_table(table, rows[part::4]), source_dir / f"{part}.parquet"
            )
        return job(spark, str(tmp_path), out_dir, files_per_batch=1)

    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            stop_after_next_release(patch)
            write_parts_and_run(0, 1)
        write_parts_and_run()
        result_df = write_parts_and_run(2, 3)
    assert_same_table(
        result_df.toArrow(), run_sql(data_dirs["awkward"], load_equivalent_sql(job))
    )


def test_stream_appends_only_new_fact_versions_regardless_of_file_age(
    spark, tmp_path, out_dir
):
    def make_fact_file(*facts):
        return "food_nutrient.csv", csv_bytes(
            [FACT.names, *[[*f, *[None] * 9] for f in facts]]
        )

    landing_dir = tmp_path / "landing zone"
    initial_file = make_fact_file(
        (1, 5, 1003, "2.5"), (2, 5, 1004, None), (3, 5, 1005, "much")
    )
    write_landing(landing_dir / "monday", [initial_file, ("food.csv", b"not,read\n")])
    assert stream_fact_files(spark, str(landing_dir), out_dir).count() == 2
    write_landing(
        landing_dir / "tuesday",
        [initial_file, make_fact_file((1, 5, 1003, "2.50"), (1, 5, 1003, "3"))],
    )
    for path in (landing_dir / "tuesday").rglob("*.csv"):
        os.utime(path, (1e9, 1e9))
    versions_df = stream_fact_files(spark, str(landing_dir), out_dir)
    assert_rows(versions_df, [(1, 5, 1003, 2.5), (1, 5, 1003, 3), (2, 5, 1004, None)])
    rejected_df = Warehouse(spark, out_dir)["refused_fact_versions"]
    assert_rows(
        rejected_df.select("position", "reason"), [(3, "amount: malformed")] * 2
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, data_dirs, out_dir):
    data_dir = data_dirs["awkward"]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_food_upserts, spark, data_dir, out_dir, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        assert not future.done()
        query.stop()
    expected = run_sql(data_dir, load_equivalent_sql(stream_food_upserts))
    assert_same_table(future.result().toArrow(), expected)


def test_stream_reads_appends_and_fails_when_source_table_is_replaced(
    spark, data_dirs, tmp_path, out_dir
):
    warehouse = Warehouse(spark, data_dirs["awkward"], str(tmp_path / "built, once"))
    values_df = warehouse["flavval"]
    source_dir = warehouse.out_dir
    warehouse.publish_table("flavval", values_df.filter("food_code <=> 7"))
    stream_match_rate(spark, source_dir, out_dir)
    warehouse.publish(
        rows_added=warehouse.append("flavval", values_df.filter("NOT food_code <=> 7"))
    )
    expected = run_sql(data_dirs["awkward"], load_equivalent_sql(stream_match_rate))
    assert_same_table(stream_match_rate(spark, source_dir, out_dir).toArrow(), expected)
    warehouse.publish_table("flavval", values_df)
    with pytest.raises(IntegrityError, match="was replaced"):
        stream_match_rate(spark, source_dir, out_dir)


def test_stream_fails_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        stream_food_upserts(spark, str(tmp_path))


def test_state_has_one_row_per_food_and_reuses_unchanged_buckets(
    spark, tmp_path, out_dir
):
    def apply_changes(batch_name, changes):
        pq.write_table(
            to_arrow_table("food_changes", changes), feed_dir / f"{batch_name}.parquet"
        )
        stream_food_upserts(spark, str(tmp_path), out_dir)
        warehouse = Warehouse(spark, out_dir)
        state_df = warehouse["food_state"].select("fdc_id", "deleted", "last_change_id")
        return state_df, set(warehouse.stored("food_state").folders)

    feed_dir = tmp_path / "food_changes.parquet"
    feed_dir.mkdir()
    _, dirs_before = apply_changes(
        "a", [(2, 1, "upsert"), (5, 2, "delete"), (3, 900_000, "upsert")]
    )
    state_df, dirs_after = apply_changes("b", [(6, 1, "delete"), (4, 2, "upsert")])
    assert_rows(state_df, [(1, True, 6), (2, True, 5), (900_000, False, 3)])
    assert (
        len(dirs_before) == len(dirs_after) == 2 and len(dirs_before & dirs_after) == 1
    )
