"""Consume the food change feed, handling late, out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CHANGE
from nutriweave.functions.conditions import not_null
from nutriweave.functions.convert import to_utc_date
from nutriweave.operators.ranking import first_per_key
from nutriweave.plans.maintenance.merges import APPLICABLE_CHANGE, FOOD_ATTRIBUTES
from nutriweave.sources.warehouse import Warehouse
from nutriweave.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    compute_bucket,
    prune_to_batch_buckets,
)

FOOD_STATE_TABLE = "food_state"

_REPORT_KEY = ["change_day", "change_type"]


def stream_food_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest state of every changed food, including deleted foods.

    `food_state` has one row per food after every batch. It is bucketed by ID, and a batch rewrites
    only the affected buckets. Deletes leave a tombstone row with the change timestamp, so an older,
    late-arriving change cannot restore the food.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    runner = StreamRunner(warehouse, files_per_batch, interval)
    is_delete = F.col("change_type") == "delete"
    changes = runner.read(CHANGE).filter(APPLICABLE_CHANGE)
    state_updates = changes.select(
        "fdc_id",
        *[F.when(~is_delete, F.col(name)).alias(name) for name in FOOD_ATTRIBUTES],
        is_delete.alias("deleted"),
        F.col("change_id").alias("last_change_id"),
        "changed_at",
        compute_bucket("fdc_id").alias("bucket"),
    )

    def upsert_batch(batch: DataFrame) -> dict[str, int]:
        candidates = batch.unionByName(
            prune_to_batch_buckets(batch, warehouse[FOOD_STATE_TABLE])
        )
        latest_first = [F.desc_nulls_last("changed_at"), F.desc("last_change_id")]
        latest = first_per_key(candidates, "fdc_id", latest_first).hint(
            "rebalance", "bucket"
        )
        return {
            "rows_rewritten": warehouse.replace_sections(
                FOOD_STATE_TABLE, latest, "bucket"
            )
        }

    warehouse.declare(FOOD_STATE_TABLE, state_updates.schema)
    runner.publish_batches(state_updates, FOOD_STATE_TABLE, upsert_batch)
    return warehouse[FOOD_STATE_TABLE].drop("changed_at", "bucket")


def stream_daily_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Count total changes and those that arrived over 24 hours late, per UTC day and change type.

    Duplicate changes are counted once, and late changes are attributed to their event date.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    runner = StreamRunner(warehouse, files_per_batch, interval)
    is_late = F.expr(
        "unix_micros(received_at) - unix_micros(changed_at) > 24 * 3600 * 1000000L"
    )
    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    # It emits every change in the batch, so filter out those already seen in an earlier batch.
    new_changes = (
        runner.read(CHANGE)
        .filter(not_null("changed_at"))
        .withColumns({"change_day": to_utc_date("changed_at"), "late": is_late})
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("change_id", *_REPORT_KEY, "late")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def to_counts(changes: DataFrame) -> DataFrame:
        return changes.selectExpr(
            *_REPORT_KEY, "1 AS change_cnt", "int(late) AS late_cnt"
        )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("change_cnt", "late_cnt")]
        return counts.groupBy(_REPORT_KEY).agg(*sums)

    return runner.keep_totals(new_changes, "daily_changes", to_counts, aggregate_counts)
