"""Incrementally update loaded tables from new source files and the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CHANGE, FACT, FOOD
from nutriweave.operators.changes import (
    delete_where,
    extend_dimension,
    insert_missing,
    upsert,
)
from nutriweave.operators.cleaning import empty_to_null
from nutriweave.operators.combine import flag_key_match
from nutriweave.operators.ranking import first_per_key
from nutriweave.plans.integration.views import MEASUREMENT_COLUMNS
from nutriweave.plans.loading.csv_tables import read_records
from nutriweave.plans.loading.store import (
    FILE_ORDER,
    get_latest_valid_records,
    refusals_of,
    get_rejected_records,
    valid,
)
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.landing import open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec

# A bulk load stores the fragments of an incorrectly parsed record under this id.
INVALID_FOOD_ID = 0

FOOD_ATTRIBUTES = FOOD.names[1:]
APPLICABLE_CHANGE = "fdc_id IS NOT NULL AND change_type IN ('upsert', 'delete')"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each food, by event time rather than arrival time."""
    latest_first = [F.desc_nulls_last("changed_at"), F.desc("change_id")]
    return first_per_key(changes.filter(APPLICABLE_CHANGE), "fdc_id", latest_first)


def repair_food_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Backfill a partial food load from the source files, and delete the `INVALID_FOOD_ID` row.

    Existing foods are left unchanged. Returns the repaired table, with `added` set on new rows.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    foods = warehouse[FOOD.name].select(FOOD.names)
    records = valid(_read_delivered_records(spark, landing_dir or data_dir, FOOD))
    backfilled = insert_missing(
        first_per_key(records, "fdc_id", FILE_ORDER), foods, "fdc_id"
    )
    num_after = warehouse.rewrite(
        FOOD.name, delete_where(backfilled, F.col("fdc_id") == INVALID_FOOD_ID)
    )
    repaired = warehouse[FOOD.name]
    num_before, num_added = run_concurrently(
        [foods.count, repaired.filter("added").count]
    )
    warehouse.publish(
        rows_before=num_before,
        rows_added=num_added,
        rows_deleted=num_before + num_added - num_after,
        rows_after=num_after,
    )
    return repaired


def merge_food_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's upserts and deletes into the food table without a full reload.

    Returns the merged table; `last_change_id` is null for foods unaffected by the feed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    foods = warehouse[FOOD.name].select(FOOD.names)
    change_feed = warehouse[CHANGE.name]
    changes = materialize(get_latest_changes(change_feed)).withColumnRenamed(
        "change_id", "last_change_id"
    )
    is_delete = F.col("change_type") == "delete"
    is_matched = F.col("loaded")
    merged = upsert(foods, changes, "fdc_id", is_delete).select(
        *FOOD.names, "last_change_id"
    )
    merge_counts = flag_key_match(changes, foods, "fdc_id", "loaded", unique=True).agg(
        F.count_if(~is_delete & ~is_matched).alias("rows_inserted"),
        F.count_if(~is_delete & is_matched).alias("rows_updated"),
        F.count_if(is_delete & is_matched).alias("rows_deleted"),
    )
    ignored_changes = delete_where(change_feed, F.expr(APPLICABLE_CHANGE))
    _, metrics, num_ignored = run_concurrently(
        [
            partial(warehouse.rewrite, FOOD.name, merged),
            merge_counts.first,
            ignored_changes.count,
        ]
    )
    warehouse.publish(**metrics.asDict(), changes_ignored=num_ignored)
    return warehouse[FOOD.name]


def foods_with_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an insert-only merge of the change feed into the food table."""
    warehouse = Warehouse(spark, data_dir)
    foods = warehouse[FOOD.name]
    upserts = get_latest_changes(warehouse[CHANGE.name]).filter(
        "change_type = 'upsert'"
    )
    return extend_dimension(
        foods, materialize(upserts.join(foods, "fdc_id", "left_anti")), FOOD
    )


def merge_delivered_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert new and updated facts from the source files, using the latest valid record per id.

    Returns every fact in the merged table, with its source `file_id`, if any.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    facts = warehouse[FACT.name].select(FACT.names)
    records = _read_delivered_records(spark, landing_dir or data_dir, FACT)
    # Materialize first so that a small batch is broadcast and the fact table is not shuffled.
    upserts = materialize(
        get_latest_valid_records(records, "id").select(*FACT.names, "file_id")
    )
    num_after, num_rejected, num_before, num_upserts = run_concurrently(
        [
            partial(warehouse.rewrite, FACT.name, upsert(facts, upserts, "id")),
            partial(
                warehouse.replace, refusals_of(FACT.name), get_rejected_records(records)
            ),
            facts.count,
            upserts.count,
        ]
    )
    num_inserts = num_after - num_before
    warehouse.publish(
        rows_inserted=num_inserts,
        rows_updated=num_upserts - num_inserts,
        rows_refused=num_rejected,
    )
    return warehouse[FACT.name].select("id", *MEASUREMENT_COLUMNS, "file_id")


def delivery_food_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Classify incoming foods as `new`, `changed` or `same` relative to the food table.

    `changed_columns` lists the columns that differ. New and changed records go to `food_delta`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    incoming = get_latest_valid_records(
        _read_delivered_records(spark, landing_dir or data_dir, FOOD), "fdc_id"
    )
    existing = empty_to_null(warehouse[FOOD.name]).select(
        "fdc_id", F.struct(FOOD_ATTRIBUTES).alias("loaded")
    )
    diff_exprs = [
        F.when(F.expr(f"NOT {name} <=> loaded.{name}"), name)
        for name in FOOD_ATTRIBUTES
    ]
    is_new = F.isnull("loaded")
    status = (
        F.when(is_new, "new")
        .when(F.col("changed_columns") != "", "changed")
        .otherwise("same")
    )
    diff = (
        incoming.join(existing, "fdc_id", "left")
        .withColumn(
            "changed_columns",
            F.when(is_new, "").otherwise(F.concat_ws(",", *diff_exprs)),
        )
        .select(*FOOD.names, status.alias("status"), "changed_columns")
    )
    status_columns = ["fdc_id", "status", "changed_columns"]
    num_in_delta, num_unchanged = warehouse.split(
        diff,
        diff.status != "same",
        {"food_delta": diff.columns, "food_unchanged": status_columns},
    )
    warehouse.publish(rows_in_delta=num_in_delta, rows_unchanged=num_unchanged)
    return (
        warehouse["food_delta"]
        .select(status_columns)
        .union(warehouse["food_unchanged"])
    )


def _read_delivered_records(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> DataFrame:
    return materialize(read_records(open_landing(spark, landing_dir), spec))
