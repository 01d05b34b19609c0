"""Cascade deletes and key updates from foods and nutrients to the rows that reference them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import (
    CHANGE,
    FOOD,
    FOREIGN_KEYS,
    INPUT_TABLES,
    NUTRIENT,
    NUTRIENT_CHANGE,
)
from nutriweave.operators.changes import cascade_delete, cascade_update, get_key_columns
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.integration.batch import changing_bridge_with_facts
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec

RENUMBER_DECISIONS_TABLE = "decided_renumberings"


def delete_with_children(
    warehouse: Warehouse, parent: TableSpec, keys: DataFrame
) -> None:
    """Cascade-delete foods or nutrients by key, and publish all affected tables together."""
    updated_tables = cascade_delete(warehouse, parent, FOREIGN_KEYS, keys)

    def apply_deletes(name: str) -> int:
        return warehouse[name].count() - warehouse.rewrite(name, updated_tables[name])

    with changing_bridge_with_facts(warehouse):
        deleted_counts = run_concurrently(
            partial(apply_deletes, name) for name in updated_tables
        )
    warehouse.publish(rows_deleted=dict(zip(updated_tables, deleted_counts)))


def renumber_with_children(
    warehouse: Warehouse, parent: TableSpec, requests: DataFrame
) -> None:
    """Update food or nutrient keys from `old_key` to `new_key`, and publish all tables together.

    `renumbered_<parent>` holds the requests accepted in this run. Rejected requests are appended
    to `refused_renumbering`.
    """
    updated_tables, validated = cascade_update(
        warehouse, parent, FOREIGN_KEYS, requests
    )
    targets = {
        f"renumbered_{parent.name}": ["old_key", "new_key"],
        "refused_renumbering": ["old_key", "new_key", "reason"],
    }
    log_task = partial(
        warehouse.split, validated, F.isnull("reason"), targets, append_rest=True
    )
    rewrite_tasks = [
        partial(warehouse.rewrite, name, df) for name, df in updated_tables.items()
    ]
    with changing_bridge_with_facts(warehouse):
        (num_accepted, num_rejected), *_ = run_concurrently([log_task, *rewrite_tasks])
    warehouse.publish(requests_accepted=num_accepted, requests_refused=num_rejected)


def cascade_delete_foods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply food deletes from the change feed, cascading to the detail and fact tables.

    Returns the `table_name`, `row_key` and `fdc_id` of every remaining row of the five tables.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    keys_to_delete = (
        warehouse[CHANGE.name].filter("change_type = 'delete'").select("fdc_id")
    )
    delete_with_children(warehouse, FOOD, keys_to_delete)
    return union_by_name(
        _get_row_keys(warehouse, name) for name in get_key_columns(FOOD, FOREIGN_KEYS)
    )


def cascade_delete_nutrients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply deletes from the nutrient change feed, cascading to the fact table.

    Returns the `table_name`, `row_key` and `nutrient_id` of every remaining row of both tables.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    change_feed = warehouse[NUTRIENT_CHANGE.name]
    keys_to_delete = change_feed.filter("change_type = 'delete'").select("nutrient_id")
    delete_with_children(warehouse, NUTRIENT, keys_to_delete)
    return union_by_name(
        warehouse[name]
        .select(F.lit(name), "id", key)
        .toDF("table_name", "row_key", "nutrient_id")
        for name, key in get_key_columns(NUTRIENT, FOREIGN_KEYS).items()
    )


def cascade_renumber_foods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each food's latest key update from the change feed to all tables, rejecting collisions.

    Returns every row of the five tables, with its pre-update `row_key` and post-update `fdc_id`.
    Each request is processed only once. Key updates free up ids, so reprocessing after new changes
    arrive could accept a previously rejected request and assign one food's old id to another.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    requests = warehouse[CHANGE.name].filter(
        "change_type = 'renumber' AND new_fdc_id IS NOT NULL"
    )
    has_previous_run = RENUMBER_DECISIONS_TABLE in warehouse
    if has_previous_run:
        requests = requests.join(
            warehouse[RENUMBER_DECISIONS_TABLE], "change_id", "left_anti"
        )
    requests = materialize(
        requests.select("change_id", "fdc_id", "new_fdc_id").distinct()
    )
    if not (has_previous_run and requests.isEmpty()):
        warehouse.append(RENUMBER_DECISIONS_TABLE, requests)
        latest_requests = requests.groupBy("fdc_id").agg(
            F.max_by("new_fdc_id", "change_id")
        )
        renumber_with_children(
            warehouse, FOOD, latest_requests.toDF("old_key", "new_key")
        )
    key_mapping = warehouse[f"renumbered_{FOOD.name}"].toDF("former_id", "fdc_id")

    def get_previous_row_keys(name: str) -> DataFrame:
        rows = _get_row_keys(warehouse, name)
        if INPUT_TABLES[name].key != "fdc_id":
            return rows
        row_key = F.coalesce("former_id", "row_key").alias("row_key")
        return rows.join(key_mapping, "fdc_id", "left").select(
            "table_name", row_key, "fdc_id"
        )

    return union_by_name(
        get_previous_row_keys(name) for name in get_key_columns(FOOD, FOREIGN_KEYS)
    )


def _get_row_keys(warehouse: Warehouse, name: str) -> DataFrame:
    rows = warehouse[name].select(F.lit(name), INPUT_TABLES[name].key, "fdc_id")
    return rows.toDF("table_name", "row_key", "fdc_id")
