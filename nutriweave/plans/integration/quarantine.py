"""Quarantine staged values with no match in the bridge table, and verify that no rows were lost."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nutriweave.catalog import STAGED
from nutriweave.operators.combine import combine_single_rows
from nutriweave.operators.profiling import distinct_counts, measure_summary
from nutriweave.operators.reconcile import reconcile_row_counts
from nutriweave.plans.integration.batch import read_batch_facts, store_quarantine
from nutriweave.plans.integration.views import (
    QUARANTINE_TABLE,
    STAGED_KEY,
    is_current,
    get_pending_facts,
    get_stored_batch,
)
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse

MATCHED_TABLE = "matched_flavonoid"


def quarantine_unmatched_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine staged values whose food code is null or not in the bridge, with the reason.

    An up-to-date quarantine table is left unchanged. Fails if the stored facts were built from a
    different version of the staging or bridge table, as values could then end up in neither output.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    get_stored_batch(warehouse)
    rows_inserted = (
        0 if is_current(warehouse, QUARANTINE_TABLE) else store_quarantine(warehouse)
    )
    warehouse.publish(rows_inserted=rows_inserted)
    return warehouse[QUARANTINE_TABLE]


def quarantine_postcheck(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile stored matched and quarantined rows against staging, and profile the quarantine.

    Both outputs are counted as earlier jobs wrote them, with matched rows read from the fact table.
    A missing output is written first, with matched rows going to `matched_flavonoid`. `delta` is
    negative if rows were lost and positive if duplicate bridge codes caused join fan-out.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    batch = get_stored_batch(warehouse)
    pending_writes = []
    if not batch:
        pending_writes.append(
            partial(warehouse.replace, MATCHED_TABLE, get_pending_facts(warehouse))
        )
    if not is_current(warehouse, QUARANTINE_TABLE):
        pending_writes.append(partial(store_quarantine, warehouse))
    run_concurrently(pending_writes)
    matched = read_batch_facts(warehouse, batch) if batch else warehouse[MATCHED_TABLE]
    quarantine = warehouse[QUARANTINE_TABLE]
    result = combine_single_rows(
        reconcile_row_counts(warehouse[STAGED.name], matched, quarantine),
        distinct_counts(quarantine, STAGED_KEY).toDF("codes", "compounds"),
        measure_summary(quarantine, "nutrient_value", "value"),
    )
    return warehouse.publish_table("quarantine_postcheck", result)
