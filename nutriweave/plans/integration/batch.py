"""Write the two outputs of the staged batch: fact rows and quarantined values.

Each output is tagged with the staging data and bridge table it was derived from, so a rerun can be
distinguished from a change of input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.catalog import FACT
from nutriweave.errors import require_equal
from nutriweave.operators.numbering import largest_id, sequence_ids
from nutriweave.plans.integration.views import (
    INTEGRATED_MARKER,
    MEASUREMENT_COLUMNS,
    QUARANTINE_TABLE,
    is_current,
    mark_current,
    get_stored_batch,
    get_unmatched_values,
)
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse


def append_batch(
    warehouse: Warehouse, facts: DataFrame, screened: bool = False
) -> dict:
    """Idempotently append the staged batch with gap-free ids and return the batch metadata.

    The expected row count is computed first, and the append fails if the inserted count differs.
    A `screened` batch excludes additional values beyond those with no match in the bridge table.
    """
    if batch := get_stored_batch(warehouse):
        return batch
    expected_count, rows_before, after_id, numbered_facts = run_concurrently(
        [
            facts.count,
            warehouse[FACT.name].count,
            partial(largest_id, warehouse[FACT.name]),
            partial(sequence_ids, facts, MEASUREMENT_COLUMNS),
        ]
    )
    inserted_count = warehouse.append(
        FACT.name, numbered_facts.withColumn("id", numbered_facts.id + after_id), FACT
    )
    require_equal("inserted facts", inserted_count, expected_count)
    return record_batch(warehouse, rows_before, after_id, inserted_count, screened)


def record_batch(
    warehouse: Warehouse,
    rows_before: int,
    after_id: int,
    row_count: int,
    screened: bool = False,
) -> dict:
    batch = {
        "rows_before": rows_before,
        "after_id": after_id,
        "rows": row_count,
        "screened": screened,
    }
    warehouse.mark(FACT.name, **{INTEGRATED_MARKER: batch})
    mark_current(warehouse, FACT.name)
    return batch


def read_batch_facts(warehouse: Warehouse, batch: dict) -> DataFrame:
    """Read the batch's rows from the fact table. The id range filter enables file skipping."""
    return (
        warehouse[FACT.name].filter(_in_batch(batch)).select("id", *MEASUREMENT_COLUMNS)
    )


def read_facts_excluding_batch(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, excluding the staged batch if it has already been inserted."""
    batch = get_stored_batch(warehouse)
    facts = warehouse[FACT.name]
    return facts.filter(~_in_batch(batch)) if batch else facts


def store_quarantine(warehouse: Warehouse, values: DataFrame | None = None) -> int:
    """Overwrite the quarantine table with `values`, which defaults to the unmatched values.

    Ids are assigned from 1 in arbitrary order. Returns the number of rows written.
    """
    values = get_unmatched_values(warehouse) if values is None else values
    row_count = warehouse.replace(QUARANTINE_TABLE, sequence_ids(values, order_by=[]))
    mark_current(warehouse, QUARANTINE_TABLE)
    return row_count


def refresh_quarantine(warehouse: Warehouse) -> None:
    """Rebuild an existing quarantine table if the staging data or bridge table has changed."""
    if QUARANTINE_TABLE in warehouse and not is_current(warehouse, QUARANTINE_TABLE):
        store_quarantine(warehouse)


@contextmanager
def changing_bridge_with_facts(warehouse: Warehouse) -> Iterator[None]:
    """Keep a batch marked as current across a consistent update to the bridge and fact tables.

    Screened batches are not kept current, because the update may change the screening results.
    """
    was_current = is_current(warehouse, FACT.name)
    yield
    if was_current and not warehouse.marks(FACT.name)[INTEGRATED_MARKER]["screened"]:
        mark_current(warehouse, FACT.name)
        refresh_quarantine(warehouse)


def _in_batch(batch: dict) -> Column:
    return F.col("id").between(batch["after_id"] + 1, batch["after_id"] + batch["rows"])
