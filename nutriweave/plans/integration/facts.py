"""Map staged values to foods through the bridge table and append them to the fact table.

An append writes only the new facts: the table's existing files are shared, not copied.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nutriweave.catalog import BRIDGE, COMPOUND, FACT, FOOD, STAGED
from nutriweave.errors import IntegrityError, require_equal
from nutriweave.operators.changes import replace_batch
from nutriweave.operators.combine import flag_key_match, join_aggregated
from nutriweave.operators.constraints import find_duplicate_keys
from nutriweave.operators.reconcile import resolve_unique_targets
from nutriweave.plans.integration.batch import (
    append_batch,
    read_batch_facts,
    record_batch,
    refresh_quarantine,
    store_quarantine,
)
from nutriweave.plans.integration.views import (
    FACT_KEY,
    MEASUREMENT_COLUMNS,
    QUARANTINE_TABLE,
    STAGED_KEY,
    to_fact_rows,
    flavonoids,
    get_pending_facts,
    get_staged_values,
    get_stored_batch,
)
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.warehouse import Warehouse

OUTCOMES_TABLE = "integration_outcomes"


def integrate_flavonoid_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one fact per staged value and matching bridge row, and return the new facts.

    Rows are not validated; use `integration_gate` or `integrate_with_reasons` for that. Ids
    continue from the current maximum, ordered by food, nutrient and amount. Retries are idempotent.
    Fails if the staging or bridge table has changed since the append; use `rerun_integration` then.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    already_integrated = get_stored_batch(warehouse) is not None
    batch = append_batch(warehouse, get_pending_facts(warehouse))
    refresh_quarantine(warehouse)
    warehouse.publish(
        rows_inserted=0 if already_integrated else batch["rows"],
        rows_in_batch=batch["rows"],
    )
    return read_batch_facts(warehouse, batch)


def rerun_integration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace all flavonoid facts, including those from interrupted runs, with the staged batch.

    Only values for known flavonoids are inserted, so a later rerun can find and replace them all.
    Returns the full fact table, which is identical across reruns, including ids.
    An existing quarantine table is refreshed in the same release.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    facts = warehouse[FACT.name]
    flavonoid_ids = flavonoids(warehouse).select("nutrient_id")
    replacement = replace_batch(
        facts, get_pending_facts(warehouse), flavonoid_ids, MEASUREMENT_COLUMNS
    )
    rows_added = warehouse.rewrite(FACT.name, replacement.table) - replacement.rows_kept
    record_batch(warehouse, replacement.rows_kept, replacement.after_id, rows_added)
    if QUARANTINE_TABLE in warehouse:
        store_quarantine(warehouse)
    warehouse.publish(rows_removed=replacement.rows_removed, rows_added=rows_added)
    return warehouse[FACT.name].select("id", *MEASUREMENT_COLUMNS)


def integrate_with_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Integrate valid staged values and quarantine the rest, each with its rejection reason.

    Returns every staged row with its `outcome`: `integrated`, or the first of `missing_key`,
    `no_match`, `ambiguous_code`, `unknown_food`, `unknown_compound`, `repeated_pair` and
    `already_present` that applies. The fact and quarantine tables are published together.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if (batch := get_stored_batch(warehouse)) is None:
        staged = get_staged_values(warehouse)
        warehouse.replace(OUTCOMES_TABLE, _classify_outcomes(warehouse))
        outcomes = warehouse[OUTCOMES_TABLE]
        is_valid = outcomes.outcome == "integrated"
        rejected = (
            outcomes.filter(~is_valid)
            .drop("fdc_id")
            .withColumnRenamed("outcome", "unmatch_reason")
        )
        batch, quarantined_count, staged_count = run_concurrently(
            [
                lambda: append_batch(
                    warehouse, to_fact_rows(outcomes.filter(is_valid)), screened=True
                ),
                lambda: store_quarantine(warehouse, rejected),
                staged.count,
            ]
        )
        require_equal(
            "integrated and quarantined rows",
            batch["rows"] + quarantined_count,
            staged_count,
        )
        warehouse.publish(
            rows_integrated=batch["rows"], rows_quarantined=quarantined_count
        )
    elif not batch["screened"]:
        raise IntegrityError(
            "the staged values were already integrated without screening"
        )
    return warehouse[OUTCOMES_TABLE].select(
        *STAGED_KEY, "nutrient_value", "fdc_id", "outcome"
    )


def _classify_outcomes(tables: Warehouse) -> DataFrame:
    staged = get_staged_values(tables)
    compounds = tables[COMPOUND.name]
    targets = resolve_unique_targets(tables[BRIDGE.name], "food_code", "fdc_id")
    fact_keys = tables[FACT.name].select(FACT_KEY).toDF("fdc_id", "nutrient_code")
    # Violations are rare: materialize them so they are broadcast and staged rows are not shuffled.
    violations = [
        find_duplicate_keys(staged, STAGED_KEY),
        fact_keys.join(compounds, "nutrient_code", "left_semi")
        .groupBy(fact_keys.columns)
        .count(),
    ]
    duplicate_keys, existing_keys = run_concurrently(
        partial(materialize, df) for df in violations
    )
    food_lookup = flag_key_match(
        targets, tables[FOOD.name], "fdc_id", "known_food", unique=True
    )
    flagged_values = flag_key_match(
        staged, compounds, "nutrient_code", "known_compound", unique=True
    )
    return (
        join_aggregated(flagged_values, food_lookup, "food_code")
        .join(
            duplicate_keys.withColumnRenamed("row_cnt", "repeats"), STAGED_KEY, "left"
        )
        .join(
            existing_keys.withColumnRenamed("count", "stored_rows"),
            fact_keys.columns,
            "left",
        )
        .selectExpr(
            *STAGED.names,
            "fdc_id",
            """CASE WHEN food_code IS NULL OR nutrient_code IS NULL THEN 'missing_key'
                    WHEN ambiguous IS NULL THEN 'no_match'
                    WHEN ambiguous THEN 'ambiguous_code'
                    WHEN NOT known_food THEN 'unknown_food'
                    WHEN NOT known_compound THEN 'unknown_compound'
                    WHEN repeats > 1 THEN 'repeated_pair'
                    WHEN stored_rows > 0 THEN 'already_present'
                    ELSE 'integrated' END AS outcome""",
        )
    )
