"""Dry runs of individual integration steps. Each returns its result without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, DICTIONARY, FACT, STAGED
from nutriweave.errors import IntegrityError
from nutriweave.operators.changes import extend_dimension
from nutriweave.operators.cleaning import project_with_defaults
from nutriweave.operators.combine import flag_key_match
from nutriweave.operators.numbering import (
    largest_id,
    assign_sequential_ids,
    sequence_ids,
)
from nutriweave.operators.profiling import insert_audit, measure_summary
from nutriweave.operators.reconcile import (
    reconcile_row_counts,
    count_key_conflicts,
    match_coverage,
)
from nutriweave.plans.integration import views
from nutriweave.plans.integration.batch import (
    read_batch_facts,
    read_facts_excluding_batch,
)
from nutriweave.sources.warehouse import Warehouse


def numbered_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic ids to the staged values, starting at 1 and ordered by all columns."""
    return sequence_ids(
        views.get_staged_values(Warehouse(spark, data_dir)), STAGED.names
    )


def compound_dictionary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview staged compounds as flavonoid dictionary rows (default unit mg, blank class null)."""
    return views.compounds_as_nutrients(Warehouse(spark, data_dir))


def dictionary_with_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the dictionary with all staged compounds added, or unchanged if any id conflicts."""
    tables = Warehouse(spark, data_dir)
    dictionary = views.get_stored_dictionary(tables)
    try:
        return extend_dimension(
            dictionary, views.compounds_as_nutrients(tables), DICTIONARY
        )
    except IntegrityError:
        return dictionary


def translated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts produced by joining the staged values to the bridge table."""
    return views.get_pending_facts(Warehouse(spark, data_dir))


def numbered_pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending facts with the ids they would be assigned."""
    tables = Warehouse(spark, data_dir)
    return assign_sequential_ids(
        views.get_pending_facts(tables), tables[FACT.name], views.MEASUREMENT_COLUMNS
    )


def pending_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the matched staged values in the full fact table schema, before ids are assigned."""
    pending = views.get_pending_facts(Warehouse(spark, data_dir))
    return project_with_defaults(
        pending, {name: name for name in views.MEASUREMENT_COLUMNS}, FACT
    )


def fact_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact table's total and flavonoid row counts before and after the insert."""
    tables = Warehouse(spark, data_dir)
    before = read_facts_excluding_batch(tables).select("id", *views.MEASUREMENT_COLUMNS)
    max_id = largest_id(before)
    flavonoids = views.flavonoids(tables)
    after = before.union(
        sequence_ids(views.get_pending_facts(tables), order_by=[], after=max_id)
    )
    snapshots = [
        flag_key_match(df, flavonoids, "nutrient_id", "flagged")
        for df in (before, after)
    ]
    return insert_audit(*snapshots, "id", F.col("flagged"), is_new=F.col("id") > max_id)


def untranslated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged values that would be quarantined."""
    return views.get_unmatched_values(Warehouse(spark, data_dir))


def staged_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values with and without a match in the bridge table."""
    tables = Warehouse(spark, data_dir)
    return match_coverage(tables[STAGED.name], tables[BRIDGE.name], "food_code")


def pending_conflict_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending facts whose (food, nutrient) key already exists in the fact table."""
    tables = Warehouse(spark, data_dir)
    conflict_candidates = views.filter_to_staged_compounds(tables, tables[FACT.name])
    return count_key_conflicts(
        views.get_pending_facts(tables), conflict_candidates, views.FACT_KEY
    )


def pending_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amounts of the pending facts."""
    return measure_summary(
        views.get_pending_facts(Warehouse(spark, data_dir)), "amount", "amount"
    )


def staged_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged row count against the batch's facts plus the unmatched values.

    Uses the stored rows for either output if it has already been written.
    """
    tables = Warehouse(spark, data_dir)
    batch = views.get_stored_batch(tables)
    matched = (
        read_batch_facts(tables, batch) if batch else views.get_pending_facts(tables)
    )
    return reconcile_row_counts(tables[STAGED.name], matched, views.quarantine(tables))
