"""Post-integration views of the tables, computed on the fly if integration has not run yet.

Reports read these views, so they return the same results before and after the batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.catalog import (
    AMOUNT,
    BRIDGE,
    COMPOUND,
    DICTIONARY,
    FACT,
    NUTRIENT,
    STAGED,
    UNMATCHED,
)
from nutriweave.errors import IntegrityError
from nutriweave.functions.conditions import not_null
from nutriweave.operators.cleaning import fill_defaults, project_with_defaults
from nutriweave.operators.combine import discard_partitioning
from nutriweave.operators.reconcile import (
    bridge_join,
    key_coverage,
    quarantine_unmatched,
)
from nutriweave.runtime import collect_bounded, materialize
from nutriweave.sources.warehouse import Warehouse

QUARANTINE_TABLE = UNMATCHED.name
# Quarantine reason for a food code that is missing from the current FNDDS version.
UNMATCH_REASON = "No matching food_code in survey_fndds_food (version mismatch)"
DEFAULT_UNIT = "mg"
MAX_DICTIONARY_ENTRIES = 20_000

FACT_KEY = ["fdc_id", "nutrient_id"]
MEASUREMENT_COLUMNS = [*FACT_KEY, "amount"]
STAGED_KEY = ["food_code", "nutrient_code"]

# Metadata key under which the fact table records its integrated batch.
INTEGRATED_MARKER = "integrated"


def mark_current(tables: Warehouse, table_name: str) -> None:
    """Mark a table as up to date by recording the current staging and bridge fingerprints."""
    tables.mark(table_name, made_from=_get_input_fingerprints(tables))


def is_current(tables: Warehouse, table_name: str) -> bool:
    """Return whether a table is marked as built from the current staging and bridge tables."""
    stored_fingerprints = tables.marks(table_name).get("made_from")
    return (
        stored_fingerprints is not None
        and stored_fingerprints == _get_input_fingerprints(tables)
    )


def _get_input_fingerprints(tables: Warehouse) -> dict[str, list[str]]:
    return {spec.name: tables.fingerprint(spec.name) for spec in (STAGED, BRIDGE)}


def get_stored_batch(tables: Warehouse) -> dict | None:
    """Return the integrated batch's metadata (`rows_before`, `after_id`, `rows`), if any.

    Raises `IntegrityError` if the batch is stale. Writers and reports all go through this check.
    """
    batch = tables.marks(FACT.name).get(INTEGRATED_MARKER)
    if batch and not is_current(tables, FACT.name):
        raise IntegrityError(
            "the facts were integrated from another staging or bridge; run rerun_integration"
        )
    return batch


def get_staged_values(tables: Warehouse) -> DataFrame:
    return tables[STAGED.name].select(STAGED.names)


def to_fact_rows(values: DataFrame, *extra_columns: str) -> DataFrame:
    """Project staged values that have an `fdc_id` onto the fact columns."""
    return values.select(
        *extra_columns,
        "fdc_id",
        values.nutrient_code.alias("nutrient_id"),
        values.nutrient_value.cast(AMOUNT).alias("amount"),
    )


def get_pending_facts(tables: Warehouse) -> DataFrame:
    """Return the facts to insert: one per staged value and matching bridge row."""
    return to_fact_rows(
        bridge_join(tables[STAGED.name], tables[BRIDGE.name], "food_code", "fdc_id")
    )


def get_unmatched_values(tables: Warehouse) -> DataFrame:
    """Return the staged values that have no bridge match, with the quarantine reason."""
    bridge = tables[BRIDGE.name]
    return quarantine_unmatched(
        get_staged_values(tables), bridge, "food_code", UNMATCH_REASON
    )


def quarantine(tables: Warehouse) -> DataFrame:
    """Return the stored quarantine table if it is up to date; otherwise compute its rows."""
    return (
        tables[QUARANTINE_TABLE]
        if is_current(tables, QUARANTINE_TABLE)
        else get_unmatched_values(tables)
    )


def unmatched_codes(tables: Warehouse) -> DataFrame:
    """Return each staged `food_code` missing from the bridge table, with its `row_cnt`."""
    coverage = key_coverage(tables[STAGED.name], tables[BRIDGE.name], "food_code")
    return coverage.filter("NOT matched AND food_code IS NOT NULL").drop("matched")


def get_integrated_facts(tables: Warehouse) -> DataFrame:
    """Return the food, nutrient and amount of all facts, including the staged batch."""
    stored = tables[FACT.name].select(MEASUREMENT_COLUMNS)
    return (
        stored if get_stored_batch(tables) else stored.union(get_pending_facts(tables))
    )


def filter_to_staged_compounds(tables: Warehouse, facts: DataFrame) -> DataFrame:
    """Filter facts to staged compounds, the only possible conflicts, without shuffling the rest."""
    compounds = (
        tables[STAGED.name]
        .select(F.col("nutrient_code").alias("nutrient_id"))
        .distinct()
    )
    return facts.join(materialize(compounds), "nutrient_id", "left_semi")


def compounds_as_nutrients(tables: Warehouse) -> DataFrame:
    """Map staged compounds to flavonoid dictionary rows (default unit mg, blank class null)."""
    mapping = {
        "id": "nutrient_code",
        "nutrient_name": "flavonoid_description",
        "unit_name": f"if(rtrim(unit) <> '', unit, '{DEFAULT_UNIT}')",
        "is_flavonoid": "1",
        "flavonoid_class": "if(rtrim(flavonoid_class) <> '', flavonoid_class, NULL)",
    }
    return project_with_defaults(tables[COMPOUND.name], mapping, DICTIONARY)


def get_stored_dictionary(tables: Warehouse) -> DataFrame:
    """Return the nutrient table, adding the flavonoid columns with defaults if they are missing."""
    return fill_defaults(tables[NUTRIENT.name], DICTIONARY)


def get_integrated_dictionary(tables: Warehouse) -> DataFrame:
    """Return all nutrients plus the staged compounds with unused ids, keyed by `nutrient_id`."""
    stored = get_stored_dictionary(tables)
    new_compounds = compounds_as_nutrients(tables).join(stored, "id", "left_anti")
    return stored.union(new_compounds).withColumnRenamed("id", "nutrient_id")


def flavonoids(tables: Warehouse) -> DataFrame:
    return get_integrated_dictionary(tables).filter("is_flavonoid = 1")


def get_flavonoid_facts(tables: Warehouse) -> DataFrame:
    """Return the integrated flavonoid facts.

    The id filter is pushed down so the scan skips files of non-flavonoid facts. Falls back to a
    semi join if there are too many ids to collect.
    """
    facts = get_integrated_facts(tables)
    ids = flavonoids(tables).select("nutrient_id")
    id_rows = ids.limit(MAX_DICTIONARY_ENTRIES + 1).collect()
    if len(id_rows) > MAX_DICTIONARY_ENTRIES:
        return facts.join(ids, "nutrient_id", "left_semi").select(MEASUREMENT_COLUMNS)
    return facts.filter(facts.nutrient_id.isin([code for (code,) in id_rows]))


def get_non_flavonoid_nutrients(tables: Warehouse) -> DataFrame:
    non_flavonoids = get_stored_dictionary(tables).filter("is_flavonoid = 0")
    return non_flavonoids.withColumnRenamed("id", "nutrient_id")


def collect_dictionary_codes(dictionary: DataFrame, column: str) -> list[int]:
    """Collect the sorted keys of a nutrient or compound dictionary, enforcing a size limit."""
    rows = collect_bounded(
        dictionary.select(column), MAX_DICTIONARY_ENTRIES, "dictionary entries"
    )
    return sorted(code for (code,) in rows)


def get_max_staged_values(tables: Warehouse) -> DataFrame:
    """Return the maximum `value` per staged food and compound, so duplicates count only once."""
    non_null_values = tables[STAGED.name].filter(
        not_null(*STAGED_KEY, "nutrient_value")
    )
    return non_null_values.groupBy(STAGED_KEY).agg(
        F.max("nutrient_value").alias("value")
    )


def get_max_survey_food_amounts(tables: Warehouse) -> DataFrame:
    """Return the maximum `amount` per survey food and non-flavonoid nutrient."""
    measurements = (
        tables[FACT.name]
        .filter(not_null("amount"))
        .join(get_non_flavonoid_nutrients(tables), "nutrient_id", "left_semi")
        .join(tables[BRIDGE.name], "fdc_id", "left_semi")
    )
    grouped = discard_partitioning(measurements, FACT_KEY).groupBy(FACT_KEY)
    return grouped.agg(F.max("amount").alias("amount"))
