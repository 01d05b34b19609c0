"""Add the workbook's compounds to the nutrient dictionary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import DICTIONARY
from nutriweave.errors import require_equal
from nutriweave.operators.combine import union_by_name
from nutriweave.operators.profiling import insert_audit, value_distribution
from nutriweave.plans.integration.views import (
    compounds_as_nutrients,
    get_stored_dictionary,
)
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse


def extend_nutrient_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the staged compounds to the nutrient dictionary as flavonoids, and return it.

    The insert is atomic: if any compound has no name or reuses a non-flavonoid nutrient's id, the
    dictionary is left unchanged and the conflicts are written to `dictionary_conflicts`. Compounds
    added by an earlier run are skipped. `compounds_per_class` holds the resulting flavonoid counts.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    existing = get_stored_dictionary(warehouse)
    compounds = compounds_as_nutrients(warehouse)
    is_flavonoid = F.col("is_flavonoid") == 1
    is_new = F.isnotnull("is_new")
    new_compounds = compounds.join(existing.filter(is_flavonoid), "id", "left_anti")
    extended = union_by_name(
        [existing, new_compounds.withColumn("is_new", F.lit(True))]
    )
    conflict_count, audit_metrics = run_concurrently(
        [
            partial(
                warehouse.replace,
                "dictionary_conflicts",
                _find_dictionary_conflicts(compounds, existing),
            ),
            insert_audit(existing, extended, "id", is_flavonoid, is_new).first,
        ]
    )
    if conflict_count:
        warehouse.publish(extended=False, conflicts=conflict_count)
        return existing

    def write_and_verify() -> None:
        warehouse.rewrite(DICTIONARY.name, extended.drop("is_new"))
        missing = compounds.join(warehouse[DICTIONARY.name], "id", "left_anti")
        require_equal("compounds missing from the dictionary", missing.count(), 0)

    class_counts = value_distribution(extended.filter(is_flavonoid), "flavonoid_class")
    run_concurrently(
        [
            write_and_verify,
            partial(warehouse.replace, "compounds_per_class", class_counts),
        ]
    )
    warehouse.publish(extended=True, conflicts=0, **audit_metrics.asDict())
    return warehouse[DICTIONARY.name]


def _find_dictionary_conflicts(
    compounds: DataFrame, dictionary: DataFrame
) -> DataFrame:
    id_conflicts = compounds.join(
        dictionary.filter("is_flavonoid = 0"), "id", "left_semi"
    )
    missing_names = compounds.filter(F.isnull("nutrient_name"))
    return id_conflicts.select("id", F.lit("id is in use").alias("reason")).union(
        missing_names.select("id", F.lit("name is missing"))
    )
