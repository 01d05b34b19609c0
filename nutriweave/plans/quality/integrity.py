"""Checks for column constraints, key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import (
    BRIDGE,
    COMPOUND,
    CORE_TABLES,
    DETAIL_TABLES,
    FACT,
    FOOD,
    FOREIGN_KEYS,
    LOADED_TABLES,
    STAGED,
    STAGED_FOOD,
    STAGING_KEYS,
)
from nutriweave.operators import constraints, profiling
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.integration.views import FACT_KEY, STAGED_KEY
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse

OPTIONAL_FACT_COLUMNS = [column.name for column in FACT.columns if not column.required]


def verify_core_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report row counts, orphans, fact table nulls and food type counts for the six core tables.

    If `expected_rows` (keyed by table name) is given, also write a comparison to `row_count_check`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tables = {spec.name: warehouse[spec.name] for spec in CORE_TABLES}
    null_counts = profiling.null_profile(tables[FACT.name], OPTIONAL_FACT_COLUMNS)
    sections = {
        "rows": profiling.table_counts(tables),
        "orphans": constraints.count_fk_orphans(tables, FOREIGN_KEYS).unpivot(
            [], None, "item", "cnt"
        ),
        "nulls": null_counts.unpivot([], None, "item", "cnt"),
        "data_type": profiling.value_distribution(tables[FOOD.name], "data_type"),
    }
    report = union_by_name(
        counts.select(F.lit(section), "*").toDF("section", "item", "cnt")
        for section, counts in sections.items()
    )
    if expected_rows:
        warehouse.replace(
            "row_count_check", profiling.row_count_check(tables, expected_rows)
        )
    return warehouse.publish_table("core_load_report", report)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the nine loaded tables that violates a declared constraint.

    The violation is `required`, `too_long`, `out_of_range`, or `repeated` (duplicate primary key).
    """
    tables = Warehouse(spark, data_dir)
    return union_by_name(
        constraints.find_constraint_violations(tables[s.name], s) for s in LOADED_TABLES
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values with no parent row, including those in staging tables."""
    return constraints.orphan_keys(
        Warehouse(spark, data_dir), FOREIGN_KEYS + STAGING_KEYS
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each of the five foreign keys."""
    return constraints.count_fk_orphans(Warehouse(spark, data_dir), FOREIGN_KEYS)


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the three undeclared natural keys that integration relies on.

    `distinct_values` above 1 means that the rows for a key have conflicting values.
    """
    tables = Warehouse(spark, data_dir)
    natural_keys = [
        (FACT.name, FACT_KEY, "amount"),
        (STAGED.name, STAGED_KEY, "nutrient_value"),
        (BRIDGE.name, ["food_code"], "fdc_id"),
    ]

    def find_duplicates(
        table_name: str, keys: list[str], value_column: str
    ) -> DataFrame:
        duplicates = constraints.find_duplicate_keys(
            tables[table_name], keys, value_column
        )
        renamed = duplicates.withColumnsRenamed(dict(zip(keys, ["key_1", "key_2"])))
        return renamed.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(partial(find_duplicates, *key) for key in natural_keys)
    )


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate (food, nutrient) pairs in the fact table."""
    return constraints.find_duplicate_keys(
        Warehouse(spark, data_dir)[FACT.name], FACT_KEY
    )


def subtype_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the foods of each type against that type's detail table."""
    tables = Warehouse(spark, data_dir)
    details = {name: tables[name] for name in DETAIL_TABLES}
    result = profiling.subtype_reconciliation(
        tables[FOOD.name], "fdc_id", "data_type", details
    )
    return result.toDF(*[name.replace("parent", "food") for name in result.columns])


def implied_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with the expected counts derived from related tables.

    A detail table should have one row per food whose `data_type` exactly matches the table name.
    The staged values should have one row per (staged food, compound) pair.
    """
    tables = Warehouse(spark, data_dir)
    foods = tables[FOOD.name]
    expected_rows = {
        name: profiling.count_as(foods.filter(foods.data_type == name)).scalar()
        for name in DETAIL_TABLES
    }
    food_count, compound_count = (
        profiling.count_as(tables[s.name]) for s in (STAGED_FOOD, COMPOUND)
    )
    expected_rows[STAGED.name] = food_count.scalar() * compound_count.scalar()
    return profiling.row_count_check(tables, expected_rows)
