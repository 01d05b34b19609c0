"""Purge invalid facts and archive the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import FACT, FOREIGN_KEYS, STAGED
from nutriweave.errors import require_equal
from nutriweave.operators.changes import delete_where
from nutriweave.operators.combine import flag_key_match
from nutriweave.operators.constraints import find_missing_parents
from nutriweave.plans.integration.views import MEASUREMENT_COLUMNS
from nutriweave.runtime import materialize
from nutriweave.sources.warehouse import Warehouse

ARCHIVE_TABLE = "flavval_archive"
PURGED_FACTS_TABLE = "purged_facts"


def purge_invalid_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the facts with an unknown food, an unknown nutrient or a negative amount.

    Returns the remaining facts. The deleted ones are kept in `purged_facts` with their reason.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    facts = warehouse[FACT.name]
    flagged, reasons = facts, []
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == FACT.name):
        column = fk.column
        # Materialize the few orphan keys so Spark broadcasts them instead of shuffling the facts.
        orphan_keys = materialize(
            find_missing_parents(warehouse, fk).select("missing_key").toDF(column)
        )
        flagged = flag_key_match(flagged, orphan_keys, column, fk.label, unique=True)
        reasons.append(
            F.when(F.isnull(column) | F.col(fk.label), f"unknown {fk.parent}")
        )
    reason = F.coalesce(*reasons, F.when(facts.amount < 0, "negative amount"))
    validated = flagged.select(*facts.columns, reason.alias("reason"))
    table_metadata = warehouse.marks(FACT.name)
    targets = {FACT.name: facts.columns, PURGED_FACTS_TABLE: validated.columns}
    num_valid, num_deleted = warehouse.split(
        validated, F.isnull("reason"), targets, append_rest=True
    )
    warehouse.mark(FACT.name, **table_metadata)
    warehouse.publish(rows_kept=num_valid, rows_deleted=num_deleted)
    return warehouse[FACT.name].select("id", *MEASUREMENT_COLUMNS)


def facts_without_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact table with negative amounts deleted. Facts without an amount stay."""
    facts = Warehouse(spark, data_dir)[FACT.name]
    return delete_where(facts, facts.amount < 0).select("id", *MEASUREMENT_COLUMNS)


def archive_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the staged measurements, partitioned by the year of `start_date`.

    Only partitions for years present in the staging table are overwritten, and the staging table
    is left unchanged. Returns yearly totals computed from the archive.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged = warehouse[STAGED.name].withColumn("start_year", F.year("start_date"))
    num_archived = warehouse.replace_sections(ARCHIVE_TABLE, staged, "start_year")
    archive = warehouse[ARCHIVE_TABLE]
    staged_counts, archived_counts = (
        df.groupBy("start_year").count() for df in (staged, archive)
    )
    mismatched_years = staged_counts.subtract(archived_counts)
    require_equal("years that were not archived whole", mismatched_years.count(), 0)
    warehouse.publish(rows_archived=num_archived)
    return archive.groupBy("start_year").agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct("food_code").alias("codes"),
        F.sum(F.col("nutrient_value").cast("decimal(18,4)")).alias("value_sum"),
    )
