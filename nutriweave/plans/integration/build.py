"""End-to-end build: load the source files, then publish the database and its closing reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import (
    BRIDGE,
    CORE_TABLES,
    DICTIONARY,
    FACT,
    FOREIGN_KEYS,
    SHEETS,
    STAGED,
)
from nutriweave.functions.conditions import sum_where
from nutriweave.operators.combine import semi_join
from nutriweave.operators.constraints import find_duplicate_keys, find_missing_parents
from nutriweave.operators.profiling import count_as
from nutriweave.operators.reconcile import reconcile_row_counts
from nutriweave.plans.integration import views
from nutriweave.plans.integration.batch import (
    append_batch,
    read_batch_facts,
    store_quarantine,
)
from nutriweave.plans.integration.checks import build_findings_table, run_checks
from nutriweave.plans.loading.csv_tables import load_tables
from nutriweave.plans.loading.staging import stage_sheets
from nutriweave.plans.reports.closing import DATABASE_TABLES, write_closing_reports
from nutriweave.plans.reports.flavonoids import SAMPLE_COMPOUND, aggregate_by_nutrient
from nutriweave.plans.reports.foods import SAMPLE_FOOD
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.landing import open_landing
from nutriweave.sources.warehouse import Warehouse


def build_database_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nutrient_id: int = SAMPLE_COMPOUND,
    fdc_id: int = SAMPLE_FOOD,
    headers: Mapping[str, str] | None = None,
    require_rows: bool = False,
) -> DataFrame:
    """Build all ten tables from the landing directory and publish them if every check passes.

    Returns each table's row count and whether the tables were published. Rejected records and
    `build_checks` are always published. If a check fails, the tables and closing reports are saved
    as `withheld_<name>` for inspection, and those from the last successful build stay in place.
    Every run rebuilds from the source files, so an interrupted run can safely be retried.

    `headers` maps header aliases to column names and applies only when those columns are missing.
    With `require_rows`, a table with no valid input rows also fails a check.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    landing = open_landing(spark, data_dir)
    core_stats, staging_stats = run_concurrently(
        [
            partial(load_tables, warehouse, landing, CORE_TABLES, headers),
            partial(stage_sheets, warehouse, landing, list(SHEETS)),
        ]
    )
    dictionary = warehouse[DICTIONARY.name].union(
        views.compounds_as_nutrients(warehouse)
    )
    batch, *_ = run_concurrently(
        [
            partial(append_batch, warehouse, views.get_pending_facts(warehouse)),
            partial(store_quarantine, warehouse),
            partial(warehouse.replace, DICTIONARY.name, dictionary),
        ]
    )
    totals = materialize(aggregate_by_nutrient(warehouse[FACT.name]))
    findings, reports = run_concurrently(
        [
            lambda: run_checks(
                _build_checks(warehouse, read_batch_facts(warehouse, batch), totals)
            ),
            partial(write_closing_reports, warehouse, totals, nutrient_id, fdc_id),
        ]
    )
    if require_rows:
        load_stats = (core_stats | staging_stats).values()
        findings["empty_tables"] = sum(
            not stats["rows_written"] for stats in load_stats
        )
    warehouse.replace("build_checks", build_findings_table(spark, findings))
    row_counts = warehouse["report_table_counts"]
    passed = not any(findings.values())
    if not passed:
        warehouse.withhold(
            [*DATABASE_TABLES, *reports, *[f"{name}_csv" for name in staging_stats]]
        )
    warehouse.publish(
        published=passed, checks=findings, loads=core_stats | staging_stats
    )
    return row_counts.withColumn("published", F.lit(passed))


def _build_checks(
    tables: Warehouse, new_facts: DataFrame, totals: DataFrame
) -> dict[str, DataFrame]:
    """Build the integrity checks. Each yields a violation count that must be 0."""
    orphan_checks = {
        key.label: find_missing_parents(tables, key).agg(sum_where("row_cnt"))
        for key in FOREIGN_KEYS
    }
    nutrients = tables[DICTIONARY.name].selectExpr("id AS nutrient_id")
    unknown_nutrients = totals.join(nutrients, "nutrient_id", "left_anti")
    orphan_checks["orphan_fn_nutrient"] = unknown_nutrients.agg(sum_where("row_cnt"))
    conflict_candidates = views.filter_to_staged_compounds(tables, tables[FACT.name])
    duplicate_keys = find_duplicate_keys(conflict_candidates, views.FACT_KEY)
    reconciliation = reconcile_row_counts(
        tables[STAGED.name], new_facts, tables[views.QUARANTINE_TABLE]
    )
    return orphan_checks | {
        "repeated_nutrient_ids": count_as(
            find_duplicate_keys(tables[DICTIONARY.name], "id")
        ),
        "repeated_bridge_codes": count_as(
            find_duplicate_keys(tables[BRIDGE.name], "food_code")
        ),
        "repeated_new_facts": count_as(
            semi_join(new_facts, duplicate_keys, views.FACT_KEY)
        ),
        "staged_rows_gained_or_lost": reconciliation.select(F.abs("delta")),
    }
