"""Data quality checks that run before and after the flavonoid facts are inserted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, COMPOUND, FACT, FOOD, STAGED, STAGED_FOOD
from nutriweave.functions.conditions import sum_where
from nutriweave.operators.combine import flag_key_match, combine_single_rows, semi_join
from nutriweave.operators.constraints import find_duplicate_keys
from nutriweave.operators.profiling import count_as, measure_summary
from nutriweave.operators.reconcile import (
    count_key_conflicts,
    key_coverage,
    match_coverage,
)
from nutriweave.plans.integration.batch import (
    append_batch,
    read_batch_facts,
    read_facts_excluding_batch,
    refresh_quarantine,
)
from nutriweave.plans.integration.views import (
    FACT_KEY,
    STAGED_KEY,
    get_integrated_dictionary,
    filter_to_staged_compounds,
    get_non_flavonoid_nutrients,
    get_pending_facts,
)
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse

BLOCKING_CHECKS = (
    "existing_pairs",
    "unknown_food",
    "unknown_nutrient",
    "repeated_staged_pairs",
    "repeated_bridge_codes",
)


def verify_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the staged workbook against the loaded tables ahead of integration."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    compounds = warehouse[COMPOUND.name]
    foods = warehouse[STAGED_FOOD.name]
    staged = warehouse[STAGED.name]
    bridge = warehouse[BRIDGE.name]
    existing_ids = (
        get_non_flavonoid_nutrients(warehouse)
        .select("nutrient_id")
        .toDF("nutrient_code")
    )
    result = combine_single_rows(
        count_as(compounds, "flavdesc_rows"),
        count_as(foods, "mainfooddesc_rows"),
        count_as(staged, "flavval_rows"),
        count_key_conflicts(compounds, existing_ids, "nutrient_code").toDF(
            "id_conflicts"
        ),
        match_coverage(staged, bridge, "food_code"),
        key_coverage(staged, compounds, "nutrient_code").agg(
            F.count("nutrient_code").alias("measured_compounds"),
            sum_where("row_cnt", ~F.col("matched")).alias("orphan_rows"),
        ),
        count_as(semi_join(foods, bridge, "food_code"), "shared_codes"),
        count_as(find_duplicate_keys(staged, STAGED_KEY), "repeated_pairs"),
    )
    return warehouse.publish_table("staging_checks", result)


def pending_fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending (food, nutrient) keys that already exist in the fact table.

    Includes the row count and maximum amount of both the existing and the pending facts.
    """
    tables = Warehouse(spark, data_dir)
    return _find_fact_conflicts(tables, tables[FACT.name])


def integration_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pre-insert checks and a dry run, then insert the batch if all blocking checks pass.

    Returns one row per check. Results are written to `integration_gate` even if a check fails.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    pending = get_pending_facts(warehouse)
    staged = warehouse[STAGED.name]
    facts = read_facts_excluding_batch(warehouse)
    checks = {
        "existing_pairs": _find_fact_conflicts(warehouse, facts).agg(
            sum_where("pending_rows")
        ),
        "unknown_food": _count_orphans(pending, warehouse[FOOD.name], "fdc_id"),
        "unknown_nutrient": _count_orphans(
            pending, get_integrated_dictionary(warehouse), "nutrient_id"
        ),
        "repeated_staged_pairs": count_as(find_duplicate_keys(staged, STAGED_KEY)),
        "repeated_bridge_codes": count_as(
            find_duplicate_keys(warehouse[BRIDGE.name], "food_code")
        ),
        "null_amounts": count_as(pending.filter(F.isnull("amount"))),
        "pending_rows": count_as(pending),
        "rows_before": count_as(facts),
    }
    findings = run_checks(checks)
    passed = not any(findings[name] for name in BLOCKING_CHECKS)
    if passed:
        append_batch(warehouse, pending)
        refresh_quarantine(warehouse)
    result = build_findings_table(spark, findings).withColumns(
        {
            "blocking": F.col("check_name").isin(*BLOCKING_CHECKS),
            "published": F.lit(passed),
        }
    )
    return warehouse.publish_table(
        "integration_gate", result, published=passed, **findings
    )


def integration_postcheck(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the stored fact table, first inserting the batch if it is still pending.

    Writes one row to `integration_audit` with the before and after row counts, and the id range,
    amount statistics, orphans, flags and duplicates of the new facts. `rows_before` was recorded
    before the insert; all other metrics reflect the current table. The release report records the
    number of facts lost since the insert as `rows_missing`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    batch = append_batch(warehouse, get_pending_facts(warehouse))
    refresh_quarantine(warehouse)
    facts = warehouse[FACT.name]
    new_facts = read_batch_facts(warehouse, batch)
    flags = get_integrated_dictionary(warehouse).select("nutrient_id", "is_flavonoid")
    foods = warehouse[FOOD.name]
    food_counts = flag_key_match(
        new_facts.groupBy("fdc_id").count(), foods, "fdc_id", "known", unique=True
    )
    nutrient_counts = (
        new_facts.groupBy("nutrient_id").count().join(flags, "nutrient_id", "left")
    )
    audit = combine_single_rows(
        count_as(facts, "rows_after"),
        new_facts.selectExpr("min(id) AS first_id", "max(id) AS last_id"),
        measure_summary(new_facts, "amount", "amount"),
        food_counts.agg(
            F.count("fdc_id").alias("foods"),
            sum_where("count", ~F.col("known")).alias("orphan_food"),
        ),
        nutrient_counts.agg(
            F.count("nutrient_id").alias("compounds"),
            sum_where("count", F.isnull("is_flavonoid")).alias("orphan_nutrient"),
            sum_where("count", F.col("is_flavonoid") == 1).alias("flagged_rows"),
        ),
        count_as(find_duplicate_keys(new_facts, FACT_KEY), "repeated_pairs"),
    ).selectExpr(
        f"{batch['rows_before']}L AS rows_before",
        *("rows_after", "first_id", "last_id", "foods", "compounds"),
        *("null_amounts", "min_amount", "max_amount", "avg_amount"),
        *("orphan_food", "orphan_nutrient", "flagged_rows", "repeated_pairs"),
    )
    warehouse.replace("integration_audit", audit)
    rows_after = warehouse["integration_audit"].first().rows_after
    warehouse.publish(
        rows_missing=batch["rows_before"] + batch["rows"] - rows_after, **batch
    )
    return warehouse["integration_audit"]


def run_checks(checks: dict[str, DataFrame]) -> dict[str, int]:
    """Run the checks concurrently and return each check's count by name."""
    results = run_concurrently(check.first for check in checks.values())
    return {name: row[0] for name, row in zip(checks, results)}


def build_findings_table(spark: SparkSession, findings: dict[str, int]) -> DataFrame:
    """Return one row per check, with `check_name` and `finding` columns."""
    counts = F.lit(list(findings.values())).cast("array<bigint>")
    counts_by_name = F.map_from_arrays(F.lit(list(findings)), counts)
    return spark.tvf.explode(counts_by_name).toDF("check_name", "finding")


def _count_orphans(pending: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return (
        pending.groupBy(key)
        .count()
        .join(parent, key, "left_anti")
        .agg(sum_where("count"))
    )


def _find_fact_conflicts(tables: Warehouse, existing_facts: DataFrame) -> DataFrame:
    def aggregate_by_key(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.groupBy(FACT_KEY).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.max("amount").alias(f"{prefix}_amount"),
        )

    return (
        aggregate_by_key(filter_to_staged_compounds(tables, existing_facts), "existing")
        .join(aggregate_by_key(get_pending_facts(tables), "pending"), FACT_KEY)
        .select(
            *FACT_KEY,
            "existing_rows",
            "pending_rows",
            "existing_amount",
            "pending_amount",
        )
    )
