"""Map retired codes to successor codes and legacy foods using the publisher's crosswalk."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import AMOUNT, BRIDGE, LEGACY, STAGED, SUCCESSOR
from nutriweave.errors import require_equal
from nutriweave.operators.combine import flag_key_match, join_aggregated, union_by_name
from nutriweave.operators.components import connected_components
from nutriweave.operators.reachability import find_reachable_targets
from nutriweave.plans.integration import views
from nutriweave.plans.recovery.descriptions import get_retired_foods
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse


def reintegrate_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover quarantined values whose code's direct successors map to exactly one current food.

    Recovered rows are written to `recovered_facts` with their original food code, and the rest to
    `unrecovered_flavonoid`. Returns all rows with an `outcome` of `recovered`, `ambiguous` or
    `no_successor`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    successors = warehouse[BRIDGE.name].withColumnRenamed("food_code", "new_code")
    facts, unrecovered = _reprocess_quarantine(
        warehouse, successors, "new_code", "recovered_facts", "unrecovered_flavonoid"
    )
    recovered = facts.selectExpr(
        "food_code",
        "nutrient_id AS nutrient_code",
        "CAST(amount AS decimal(10,4)) AS nutrient_value",
        "fdc_id",
        "'recovered' AS outcome",
    )
    return union_by_name([recovered, unrecovered]).select(recovered.columns)


def legacy_second_pass(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover quarantined values whose code maps to exactly one legacy food in the crosswalk.

    Returns the rows written to `legacy_facts`. The rest are written to `unmapped_flavonoid`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    legacy = warehouse[LEGACY.name]
    return _reprocess_quarantine(
        warehouse, legacy, "ndb_number", "legacy_facts", "unmapped_flavonoid"
    )[0]


def resolve_code_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired code to current codes by following its successors transitively.

    `status` is `resolved` for exactly one current code, `ambiguous` for several and `unresolved`
    for none.
    """
    tables = Warehouse(spark, data_dir)
    edges = tables[SUCCESSOR.name].select("old_code", "new_code")
    reachable = find_reachable_targets(edges, tables[BRIDGE.name].select("food_code"))
    return (
        get_retired_foods(tables)
        .join(reachable.withColumnRenamed("node", "food_code"), "food_code", "left")
        .fillna(0, "targets")
        .selectExpr(
            "food_code",
            """CASE targets WHEN 0 THEN 'unresolved' WHEN 1 THEN 'resolved'
                            ELSE 'ambiguous' END AS status""",
            "targets",
            "target AS current_code",
            "int(hops) AS hops",
        )
    )


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked by splits and merges into connected components for comparing editions."""
    tables = Warehouse(spark, data_dir)
    edges = tables[SUCCESSOR.name].select("old_code", "new_code")
    codes = (
        edges.select(F.explode(F.array(edges.columns)).alias("food_code"))
        .dropna()
        .distinct()
    )
    members = connected_components(codes, "food_code", edges).toDF(
        "food_code", "family_id"
    )
    families = (
        flag_key_match(members, tables[BRIDGE.name], "food_code", "current")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            F.count_if("current").alias("current_codes"),
        )
    )
    return join_aggregated(members, families, "family_id").select(
        "food_code", *families.columns
    )


def _reprocess_quarantine(
    warehouse: Warehouse,
    foods: DataFrame,
    join_key: str,
    facts_table: str,
    unrecovered_table: str,
) -> tuple[DataFrame, DataFrame]:
    """Split quarantined rows by whether the crosswalk's `join_key` maps to exactly one of `foods`.

    Only the min and max `fdc_id` per code are tracked, which is enough to detect ambiguous matches
    without a many-to-many join between the crosswalk and `foods`.
    """
    id_bounds = foods.groupBy(join_key).agg(
        F.min("fdc_id").alias("low"), F.max("fdc_id").alias("high")
    )
    targets = (
        join_aggregated(warehouse[SUCCESSOR.name], id_bounds, join_key, "inner")
        .groupBy(F.col("old_code").alias("food_code"))
        .agg(
            F.expr("if(min(low) = max(high), 'recovered', 'ambiguous') AS outcome"),
            F.min("low").alias("fdc_id"),
            F.min(join_key).alias(join_key),
        )
    )
    unmatched = views.get_unmatched_values(warehouse)
    classified = (
        join_aggregated(unmatched, targets, "food_code")
        .fillna("no_successor", "outcome")
        .withColumn("nutrient_id", F.col("nutrient_code"))
        .withColumn("amount", F.col("nutrient_value").cast(AMOUNT))
    )
    outputs = {
        facts_table: ["food_code", join_key, *views.MEASUREMENT_COLUMNS],
        unrecovered_table: [*STAGED.names, "unmatch_reason", "outcome"],
    }
    write_outputs = partial(
        warehouse.split, classified, classified.outcome == "recovered", outputs
    )
    (recovered_rows, remaining_rows), expected_rows = run_concurrently(
        [write_outputs, unmatched.count]
    )
    require_equal(
        "recovered and remaining rows", recovered_rows + remaining_rows, expected_rows
    )
    warehouse.publish(rows_recovered=recovered_rows, rows_remaining=remaining_rows)
    return warehouse[facts_table], warehouse[unrecovered_table]
