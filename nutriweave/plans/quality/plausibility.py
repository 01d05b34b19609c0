"""Plausibility and completeness checks for the measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, COMPOUND, FACT, FOOD, NUTRIENT, STAGED
from nutriweave.functions.conditions import not_null
from nutriweave.operators import profiling
from nutriweave.operators.ranking import top_per_group
from nutriweave.plans.integration import views
from nutriweave.plans.reports.foods import count_facts_per_food
from nutriweave.runtime import materialize
from nutriweave.sources.warehouse import Warehouse

# Amounts are per 100 g of food, so the upper bound is 100 g expressed in each mass unit.
MAX_AMOUNT_BY_UNIT = {"G": 100, "MG": 100_000, "UG": 100_000_000}

# Nutrient codes of a stored class total and its component compounds.
SAMPLE_TOTAL = 7700
SAMPLE_COMPONENTS = (710, 711, 712)


def implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts that are negative, exceed 100 g per 100 g, or fall outside their own min/max."""
    tables = Warehouse(spark, data_dir)
    unit_limits = [
        F.when(F.col("unit_name").rlike(rf"(?i)\A *{unit} *\z"), max_amount)
        for unit, max_amount in MAX_AMOUNT_BY_UNIT.items()
    ]
    nutrient_limits = tables[NUTRIENT.name].select("id", F.coalesce(*unit_limits))
    checks = [
        F.when(F.expr("amount < 0"), "negative"),
        F.when(F.expr("amount > full_weight"), "over_100_g"),
        F.when(F.expr("amount < min_val OR amount > max_val"), "outside_range"),
    ]
    return (
        tables[FACT.name]
        .join(nutrient_limits.toDF("nutrient_id", "full_weight"), "nutrient_id", "left")
        .filter(F.isnotnull(F.coalesce(*checks)))
        .select(
            "id",
            *views.MEASUREMENT_COLUMNS,
            F.explode(F.array(*checks)).alias("problem"),
        )
        .filter(not_null("problem"))
    )


def component_total_check(
    spark: SparkSession,
    data_dir: str,
    total: int = SAMPLE_TOTAL,
    components: Sequence[int] = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Check that each food's stored total equals the sum of its component compounds.

    Components are not deduplicated before summing, so duplicates surface as a mismatch.
    """
    facts = views.get_integrated_facts(Warehouse(spark, data_dir))
    return profiling.component_total_check(
        facts, *views.MEASUREMENT_COLUMNS, total, components
    )


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every staged food, matched or unmatched, has exactly one row per compound."""
    tables = Warehouse(spark, data_dir)
    staged = tables[STAGED.name]
    compounds = tables[COMPOUND.name].select("nutrient_code")
    return profiling.grid_completeness(
        staged, "food_code", compounds, tables[BRIDGE.name]
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a stratified random sample of `size` foods per food type for manual review.

    Selects the foods with the smallest seeded hash of their id, so the sample is deterministic
    for a given seed and set of foods.
    """
    tables = Warehouse(spark, data_dir)
    foods = tables[FOOD.name].select("fdc_id", "data_type", "description")
    hash_order = [F.xxhash64(F.lit(seed), "fdc_id"), "fdc_id"]
    sample = materialize(
        top_per_group(foods, "data_type", hash_order, size).drop("place")
    )
    fact_counts = count_facts_per_food(
        tables[FACT.name].join(sample, "fdc_id", "left_semi")
    )
    return sample.join(fact_counts, "fdc_id", "left").fillna(0, "fact_rows")
