"""Per-nutrient reports. The facts can be heavily skewed toward a single nutrient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import AMOUNT, FACT, FOOD, NUTRIENT
from nutriweave.functions.conditions import not_null, sum_where
from nutriweave.functions.numbers import percentage
from nutriweave.functions.text import collation_key
from nutriweave.operators.combine import union_by_name
from nutriweave.operators.profiling import measure_aggregates
from nutriweave.operators.quantiles import exact_median
from nutriweave.operators.ranking import top_per_group
from nutriweave.plans.integration import views
from nutriweave.runtime import materialize
from nutriweave.sources.warehouse import Warehouse

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_GRID_PARTS = 64


def top_foods_per_nutrient(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the top `k` foods for every nutrient and compound, by each food's maximum amount.

    A first pass finds a threshold that at least `k` known foods meet. Only facts at or above it
    are shuffled and ranked, so the result is still exact.
    """
    tables = Warehouse(spark, data_dir)
    facts = views.get_integrated_facts(tables).filter(
        not_null(*views.MEASUREMENT_COLUMNS)
    )
    foods = tables[FOOD.name]
    candidates = (
        facts.join(_compute_top_k_thresholds(facts, foods, k), "nutrient_id", "left")
        .filter("to_reach IS NULL OR amount >= to_reach")
        .groupBy(views.FACT_KEY)
        .agg(F.max("amount").alias("amount"))
        .join(foods.select("fdc_id", "description"), "fdc_id")
    )
    top_k = top_per_group(candidates, "nutrient_id", [F.desc("amount"), "fdc_id"], k)
    return top_k.select("nutrient_id", "place", "fdc_id", "description", "amount")


def _compute_top_k_thresholds(facts: DataFrame, foods: DataFrame, k: int) -> DataFrame:
    """Compute a lower bound on the amounts of each nutrient's top `k` foods.

    Foods are hashed into buckets, so each bucket's maximum comes from a different food. The k-th
    largest maximum that belongs to a known food is the threshold.
    """
    bucket_maxima = (
        facts.groupBy("nutrient_id", F.pmod(F.hash("fdc_id"), 8 * k))
        .agg(
            F.max("amount").alias("to_reach"),
            F.max_by("fdc_id", "amount").alias("fdc_id"),
        )
        .join(foods.select("fdc_id"), "fdc_id")
    )
    ranked = top_per_group(bucket_maxima, "nutrient_id", [F.desc("to_reach")], k)
    return materialize(
        ranked.filter(ranked.place == k).select("nutrient_id", "to_reach")
    )


def amount_summary_by_nutrient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts per nutrient: row, food and null counts, range, mean and exact median."""
    facts = Warehouse(spark, data_dir)[FACT.name]
    count_aggs = F.count("*").alias("row_cnt"), F.count_distinct("fdc_id").alias(
        "foods"
    )
    summaries = [
        facts.groupBy("nutrient_id").agg(
            *count_aggs, *measure_aggregates("amount", "amount", AMOUNT)
        ),
        exact_median(facts, "nutrient_id", "amount"),
    ]
    metrics = [
        "row_cnt",
        "foods",
        "null_amounts",
        "min_amount",
        "max_amount",
        "avg_amount",
    ]
    return (
        union_by_name(summaries)
        .groupBy("nutrient_id")
        .agg(
            *[F.max(name).alias(name) for name in metrics],
            F.max("median").alias("median_amount"),
        )
    )


def approx_key_cardinalities(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct food and amount counts per nutrient and for the whole fact table.

    One scan builds HyperLogLog sketches of 2^`precision` registers, whose standard error is about
    0.8 percent by default. The row for the whole table merges the per-nutrient sketches.
    """
    facts = Warehouse(spark, data_dir)[FACT.name]
    unscaled_amount = (facts.amount * 10**AMOUNT.scale).cast("long")
    sketches = facts.groupBy("nutrient_id").agg(
        F.count("*").alias("row_cnt"),
        F.hll_sketch_agg("fdc_id", precision).alias("foods"),
        F.hll_sketch_agg(unscaled_amount, precision).alias("amounts"),
    )
    sketch_columns = ("foods", "amounts")
    merged = sketches.agg(
        sum_where("row_cnt").alias("row_cnt"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_columns],
    )
    levels = {"nutrient": sketches, "all": merged}
    return union_by_name(
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    ).select(
        "level",
        "nutrient_id",
        "row_cnt",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_columns],
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 500
) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of every nutrient's and compound's amounts.

    Each estimate is an observed amount with a relative rank error of at most 1/`accuracy`.
    """
    facts = views.get_integrated_facts(Warehouse(spark, data_dir))
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        facts.filter(not_null("nutrient_id", "amount"))
        .groupBy("nutrient_id")
        .agg(
            F.count("*").alias("row_cnt"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def nutrient_coverage_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of foods measured per type and nutrient, including zero coverage."""
    tables = Warehouse(spark, data_dir)
    foods = tables[FOOD.name].select("fdc_id", "data_type")
    nutrients = tables[NUTRIENT.name]
    # The report needs every (food type, nutrient) pair. Build the cross product with a salted join.
    salted_nutrients = nutrients.selectExpr(
        "id AS nutrient_id", f"pmod(hash(id), {_GRID_PARTS}) AS part"
    )
    all_pairs = (
        foods.groupBy("data_type")
        .agg(F.count("*").alias("foods"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_GRID_PARTS - 1))))
        .join(salted_nutrients, "part")
    )
    # Each food's set is bounded by the dictionary size, and the join reuses the shuffle on fdc_id.
    measured_counts = (
        tables[FACT.name]
        .filter(not_null("amount"))
        .join(
            nutrients.select(nutrients.id.alias("nutrient_id")),
            "nutrient_id",
            "left_semi",
        )
        .groupBy("fdc_id")
        .agg(F.collect_set("nutrient_id").alias("nutrient_ids"))
        .join(foods, "fdc_id")
        .select("data_type", F.explode("nutrient_ids").alias("nutrient_id"))
        .groupBy("data_type", "nutrient_id")
        .agg(F.count("*").alias("measured_foods"))
    )
    return (
        union_by_name([all_pairs, measured_counts])
        .groupBy(collation_key("data_type").alias("type_key"), "nutrient_id")
        .agg(
            F.min("data_type").alias("data_type"),
            F.sum("foods").alias("foods"),
            sum_where("measured_foods").alias("measured_foods"),
        )
        .filter(not_null("foods"))
        .select("data_type", "nutrient_id", "foods", "measured_foods")
        .withColumn("coverage_pct", percentage("measured_foods", "foods"))
    )
