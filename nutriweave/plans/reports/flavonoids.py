"""Reports by compound, class and food category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from nutriweave.catalog import (
    AMOUNT,
    BRIDGE,
    COMPOUND,
    FOOD,
    STAGED,
    STAGED_VALUE,
    TOTAL_FLAVONOIDS,
)
from nutriweave.functions.conditions import not_null, sum_where
from nutriweave.functions.numbers import exact_mean, exact_ratio, percentage
from nutriweave.functions.text import collation_key
from nutriweave.operators.cleaning import filter_rows
from nutriweave.operators.combine import join_aggregated, combine_single_rows
from nutriweave.operators.ranking import top_per_group, top_rows
from nutriweave.operators.reconcile import match_coverage
from nutriweave.plans.integration import views
from nutriweave.sources.warehouse import Warehouse

# The compound that the verification reports use as a sanity check.
SAMPLE_COMPOUND = 710
# Label for compounds without a class. These are stored totals, not a rollup of the other rows.
UNCLASSIFIED_LABEL = "(Total)"


def aggregate_by_nutrient(facts: DataFrame) -> DataFrame:
    """Return each nutrient's `row_cnt` and the `count`, `sum`, `min` and `max` of its amounts."""
    amount_aggs = [
        F.expr(f"{name}(amount) AS {name}") for name in ("count", "sum", "min", "max")
    ]
    return facts.groupBy("nutrient_id").agg(F.count("*").alias("row_cnt"), *amount_aggs)


def class_stats(totals: DataFrame, flavonoids: DataFrame) -> DataFrame:
    """Compute the count, mean and range per flavonoid class, ranked by descending mean.

    `totals` is the output of `aggregate_by_nutrient`.
    """
    per_compound = totals.filter("count > 0").join(flavonoids, "nutrient_id")
    per_class = per_compound.groupBy(
        collation_key("flavonoid_class").alias("class_key")
    ).agg(
        F.coalesce(F.min("flavonoid_class"), F.lit(UNCLASSIFIED_LABEL)).alias(
            "flavonoid_class"
        ),
        F.sum("count").alias("row_cnt"),
        exact_ratio(F.sum("sum"), F.sum("count"), AMOUNT).alias("avg_amount_mg"),
        F.min("min").alias("min_amount_mg"),
        F.max("max").alias("max_amount_mg"),
    )
    # A single-partition window is safe: the class count is bounded by the dictionary size.
    rank = F.row_number().over(
        Window.orderBy(F.desc("avg_amount_mg"), "flavonoid_class")
    )
    return per_class.select(rank.alias("place"), "*").drop("class_key")


def top_foods(
    facts: DataFrame, foods: DataFrame, nutrient_id: int, k: int = 5
) -> DataFrame:
    """Return one nutrient's top `k` facts by amount with food descriptions, excluding orphans."""
    matched_facts = filter_rows(facts, nutrient_id=nutrient_id).join(
        foods, "fdc_id", "left_semi"
    )
    top_k = top_rows(matched_facts, [F.desc_nulls_last("amount"), "fdc_id"], k)
    enriched = top_k.join(foods, "fdc_id").select(
        "place", "fdc_id", "description", "amount"
    )
    return enriched.orderBy("place").limit(k)


def match_rate_of(tables: Warehouse, totals: DataFrame) -> DataFrame:
    """Compute the staged row count and the matched and unmatched counts and percentages.

    `totals` is the output of `aggregate_by_nutrient`.
    """
    matched = totals.join(views.flavonoids(tables), "nutrient_id").agg(
        sum_where("row_cnt")
    )
    staged = match_coverage(
        tables[STAGED.name], tables[BRIDGE.name], "food_code"
    ).selectExpr(
        "matched_rows + unmatched_rows AS total_flavval", "unmatched_rows AS unmatched"
    )
    pct_type = DecimalType(18, 2)
    return combine_single_rows(staged, matched.toDF("matched_in_food_nutrient")).select(
        "total_flavval",
        "matched_in_food_nutrient",
        "unmatched",
        percentage("unmatched", "total_flavval", pct_type).alias("unmatched_pct"),
        percentage("matched_in_food_nutrient", "total_flavval", pct_type).alias(
            "matched_pct"
        ),
    )


def flavonoid_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, average, minimum and maximum amount per flavonoid class.

    Zeros and stored totals are included. Class names that differ only in case, accents or
    trailing spaces are grouped together.
    """
    tables = Warehouse(spark, data_dir)
    measured = views.get_flavonoid_facts(tables).filter(not_null("amount"))
    return class_stats(aggregate_by_nutrient(measured), views.flavonoids(tables))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentages of staged values that were and were not loaded as flavonoid facts.

    Facts from earlier runs and duplicate bridge codes count as matched, so on dirty data the two
    percentages may not sum to 100.
    """
    tables = Warehouse(spark, data_dir)
    return match_rate_of(
        tables, aggregate_by_nutrient(views.get_flavonoid_facts(tables))
    )


def top_foods_for_compound(
    spark: SparkSession, data_dir: str, nutrient_id: int = SAMPLE_COMPOUND, k: int = 5
) -> DataFrame:
    """List the top `k` foods by amount of one compound, as a sanity check of the integration."""
    tables = Warehouse(spark, data_dir)
    return top_foods(
        views.get_integrated_facts(tables), tables[FOOD.name], nutrient_id, k
    )


def measured_flavonoid_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the integrated flavonoid facts that have a non-null amount."""
    tables = Warehouse(spark, data_dir)
    facts = views.get_flavonoid_facts(tables).join(
        views.get_integrated_dictionary(tables), "nutrient_id"
    )
    measured = filter_rows(facts, F.isnotnull("amount"), is_flavonoid=1)
    return measured.select(*views.MEASUREMENT_COLUMNS, "flavonoid_class")


def class_leading_foods(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top `k` foods by amount per flavonoid class, summing individual compounds only."""
    tables = Warehouse(spark, data_dir)
    canonical_name = F.min("flavonoid_class").over(
        Window.partitionBy(collation_key("flavonoid_class"))
    )
    classes = (
        tables[COMPOUND.name]
        .filter(
            (F.col("nutrient_code") < TOTAL_FLAVONOIDS)
            & (F.rtrim("flavonoid_class") != "")
        )
        .select("nutrient_code", canonical_name.alias("flavonoid_class"))
    )
    amounts = (
        views.get_max_staged_values(tables)
        .join(classes, "nutrient_code")
        .groupBy("food_code", "flavonoid_class")
        .agg(F.sum("value").alias("class_amount"))
        .filter("class_amount > 0")
    )
    foods = tables[BRIDGE.name].join(tables[FOOD.name], "fdc_id")
    order = [F.desc("class_amount"), "fdc_id"]
    top_k = top_per_group(foods.join(amounts, "food_code"), "flavonoid_class", order, k)
    return top_k.select(
        "flavonoid_class", "place", "fdc_id", "description", "class_amount"
    )


def survey_category_flavonoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each compound's values by survey food category, including zeros."""
    tables = Warehouse(spark, data_dir)
    values = tables[BRIDGE.name].join(views.get_max_staged_values(tables), "food_code")
    return values.groupBy("wweia_category_code", "nutrient_code").agg(
        F.count("*").alias("foods"),
        F.count_if(values.value > 0).alias("foods_with_content"),
        exact_mean("value", STAGED_VALUE).alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min(F.struct(-values.value, "fdc_id")).fdc_id.alias("top_fdc_id"),
    )


def nutrient_flavonoid_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each non-flavonoid nutrient with each compound, across the foods that have both.

    Returns the Pearson coefficient, or null if either variable is constant. A food has at most one
    value per dictionary entry, and its pairs are partially aggregated without being shuffled.
    """
    tables = Warehouse(spark, data_dir)
    values = views.get_max_staged_values(tables).join(
        tables[COMPOUND.name], "nutrient_code", "left_semi"
    )
    compound_value = F.struct("nutrient_code", values.value.cast("double").alias("y"))
    compounds = values.groupBy("food_code").agg(
        F.collect_list(compound_value).alias("ys")
    )
    foods = join_aggregated(
        tables[BRIDGE.name], compounds, "food_code", "inner"
    ).select("fdc_id", "ys")
    has_variance = F.expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        views.get_max_survey_food_amounts(tables)
        .withColumn("x", F.col("amount").cast("double"))
        .join(foods, "fdc_id")
        .select("nutrient_id", "x", F.inline("ys"))
        .groupBy("nutrient_id", "nutrient_code")
        .agg(
            F.count("*").alias("foods"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter("foods >= 2")
    )
