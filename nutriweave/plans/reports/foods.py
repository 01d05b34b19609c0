"""Per-food reports. The helpers accept facts for all foods or filtered to a single food."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, FACT, FOOD, LABEL, LEGACY, STAGED
from nutriweave.functions.conditions import not_null
from nutriweave.functions.text import collation_key
from nutriweave.operators.cleaning import empty_to_null, filter_rows
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.profiling import share_of_total
from nutriweave.operators.ranking import rank_all, rank_within, top_per_group
from nutriweave.plans.integration import views
from nutriweave.runtime import materialize
from nutriweave.sources.warehouse import Warehouse

# The food profiled in the verification reports.
SAMPLE_FOOD = 2707451

_OUTPUT_COLUMNS = [
    "fdc_id",
    "place",
    "nutrient_id",
    "nutrient_name",
    "unit_name",
    "amount",
]


def build_food_profiles(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank each food's facts (non-flavonoids first, then amount descending) and add their names."""
    flagged = facts.join(
        dictionary.select("nutrient_id", "is_flavonoid"), "nutrient_id"
    )
    order = ["is_flavonoid", F.desc_nulls_last("amount"), "nutrient_id"]
    ranked = rank_within(flagged, "fdc_id", order).drop("is_flavonoid")
    enriched = ranked.join(dictionary, "nutrient_id")
    return enriched.select(*_OUTPUT_COLUMNS, "is_flavonoid", "flavonoid_class")


def entity_summary(
    facts: DataFrame, foods: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the non-flavonoid and flavonoid facts for each food found in `foods`."""
    counts = (
        facts.join(dictionary, "nutrient_id")
        .groupBy("fdc_id")
        .agg(
            F.sum("is_flavonoid").alias("flavonoid_nutrients"),
            F.count("*").alias("total_rows"),
        )
    )
    return counts.join(foods, "fdc_id").selectExpr(
        "fdc_id",
        "description AS food_description",
        "total_rows - flavonoid_nutrients AS normal_nutrients",
        "flavonoid_nutrients",
        "total_rows",
    )


def top_nutrients(facts: DataFrame, nutrients: DataFrame, k: int = 15) -> DataFrame:
    """Return each food's top `k` amounts among the given nutrients, without converting units."""
    non_null_facts = facts.select(views.MEASUREMENT_COLUMNS).filter(
        not_null(*views.MEASUREMENT_COLUMNS)
    )
    matched_facts = non_null_facts.join(nutrients, "nutrient_id", "left_semi")
    top_k = top_per_group(matched_facts, "fdc_id", [F.desc("amount"), "nutrient_id"], k)
    return top_k.join(nutrients, "nutrient_id").select(_OUTPUT_COLUMNS)


def flavonoid_listing(facts: DataFrame, flavonoids: DataFrame) -> DataFrame:
    """Rank each food's flavonoid facts by descending amount, then by class and name."""
    # Precompute the dictionary's alphabetical order so that facts are sorted on numeric keys.
    name_window = Window.orderBy(
        collation_key("flavonoid_class"), collation_key("nutrient_name"), "nutrient_id"
    )
    ordinals = flavonoids.select(
        "nutrient_id", F.row_number().over(name_window).alias("ordinal")
    )
    flavonoid_facts = facts.filter(not_null("fdc_id")).join(ordinals, "nutrient_id")
    ranked = rank_within(
        flavonoid_facts, "fdc_id", [F.desc_nulls_last("amount"), "ordinal"]
    )
    return ranked.join(flavonoids, "nutrient_id").select(
        *_OUTPUT_COLUMNS, "flavonoid_class"
    )


def count_facts_per_food(facts: DataFrame) -> DataFrame:
    """Count the facts per `fdc_id` as `fact_rows`."""
    return facts.groupBy("fdc_id").agg(F.count("*").alias("fact_rows"))


def food_profile_lookup(
    spark: SparkSession, data_dir: str, fdc_id: int = SAMPLE_FOOD
) -> DataFrame:
    """Look up one food's nutrient profile, including flavonoids, in a single scan of the facts."""
    tables = Warehouse(spark, data_dir)
    facts = filter_rows(views.get_integrated_facts(tables), fdc_id=fdc_id).select(
        views.MEASUREMENT_COLUMNS
    )
    return build_food_profiles(
        materialize(facts), views.get_integrated_dictionary(tables)
    ).drop("fdc_id")


def all_food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every food's nutrient profile, including flavonoids."""
    tables = Warehouse(spark, data_dir)
    facts = views.get_integrated_facts(tables).filter(not_null("fdc_id"))
    return build_food_profiles(facts, views.get_integrated_dictionary(tables))


def nutrient_counts_per_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every food's non-flavonoid and flavonoid measurements, including null amounts."""
    tables = Warehouse(spark, data_dir)
    dictionary = views.get_integrated_dictionary(tables)
    return entity_summary(
        views.get_integrated_facts(tables), tables[FOOD.name], dictionary
    )


def top_nutrients_per_food(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """List every food's top `k` non-flavonoid nutrients by amount."""
    tables = Warehouse(spark, data_dir)
    return top_nutrients(
        tables[FACT.name], views.get_non_flavonoid_nutrients(tables), k
    )


def flavonoid_listing_per_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every food's flavonoid amounts, ranked in report order, including zeros and nulls."""
    tables = Warehouse(spark, data_dir)
    return flavonoid_listing(
        views.get_integrated_facts(tables), views.flavonoids(tables)
    )


def food_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each food type's share of all foods, ranked by descending row count."""
    shares = share_of_total(Warehouse(spark, data_dir)[FOOD.name], "data_type")
    return rank_all(shares, [F.desc("row_cnt"), "data_type"])


def food_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized search table with each food's codes, label and measurement counts."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged_counts = (
        warehouse[STAGED.name]
        .groupBy("food_code")
        .agg(F.count("*").alias("flavonoid_rows"))
    )
    label_columns = ["brand_owner", "gtin_upc"]
    catalog = warehouse[FOOD.name]
    for details in (
        join_aggregated(warehouse[BRIDGE.name], staged_counts, "food_code"),
        warehouse[LEGACY.name],
        empty_to_null(warehouse[LABEL.name], label_columns),
        count_facts_per_food(warehouse[FACT.name]),
    ):
        catalog = catalog.join(details, "fdc_id", "left")
    count_columns = ["fact_rows", "flavonoid_rows"]
    catalog = catalog.fillna(0, count_columns).select(
        "fdc_id",
        "data_type",
        "description",
        "food_code",
        "ndb_number",
        *label_columns,
        *count_columns,
    )
    return warehouse.publish_table("food_catalog", catalog)
