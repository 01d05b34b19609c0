"""Match retired codes to foods by description. Matches are only reported, never applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from nutriweave.catalog import BRIDGE, FOOD, STAGED_FOOD
from nutriweave.functions.numbers import percentage
from nutriweave.functions.text import words
from nutriweave.operators.combine import join_aggregated, anti_join
from nutriweave.operators.reconcile import (
    TEXT_KEYS,
    flag_text_match,
    recover_exact,
    recover_normalized,
    with_text_key,
)
from nutriweave.operators.set_similarity import set_similarity_join
from nutriweave.plans.integration import views
from nutriweave.runtime import materialize
from nutriweave.sources.warehouse import Warehouse

OLD_TEXT = "main_food_description"
NEW_TEXT = "description"


def get_retired_foods(tables: Warehouse) -> DataFrame:
    """Return the code and description of each staged food missing from the current edition."""
    staged = tables[STAGED_FOOD.name].select("food_code", OLD_TEXT)
    return anti_join(staged, tables[BRIDGE.name], "food_code")


def current_foods(tables: Warehouse) -> DataFrame:
    """Return the id, code and description of each food in the current edition."""
    foods = tables[BRIDGE.name].join(tables[FOOD.name], "fdc_id")
    return foods.select("fdc_id", "food_code", NEW_TEXT)


def recovery_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched codes whose description matches a current food, per matching method.

    `binary` requires identical strings, `exact` ignores case, accents and trailing spaces, and
    `normalized` also ignores leading spaces.
    """
    tables = Warehouse(spark, data_dir)
    codes = _get_unmatched_descriptions(tables)
    foods = materialize(current_foods(tables))
    for method in TEXT_KEYS:
        codes = flag_text_match(codes, OLD_TEXT, foods, NEW_TEXT, method)
    recovered_counts = [F.count_if(method).alias(method) for method in TEXT_KEYS]
    recovered_pct = percentage("recovered_codes", "unmatched_codes", DecimalType(6, 3))
    return (
        codes.agg(F.count("*").alias("unmatched_codes"), *recovered_counts)
        .unpivot("unmatched_codes", None, "method", "recovered_codes")
        .select(
            "method",
            "unmatched_codes",
            "recovered_codes",
            recovered_pct.alias("recovered_pct"),
        )
    )


def codes_with_equal_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched codes with a current food's description, ignoring case and accents."""
    tables = Warehouse(spark, data_dir)
    return recover_exact(
        _get_unmatched_descriptions(tables), OLD_TEXT, current_foods(tables), NEW_TEXT
    )


def codes_with_equal_trimmed_description(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List unmatched codes with a current food's description, ignoring case, accents and padding."""
    tables = Warehouse(spark, data_dir)
    codes = _get_unmatched_descriptions(tables)
    return recover_normalized(codes, OLD_TEXT, current_foods(tables), NEW_TEXT)


def description_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foods of any type whose description matches an unmatched code's, for manual review.

    Matching ignores case, accents and surrounding spaces; `identical` flags equal raw strings.
    """
    tables = Warehouse(spark, data_dir)
    codes = with_text_key(
        materialize(_get_unmatched_descriptions(tables)), OLD_TEXT, "normalized"
    )
    foods = with_text_key(tables[FOOD.name], NEW_TEXT, "normalized")
    is_identical = (F.col(OLD_TEXT) == F.col(NEW_TEXT)).alias("identical")
    matches = materialize(
        foods.join(codes, "text_key").select(
            "food_code", "fdc_id", "data_type", is_identical
        )
    )
    candidate_counts = matches.groupBy("food_code").agg(
        F.count("*").alias("candidates")
    )
    return join_aggregated(matches, candidate_counts, "food_code")


def fuzzy_description_candidates(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find candidate current foods for each retired code by fuzzy matching their descriptions.

    `similarity` is the Jaccard similarity of the word sets. Every qualifying pair is returned.
    """
    tables = Warehouse(spark, data_dir)
    retired = get_retired_foods(tables).select("food_code", words(OLD_TEXT))
    current = current_foods(tables).select("fdc_id", words(NEW_TEXT))
    return set_similarity_join(retired, current, threshold).toDF(
        "food_code", "fdc_id", "similarity"
    )


def _get_unmatched_descriptions(tables: Warehouse) -> DataFrame:
    codes = views.unmatched_codes(tables).join(
        tables[STAGED_FOOD.name], "food_code", "left"
    )
    return codes.select("food_code", OLD_TEXT)
