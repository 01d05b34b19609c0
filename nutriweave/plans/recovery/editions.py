"""Compare the two editions of the food code list and report the resulting match failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, STAGED, STAGED_FOOD
from nutriweave.functions.conditions import sum_where
from nutriweave.functions.numbers import integer_divide, percentage
from nutriweave.operators.ranking import top_rows
from nutriweave.operators.reconcile import (
    compare_versions,
    key_coverage,
    version_diff,
    version_overlap,
)
from nutriweave.plans.integration import views
from nutriweave.sources.warehouse import Warehouse


def food_group(code_column: str = "food_code") -> Column:
    """Extract the food group: the first two digits of an eight-digit food code."""
    return integer_divide(F.col(code_column), 1_000_000)


def edition_code_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every code in either edition as `shared`, `retired` or `added`."""
    previous, current = _read_editions(spark, data_dir)
    return (
        compare_versions(previous, current, "food_code")
        .join(previous, "food_code", "left")
        .selectExpr(
            "food_code",
            "status",
            "main_food_description AS old_description",
            "new_rows AS current_foods",
        )
    )


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the food codes present in both editions."""
    return version_overlap(*_read_editions(spark, data_dir), "food_code")


def changed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the food codes that were retired or added between the editions."""
    return version_diff(*_read_editions(spark, data_dir), "food_code")


def top_unmatched_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` food codes by number of quarantined values."""
    tables = Warehouse(spark, data_dir)
    return (
        top_rows(views.unmatched_codes(tables), [F.desc("row_cnt"), "food_code"], k)
        .join(tables[STAGED_FOOD.name], "food_code", "left")
        .select("place", "food_code", "main_food_description", "row_cnt")
    )


def match_coverage_by_food_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and unmatched row and code counts for each food group."""
    tables = Warehouse(spark, data_dir)
    coverage = key_coverage(tables[STAGED.name], tables[BRIDGE.name], "food_code")
    return (
        coverage.groupBy(food_group().alias("food_group"))
        .agg(
            F.sum("row_cnt").alias("staged_rows"),
            sum_where("row_cnt", ~coverage.matched).alias("unmatched_rows"),
            F.count("food_code").alias("codes"),
            F.count_if(~coverage.matched & F.isnotnull("food_code")).alias(
                "unmatched_codes"
            ),
        )
        .withColumn("unmatched_pct", percentage("unmatched_rows", "staged_rows"))
    )


def _read_editions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, data_dir)
    return tables[STAGED_FOOD.name], tables[BRIDGE.name]
