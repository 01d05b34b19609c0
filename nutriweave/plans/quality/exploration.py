"""Exploratory profiling of the loaded tables: row, null and distinct counts, and column stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import FACT, FOOD, LABEL, LOADED_TABLES, STAGED
from nutriweave.operators import profiling
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.quality.integrity import OPTIONAL_FACT_COLUMNS
from nutriweave.sources.warehouse import Warehouse


def loaded_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine loaded tables."""
    tables = Warehouse(spark, data_dir)
    return profiling.table_counts(
        {spec.name: tables[spec.name] for spec in LOADED_TABLES}
    )


def fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each optional column of the fact table."""
    return profiling.null_profile(
        Warehouse(spark, data_dir)[FACT.name], OPTIONAL_FACT_COLUMNS
    )


def staged_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each column of the staged measurements."""
    return profiling.distinct_counts(
        Warehouse(spark, data_dir)[STAGED.name], STAGED.names
    )


def food_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the food master: missing values, range, width and numeric content."""
    return profiling.column_profile(Warehouse(spark, data_dir)[FOOD.name], FOOD.names)


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the food and label tables to justify their declared widths."""
    tables = Warehouse(spark, data_dir)
    return union_by_name(
        profiling.text_profile(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in (FOOD.name, LABEL.name)
    )
