"""Cast raw string columns to their declared types and report values that fail to convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import FOOD, LABEL, LABEL_DATES, SERVING_SIZE, STAGED_FOOD
from nutriweave.functions.convert import parse_date, parse_decimal
from nutriweave.operators import cleaning
from nutriweave.sources.warehouse import Warehouse


def clean_branded_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the label table to its declared schema without dropping any rows.

    Empty strings become null and other strings are unchanged. Dates and serving sizes that fail to
    parse become null; `conversion_loss_report` lists them.
    """
    return cleaning.conform_to_schema(Warehouse(spark, data_dir)[LABEL.name], LABEL)


def store_clean_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the label table to its declared schema and overwrite the stored version."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    typed_labels = cleaning.conform_to_schema(warehouse[LABEL.name], LABEL)
    return warehouse.publish_table(LABEL.name, typed_labels)


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dates and serving sizes that lenient parsing sets to null, with row counts."""
    parsed_columns = ["serving_size", *LABEL_DATES]
    labels = Warehouse(spark, data_dir)[LABEL.name]
    string_columns = [
        labels[name].cast("string").alias(name) for name in parsed_columns
    ]
    value_counts = (
        labels.unpivot("fdc_id", string_columns, "column_name", "raw_value")
        .filter("raw_value <> ''")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_cnt"), F.min("fdc_id").alias("first_fdc_id"))
    )
    size = parse_decimal("raw_value", SERVING_SIZE)
    date = parse_date("raw_value")
    is_serving_size = value_counts.column_name == "serving_size"
    return value_counts.filter(
        F.when(is_serving_size, F.isnull(size)).otherwise(F.isnull(date))
    )


def labels_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels with empty strings replaced by null and all other values unchanged."""
    return cleaning.empty_to_null(Warehouse(spark, data_dir)[LABEL.name])


def label_serving_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's serving size as a decimal, or null if it cannot be parsed."""
    sizes = Warehouse(spark, data_dir)[LABEL.name].select("fdc_id", "serving_size")
    return cleaning.coerce_decimal(
        sizes, ["serving_size"], SERVING_SIZE, on_error="null"
    )


def label_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each label's dates, accepting only the ISO year-month-day format."""
    dates = Warehouse(spark, data_dir)[LABEL.name].select("fdc_id", *LABEL_DATES)
    return cleaning.coerce_date_iso(dates, LABEL_DATES)


def label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each label's dates, accepting any supported format."""
    dates = Warehouse(spark, data_dir)[LABEL.name].select("fdc_id", *LABEL_DATES)
    return cleaning.coerce_date_lenient(dates, LABEL_DATES)


def food_category_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each food's category id to an integer; branded category names become null."""
    categories = Warehouse(spark, data_dir)[FOOD.name].select(
        "fdc_id", "food_category_id"
    )
    return cleaning.coerce_int(categories, ["food_category_id"], on_error="null")


def trimmed_food_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged food dictionary with descriptions trimmed and blanks replaced by null."""
    return cleaning.trim_to_null(Warehouse(spark, data_dir)[STAGED_FOOD.name])
