"""Product-level queries on labels: barcode deduplication, entity resolution and serving sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import FACT, FOOD, LABEL, SERVING_SIZE
from nutriweave.functions.conditions import not_null
from nutriweave.operators.cleaning import coerce_decimal
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.components import connected_components
from nutriweave.operators.profiling import share_of_total, value_distribution
from nutriweave.sources.warehouse import Warehouse

# Unit codes used on labels for grams and millilitres. One millilitre is treated as one gram.
METRIC_SERVING_UNITS = ("g", "grm", "ml", "mlt")

# Barcodes are normalized by stripping non-digits and leading zeros from `gtin_upc`.
HAS_BARCODE = "gtin_upc RLIKE '[1-9]'"
NORMALIZED_BARCODE = "trim(LEADING '0' FROM regexp_replace(gtin_upc, '[^0-9]++', ''))"


def current_label_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published label per barcode, breaking ties by highest `fdc_id`."""
    warehouse = Warehouse(spark, data_dir)
    latest_label = F.max(F.struct("publication_date", "fdc_id", "brand_owner"))
    return (
        warehouse[LABEL.name]
        .filter(HAS_BARCODE)
        .selectExpr(f"{NORMALIZED_BARCODE} AS barcode", "fdc_id", "brand_owner")
        .join(warehouse[FOOD.name], "fdc_id", "left")
        .groupBy("barcode")
        .agg(F.count("*").alias("labels"), latest_label.alias("label"))
        .select(
            "barcode",
            "labels",
            "label.fdc_id",
            "label.publication_date",
            "label.brand_owner",
        )
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labels into products, matching on barcode or on brand owner and material code.

    Each label gets an edge only to the lowest `fdc_id` with the same identifier, so an identifier
    produces one edge per label. `product_id` is the product's lowest `fdc_id`.
    """
    labels = Warehouse(spark, data_dir)[LABEL.name]
    barcode_keys = labels.filter(HAS_BARCODE).selectExpr(
        "fdc_id", "''", NORMALIZED_BARCODE
    )
    sku_keys = labels.filter(
        "trim(brand_owner) <> '' AND trim(material_code) <> ''"
    ).selectExpr("fdc_id", "lower(trim(brand_owner))", "lower(trim(material_code))")
    match_keys = barcode_keys.union(sku_keys).toDF("fdc_id", "issuer", "code")
    min_ids = match_keys.groupBy("issuer", "code").agg(
        F.min("fdc_id").alias("first_id")
    )
    edges = join_aggregated(match_keys, min_ids, ["issuer", "code"]).select(
        "fdc_id", "first_id"
    )
    components = connected_components(labels.select("fdc_id"), "fdc_id", edges)
    component_sizes = components.groupBy("component").agg(F.count("*").alias("labels"))
    product_groups = join_aggregated(components, component_sizes, "component")
    return product_groups.selectExpr("fdc_id", "component AS product_id", "labels")


def nutrients_per_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert amounts from per 100 g or ml to per serving, for labels with a metric serving."""
    warehouse = Warehouse(spark, data_dir)
    is_metric = F.col("serving_size_unit").rlike(
        rf"(?i)\A *({'|'.join(METRIC_SERVING_UNITS)}) *\z"
    )
    labels = warehouse[LABEL.name].filter(is_metric).select("fdc_id", "serving_size")
    servings = coerce_decimal(labels, ["serving_size"], SERVING_SIZE, on_error="null")
    return (
        warehouse[FACT.name]
        .filter(not_null("amount"))
        .join(servings.filter("serving_size > 0"), "fdc_id")
        .selectExpr(
            "id",
            "fdc_id",
            "nutrient_id",
            "serving_size",
            "CAST(amount * serving_size * 0.01 AS decimal(20,4)) AS amount_per_serving",
        )
    )


def labels_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per brand owner, ignoring case and accents in the name."""
    return value_distribution(Warehouse(spark, data_dir)[LABEL.name], "brand_owner")


def label_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category's share of all labels."""
    return share_of_total(
        Warehouse(spark, data_dir)[LABEL.name], "branded_food_category"
    )
