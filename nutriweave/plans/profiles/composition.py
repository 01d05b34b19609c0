"""Food composition vectors: the food-by-compound matrix, similarity search and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import cycle

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, COMPOUND, STAGED, STAGED_VALUE, TOTAL_FLAVONOIDS
from nutriweave.functions.conditions import not_null
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.neighbours import (
    DEFAULT_TOLERANCE,
    CELL_SIZE,
    nearest_neighbours,
)
from nutriweave.plans.integration.views import collect_dictionary_codes
from nutriweave.runtime import run_concurrently, materialize_and_measure
from nutriweave.sources.warehouse import Warehouse


def food_flavonoid_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the measurements to one row per survey food, with one array element per compound.

    `amounts` is ordered by compound code. Missing values are null, never 0.
    """
    tables = Warehouse(spark, data_dir)
    codes = collect_dictionary_codes(tables[COMPOUND.name], "nutrient_code")
    matrix = join_aggregated(
        tables[BRIDGE.name],
        _get_max_compound_amounts(tables[STAGED.name], codes),
        "food_code",
        "inner",
    )
    measured_count = F.array_size(F.array_compact("amounts"))
    return matrix.select(
        "fdc_id", "food_code", "amounts", measured_count.alias("measured")
    )


def similar_foods_by_flavonoids(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    allowance: float = DEFAULT_TOLERANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each staged food's `k` approximate nearest neighbours by individual compound shares.

    `similarity` is the exact cosine similarity of the two profiles, and is at most `allowance`
    below the brute-force result at the same rank. `cell_size` caps the profiles searched per task.
    """
    tables = Warehouse(spark, data_dir)
    profiles = _build_composition_profiles(
        tables, _get_individual_compound_codes(tables)
    )
    return nearest_neighbours(profiles, k, allowance, cell_size).selectExpr(
        "id AS food_code", "place", "neighbour AS neighbour_code", "similarity"
    )


def cluster_flavonoid_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 6,
    starts: int = 6,
) -> DataFrame:
    """Group the staged foods into `k` clusters by k-means on their normalized flavonoid profiles.

    `distance` is the Euclidean distance from a food's profile to its cluster centroid. Cluster
    sizes and centroids are written to `flavonoid_clusters`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    codes = _get_individual_compound_codes(warehouse)
    assignments = _with_cluster(
        _build_composition_profiles(warehouse, codes), k, starts
    )
    mean_exprs = ", ".join(f"avg(profile[{index}])" for index in range(len(codes)))
    clusters = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("foods"),
        F.expr(f"array({mean_exprs})").cast("array<double>").alias("mean_profile"),
    )
    clusters = warehouse.publish_table("flavonoid_clusters", clusters, compounds=codes)
    squared_diffs = (
        "zip_with(profile, mean_profile, (x, mean) -> (x - mean) * (x - mean))"
    )
    return assignments.join(clusters, "cluster_id").selectExpr(
        "food_code",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def _with_cluster(profiles: DataFrame, k: int, starts: int) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of several k-means fits.

    A single fit often converges to a poor local optimum. k-means|| initialization tends to waste
    clusters on outliers, so every other fit uses random initialization.
    """
    profiles, metrics = materialize_and_measure(profiles, foods=F.count("*"))
    if metrics["foods"] == 0:
        return profiles.limit(0).withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=k,
            seed=seed,
            initMode=mode,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        for seed, mode in zip(range(starts), cycle(["random", "k-means||"]))
    ]
    models = run_concurrently(
        partial(estimator.fit, features) for estimator in estimators
    )
    # Equivalent fits differ only by floating-point noise; round the cost so the first is chosen.
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / metrics["foods"], 9),
    )
    return best_model.transform(features)


def _get_individual_compound_codes(tables: Warehouse) -> list[int]:
    codes = collect_dictionary_codes(tables[COMPOUND.name], "nutrient_code")
    return [code for code in codes if code < TOTAL_FLAVONOIDS]


def _get_max_compound_amounts(staged: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Return each compound's maximum value per food code, shuffling only one row per food."""
    max_exprs = ", ".join(
        f"max(nutrient_value) FILTER (WHERE nutrient_code = {c:d})" for c in codes
    )
    amounts = F.expr(f"array({max_exprs})").cast(
        f"array<{STAGED_VALUE.simpleString()}>"
    )
    return (
        staged.filter(not_null("food_code"))
        .groupBy("food_code")
        .agg(amounts.alias("amounts"))
    )


def _build_composition_profiles(tables: Warehouse, codes: Sequence[int]) -> DataFrame:
    """L1-normalize each food's positive compound values, omitting foods that have none.

    Values are scaled to integers before dividing, so proportional foods get identical profiles.
    """
    staged = tables[STAGED.name]
    positive_values = staged.filter(
        staged.nutrient_code.isin(codes) & (staged.nutrient_value > 0)
    )
    scaled_amounts = (
        f"transform(amounts, x -> rint(nvl(double(x), 0) * {10**STAGED_VALUE.scale}))"
    )
    return (
        _get_max_compound_amounts(positive_values, codes)
        .withColumn("units", F.expr(scaled_amounts))
        .withColumn("total", F.expr("aggregate(units, 0D, (a, b) -> a + b)"))
        .selectExpr("food_code", "transform(units, x -> x / total) AS profile")
    )
