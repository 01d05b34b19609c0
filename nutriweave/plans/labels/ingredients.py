"""Ingredient frequency analysis and category prediction for branded foods."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import LABEL
from nutriweave.functions.text import null_if_empty
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.ranking import top_per_group
from nutriweave.plans.holdout import holdout_split, publish_predictions
from nutriweave.runtime import run_concurrently, materialize, portable
from nutriweave.sources.warehouse import Warehouse

CATEGORY_COLUMN = "branded_food_category"
SUGGESTIONS_TABLE = "suggested_categories"

SMOOTHING = 0.1
_SCORE_SCALE = 1_000_000
# Approximate limits per task: labels in a block, and scores held in memory at a time.
_BLOCK_LABELS = 50_000
_SCORES_AT_ONCE = 50_000


def parse_ingredient_names(column: str = "ingredients") -> Column:
    """Parse an ingredient list into distinct lowercase names, including those inside brackets."""
    normalized = F.regexp_replace(column, r"[ \t\r\n]++", " ")
    tokens = F.regexp_extract_all(
        normalized, F.lit(r"[^,;.()\[\] ]++(?: [^,;.()\[\] ]++)*+"), 0
    )
    return F.array_distinct(F.transform(tokens, F.lower))


def ingredient_frequency(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` ingredients by label count in each branded food category."""
    labels = Warehouse(spark, data_dir)[LABEL.name].filter(F.col(CATEGORY_COLUMN) != "")
    counts = (
        labels.select(
            CATEGORY_COLUMN, F.explode(parse_ingredient_names()).alias("ingredient")
        )
        .groupBy(CATEGORY_COLUMN, "ingredient")
        .agg(F.count("*").alias("labels"))
    )
    top_ingredients = top_per_group(
        counts, CATEGORY_COLUMN, [F.desc("labels"), "ingredient"], k
    )
    return top_ingredients.select(CATEGORY_COLUMN, "place", "ingredient", "labels")


def predict_branded_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a naive Bayes classifier on ingredient lists and predict a category for every label.

    Predictions are written to a separate table, `suggested_categories`. The release reports
    accuracy on the holdout set.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    actual = null_if_empty(CATEGORY_COLUMN)
    labels = materialize(
        warehouse[LABEL.name].select(
            "fdc_id",
            holdout_split("fdc_id", F.isnotnull(actual)).alias("split"),
            actual.alias("actual"),
            parse_ingredient_names().alias("items"),
        )
    )
    predictions = _with_prediction(labels).select(
        "fdc_id", "split", "actual", "predicted"
    )
    accuracy = "avg(int(predicted <=> actual))"
    return publish_predictions(
        warehouse, SUGGESTIONS_TABLE, predictions, test_accuracy=accuracy
    )


def _with_prediction(labels: DataFrame) -> DataFrame:
    """Fit the model on the training split and add a `predicted` category to every label.

    The model is a table of counts, so it scales to any number of ingredients and categories.
    A label is scored only for categories in which one of its ingredients was seen, and falls back
    to the majority category if there are none. Each block of labels is cogrouped with the model
    rows for its ingredients and scored in one task, so (label, category) scores are not shuffled.
    """
    train = labels.filter("split = 'train'").withColumnRenamed("actual", "predicted")
    ingredient = F.explode("items").alias("ingredient")
    token_count = F.zeroifnull(F.sum(F.array_size("items"))).alias("mentions")
    aggregates = [
        train.select("predicted", ingredient)
        .groupBy("predicted", "ingredient")
        .count(),
        train.groupBy("predicted").agg(F.count("*").alias("labels"), token_count),
    ]
    counts, categories = run_concurrently(partial(materialize, df) for df in aggregates)
    majority_category = categories.agg(
        F.min_by("predicted", F.struct(-categories.labels, "predicted"))
    )
    vocabulary = counts.select("ingredient").distinct()

    unseen_log_prob = F.log(
        SMOOTHING / (F.col("mentions") + SMOOTHING * vocabulary.count())
    )
    # Use fixed-point gains: integer sums are order-independent, so equal lists get equal scores.
    gain = (
        (F.log1p(F.col("count") / SMOOTHING) * _SCORE_SCALE).cast("long").alias("gain")
    )
    model = counts.join(categories, "predicted").select(
        "ingredient",
        "predicted",
        gain,
        F.log("labels").alias("prior"),
        unseen_log_prob.alias("unseen"),
    )
    block_id = F.pmod(F.xxhash64("fdc_id"), F.lit(labels.count() // _BLOCK_LABELS + 1))
    block_ingredients = labels.select(
        block_id.alias("model_block"), ingredient
    ).distinct()
    predictions = (
        labels.select(block_id.alias("block"), "fdc_id", "items")
        .dropna()
        .groupBy("block")
        .cogroup(
            join_aggregated(model, block_ingredients, "ingredient", "inner").groupBy(
                "model_block"
            )
        )
        .applyInArrow(portable(_predict_categories), "fdc_id long, predicted string")
    )
    result = labels.join(predictions, "fdc_id", "left")
    return result.withColumn(
        "predicted", F.coalesce("predicted", majority_category.scalar())
    )


def _predict_categories(labels: pa.Table, model: pa.Table) -> pa.Table:
    """Predict a category for each label with a known ingredient; ties go to the first by name."""
    model = model.sort_by("ingredient")
    vocabulary = pc.unique(model["ingredient"])
    categories = pc.unique(model["predicted"]).sort()
    entry_counts = np.bincount(pc.index_in(model["ingredient"], vocabulary).to_numpy())
    end_offsets = entry_counts.cumsum()
    gain = model["gain"].to_numpy()
    category_idx = pc.index_in(model["predicted"], categories).to_numpy()
    category_params = model.take(pc.index_in(categories, model["predicted"]))
    log_prior = category_params["prior"].to_numpy()
    unseen_log_prob = category_params["unseen"].to_numpy()

    tokens = {
        "fdc_id": labels["fdc_id"].take(pc.list_parent_indices(labels["items"])),
        "item": pc.index_in(pc.list_flatten(labels["items"]), vocabulary),
    }
    token_fdc_ids, vocab_idx = (
        c.to_numpy() for c in pa.table(tokens).drop_null().sort_by("fdc_id").columns
    )
    ids, label_idx, token_counts = np.unique(
        token_fdc_ids, return_inverse=True, return_counts=True
    )
    best_idx = np.empty(len(ids), np.int64)
    batch_size = _SCORES_AT_ONCE // (len(categories) + 1) + 1
    for start in range(0, len(ids), batch_size):
        rows = slice(start, start + batch_size)
        token_slice = slice(*label_idx.searchsorted([start, start + batch_size]))
        sizes = entry_counts[vocab_idx[token_slice]]
        entry_idx = np.arange(sizes.sum()) + (
            end_offsets[vocab_idx[token_slice]] - sizes.cumsum()
        ).repeat(sizes)
        flat_idx = ((label_idx[token_slice] - start) * len(categories)).repeat(
            sizes
        ) + category_idx[entry_idx]
        base_scores = log_prior + token_counts[rows, None] * unseen_log_prob
        gains = np.bincount(flat_idx, gain[entry_idx], base_scores.size).reshape(
            base_scores.shape
        )
        best_idx[rows] = np.where(
            gains > 0, base_scores + gains / _SCORE_SCALE, -np.inf
        ).argmax(axis=1)
    return pa.table({"fdc_id": ids, "predicted": categories.take(best_idx)})
