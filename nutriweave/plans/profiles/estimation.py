"""Estimate total flavonoids from standard nutrient measurements."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, TOTAL_FLAVONOIDS
from nutriweave.functions.numbers import long_array
from nutriweave.operators.combine import join_aggregated
from nutriweave.plans.holdout import holdout_split, publish_predictions
from nutriweave.plans.integration import views
from nutriweave.runtime import materialize_and_measure
from nutriweave.sources.warehouse import Warehouse


def estimate_flavonoid_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate total flavonoids for every survey food, to help prioritize foods for analysis.

    Trains a log-scale ridge regression on foods with a measured total. Estimates are written to
    `flavonoid_estimates`, never to the fact table. The release reports the RMSE of ln(1 + total)
    on the holdout set.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    totals = views.get_max_staged_values(warehouse).filter(
        f"nutrient_code = {TOTAL_FLAVONOIDS} AND value >= 0"
    )
    log_amount = F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0)))
    log_amounts = F.map_from_entries(
        F.collect_list(F.struct("nutrient_id", log_amount))
    ).alias("levels")
    foods, train_metrics = materialize_and_measure(
        join_aggregated(
            warehouse[BRIDGE.name],
            totals.withColumnRenamed("value", "actual"),
            "food_code",
        )
        .join(
            views.get_max_survey_food_amounts(warehouse)
            .groupBy("fdc_id")
            .agg(log_amounts),
            "fdc_id",
            "left",
        )
        .withColumn("split", holdout_split("fdc_id", F.isnotnull("actual")))
        .select("fdc_id", "split", "actual", "levels"),
        largest=F.expr("max(double(if(split = 'train', actual, NULL)))"),
    )
    estimates = _with_estimate(foods, train_metrics["largest"])
    return publish_predictions(
        warehouse,
        "flavonoid_estimates",
        estimates.select("fdc_id", "split", "actual", "estimate"),
        test_log_rmse="sqrt(avg(pow(log1p(estimate) - log1p(actual), 2)))",
    )


def _with_estimate(foods: DataFrame, max_train_total: float | None) -> DataFrame:
    """Add `estimate` from a model with two features per nutrient: log amount and a presence flag.

    Estimates are clipped to [0, `max_train_total`], because an erroneous amount can be huge.
    """
    if max_train_total is None:
        return foods.withColumn("estimate", F.lit(None).cast("double"))
    is_train = F.col("split") == "train"
    measured_ids = (
        foods.filter(is_train)
        .select(F.explode(F.map_keys("levels")).alias("id"))
        .distinct()
    )
    nutrient_ids = long_array(views.collect_dictionary_codes(measured_ids, "id"))
    features = F.expr(
        "concat(array(1D), transform(row, x -> nvl(x, 0)), transform(row, x -> nvl2(x, 1D, 0D)))"
    )
    df = foods.withColumn(
        "row", F.transform(nutrient_ids, lambda nutrient: foods.levels[nutrient])
    )
    df = df.withColumns(
        {"features": array_to_vector(features), "label": F.log1p("actual")}
    )
    predictions = LinearRegression(regParam=0.05).fit(df.filter(is_train)).transform(df)
    estimate = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(max_train_total)
    )
    return predictions.withColumn("estimate", estimate)
