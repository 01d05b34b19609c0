"""Train/test splitting and holdout evaluation of model predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 5


def holdout_split(key: str, has_label: Column) -> Column:
    """Assign `unlabelled` if there is no label, `test` to a fixed 20% of keys, or else `train`."""
    is_holdout = F.col(key) % HOLDOUT_MODULUS == 0
    return F.when(~has_label, "unlabelled").when(is_holdout, "test").otherwise("train")


def publish_predictions(
    warehouse: Warehouse, table: str, predictions: DataFrame, **metrics: str
) -> DataFrame:
    """Publish predictions to their own table, with SQL aggregate `metrics` over the test split."""
    warehouse.replace(table, predictions)
    metric_exprs = [f"{expr} AS {name}" for name, expr in metrics.items()]
    test_metrics = (
        warehouse[table]
        .filter("split = 'test'")
        .selectExpr("count(*) AS test_rows", *metric_exprs)
    )
    warehouse.publish(**test_metrics.first().asDict())
    return warehouse[table]
