"""Integrate a stream of staged values by joining it to a static bridge table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, STAGED
from nutriweave.functions.numbers import percentage
from nutriweave.operators.combine import flag_key_match, union_by_name
from nutriweave.operators.reconcile import bridge_join, quarantine_unmatched
from nutriweave.plans.integration.views import STAGED_KEY, UNMATCH_REASON
from nutriweave.runtime import run_concurrently
from nutriweave.sources.warehouse import Warehouse
from nutriweave.streaming.runner import FILES_PER_BATCH, StreamRunner

OUTPUT_TABLES = {
    "fact": "streamed_flavonoid_facts",
    "quarantine": "streamed_quarantine",
}


def stream_integrate_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Route staged values to the fact or quarantine table and return both, tagged by `route`."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    runner = StreamRunner(warehouse, files_per_batch, interval)
    staged_values = runner.read(STAGED)
    bridge = warehouse[BRIDGE.name]

    def route_rows(df: DataFrame) -> dict[str, DataFrame]:
        return {
            OUTPUT_TABLES["fact"]: bridge_join(df, bridge, "food_code", "fdc_id"),
            OUTPUT_TABLES["quarantine"]: quarantine_unmatched(
                df, bridge, "food_code", UNMATCH_REASON
            ),
        }

    def write_batch(batch: DataFrame) -> dict[str, int]:
        outputs = route_rows(batch)
        counts = run_concurrently(
            partial(runner.append, *output) for output in outputs.items()
        )
        return dict(zip(outputs, counts))

    for table, df in route_rows(staged_values).items():
        warehouse.declare(table, df.schema)
    runner.publish_batches(staged_values, OUTPUT_TABLES["fact"], write_batch)
    return union_by_name(
        warehouse[table].withColumn("route", F.lit(route))
        for route, table in OUTPUT_TABLES.items()
    ).select("route", "fdc_id", *STAGED_KEY, "nutrient_value", "unmatch_reason")


def stream_match_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each compound's match rate in `match_rate_by_compound`.

    The stored report is the only state. A stateful aggregation would disable adaptive query
    execution, which the bridge join needs to handle skewed food codes.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    runner = StreamRunner(warehouse, files_per_batch, interval)

    def to_counts(staged_values: DataFrame) -> DataFrame:
        flagged = flag_key_match(
            staged_values, warehouse[BRIDGE.name], "food_code", "matched"
        )
        return flagged.selectExpr(
            "nutrient_code", "1 AS staged_rows", "int(matched) AS matched_rows"
        )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("nutrient_code")
            .agg(*[F.sum(name).alias(name) for name in ("staged_rows", "matched_rows")])
            .withColumn("unmatched_rows", F.expr("staged_rows - matched_rows"))
            .withColumn("matched_pct", percentage("matched_rows", "staged_rows"))
        )

    return runner.keep_totals(
        runner.read(STAGED), "match_rate_by_compound", to_counts, aggregate_counts
    )
