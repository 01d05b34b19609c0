"""Incrementally load fact CSV files from the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nutriweave.catalog import FACT, SOURCE_FILE
from nutriweave.plans.integration.views import MEASUREMENT_COLUMNS
from nutriweave.plans.loading.csv_tables import read_records
from nutriweave.plans.loading.store import refusals_of, get_rejected_records, valid
from nutriweave.runtime import (
    collect_bounded,
    run_concurrently,
    delete_materialized,
    materialize,
)
from nutriweave.sources.landing import (
    LandingZone,
    LandingFolder,
    LandingTable,
    has_file_table,
)
from nutriweave.sources.warehouse import Warehouse
from nutriweave.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    compute_bucket,
    prune_to_batch_buckets,
)

FACT_VERSIONS_TABLE = "fact_versions"
VERSION_KEY = ["id", *MEASUREMENT_COLUMNS]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_fact_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Load and deduplicate fact versions, regardless of how late a file is redelivered.

    Batches are deduplicated against the target table, so the stream is stateless. Each batch reads
    only the affected ID buckets and is compared only with existing versions of its own IDs.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    runner = StreamRunner(warehouse, files_per_batch, interval)
    file_stream, to_landing_zone = _open_file_stream(runner)

    def write_batch(batch: DataFrame) -> dict[str, int]:
        records = materialize(read_records(to_landing_zone(batch), FACT))
        incoming_versions = valid(records).select(
            *VERSION_KEY, compute_bucket("id").alias("bucket")
        )
        pruned_target = prune_to_batch_buckets(
            incoming_versions, warehouse[FACT_VERSIONS_TABLE]
        )
        existing_versions = pruned_target.join(
            incoming_versions.select("id"), "id", "left_semi"
        )
        new_versions = (
            incoming_versions.distinct()
            .subtract(existing_versions)
            .orderBy("bucket", "id")
        )
        added_count, rejected_count = run_concurrently(
            [
                partial(runner.append, FACT_VERSIONS_TABLE, new_versions),
                partial(
                    runner.append,
                    refusals_of(FACT_VERSIONS_TABLE),
                    get_rejected_records(records),
                ),
            ]
        )
        delete_materialized(records)
        return {"rows_added": added_count, "rows_refused": rejected_count}

    schema = StructType([FACT.schema[name] for name in VERSION_KEY]).add(
        "bucket", "integer"
    )
    warehouse.declare(FACT_VERSIONS_TABLE, schema)
    runner.publish_batches(file_stream, FACT_VERSIONS_TABLE, write_batch)
    return warehouse[FACT_VERSIONS_TABLE].select(VERSION_KEY)


def _open_file_stream(
    runner: StreamRunner,
) -> tuple[DataFrame, Callable[[DataFrame], LandingZone]]:
    """Return a stream of new files and a function that wraps each batch in a `LandingZone`."""
    spark = runner.warehouse.spark
    data_dir = runner.warehouse.data_dir
    if has_file_table(spark, data_dir):
        return runner.read(SOURCE_FILE), LandingTable

    def to_landing_zone(batch: DataFrame) -> LandingZone:
        rows = collect_bounded(batch, runner.files_per_batch, "files in one batch")
        return LandingFolder(
            spark, [unquote(row.file_path) for row in rows], numbered=False
        )

    file_stream = spark.readStream.load(
        data_dir,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"{FACT.name}.csv",
        **runner.source_options,
    )
    return file_stream.select("_metadata.file_path"), to_landing_zone
