"""Audit source files before loading them, and reconcile their record counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CORE_TABLES
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.loading.csv_tables import read_records
from nutriweave.plans.loading.store import valid
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.csv_files import UNREADABLE, audit_csv_files
from nutriweave.sources.landing import open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.sources.workbooks import xlsx_sheet_inventory
from nutriweave.specs import TableSpec


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line and record counts per CSV file, to show what a line-based load would lose."""
    return audit_csv_files(open_landing(spark, data_dir))


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sheet of every workbook with its size and header."""
    return xlsx_sheet_inventory(open_landing(spark, data_dir))


def load_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each core CSV file's record count with its rejected, duplicate and loaded counts.

    A file is `complete` if all of its records load. An unreadable file has null counts.
    """
    landing = open_landing(spark, data_dir)

    def validate_table(spec: TableSpec) -> DataFrame:
        keyed = read_records(landing, spec).withColumnRenamed(spec.key, "key")
        return materialize(
            keyed.select("file_id", "file_name", "position", "key", "reason")
        )

    records = union_by_name(
        run_concurrently(partial(validate_table, spec) for spec in CORE_TABLES)
    )
    # Each key is loaded from the first file that contains a valid record for it.
    loaded_counts = (
        valid(records)
        .groupBy("file_name", "key")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("loaded"))
    )
    report = (
        records.groupBy("file_id", "file_name")
        .agg(
            F.count("position").alias("records"),
            F.count_if(F.isnull("reason")).alias("valid"),
            (F.count_if(records.reason == UNREADABLE) == 0).alias("readable"),
        )
        .join(loaded_counts, "file_id", "left")
        .fillna(0, "loaded")
        .selectExpr(
            "file_id",
            "file_name",
            "if(readable, records, NULL) AS expected_rows",
            "if(readable, records - valid, NULL) AS rejected_rows",
            "if(readable, valid - loaded, NULL) AS repeated_rows",
            "if(readable, loaded, NULL) AS loaded_rows",
            "readable AND loaded = records AS complete",
        )
    )
    return Warehouse(spark, data_dir, out_dir).publish_table(
        "load_reconciliation", report
    )
