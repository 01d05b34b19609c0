"""Extract the three sheets of each source workbook into staging tables.

`data_dir` is the landing directory. A workbook that is unreadable or missing one of the three
sheets is rejected entirely. Each table also gets a fully quoted CSV copy, named `<table>_csv`.

With `strict`, any rejection fails the job. With `require_rows`, the job fails if a table would be
empty. In both cases the target tables are left unchanged, but the rejected records are published.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import SHEETS, STAGED
from nutriweave.operators.cleaning import drop_blank_rows
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.loading.store import publish_load, store_records
from nutriweave.runtime import run_concurrently, delete_materialized, materialize
from nutriweave.sources.landing import LandingZone, open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.sources.workbooks import bind_sheet, read_workbook_rows, xlsx_ingest


def stage_sheets(
    warehouse: Warehouse, landing: LandingZone, sheets: Sequence[str]
) -> dict:
    """Write the given sheets' staging tables without publishing them, and return load metrics."""
    rows = read_workbook_rows(landing, sheets, required=list(SHEETS))
    if is_reused := len(sheets) > 1:
        rows = materialize(rows)

    def stage_sheet(sheet: str) -> dict[str, int]:
        spec = SHEETS[sheet]
        metrics = store_records(warehouse, bind_sheet(rows, sheet, spec), spec)
        warehouse.replace(
            f"{spec.name}_csv", warehouse[spec.name].select(spec.names), "csv"
        )
        return metrics

    table_metrics = run_concurrently(partial(stage_sheet, sheet) for sheet in sheets)
    if is_reused:
        delete_materialized(rows)
    return {
        SHEETS[sheet].name: metrics for sheet, metrics in zip(sheets, table_metrics)
    }


def stage_workbook_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Stage the measurements, including duplicates, numbered from 1 by workbook and sheet row."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    _stage_and_publish(warehouse, ["FLAVVAL"], strict, require_rows)
    return warehouse[STAGED.name]


def stage_workbook_dictionaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Stage the compound and food lookup tables, keeping the first valid row per code.

    Returns the rows of both, each with its `sheet_name`, `code` and `description`.
    """
    desc_columns = {
        "FLAVDESC": "flavonoid_description",
        "MAINFOODDESC": "main_food_description",
    }
    warehouse = Warehouse(spark, data_dir, out_dir)
    _stage_and_publish(warehouse, list(desc_columns), strict, require_rows)
    return union_by_name(
        warehouse[SHEETS[sheet].name]
        .select(F.lit(sheet).alias("sheet_name"), "*")
        .withColumnsRenamed({SHEETS[sheet].key: "code", desc_column: "description"})
        for sheet, desc_column in desc_columns.items()
    )


def delivered_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview staging: return all measurement sheet rows with any rejection reason."""
    return xlsx_ingest(open_landing(spark, data_dir), "FLAVVAL", STAGED)


def filled_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every non-blank workbook row, across all sheets."""
    rows = drop_blank_rows(read_workbook_rows(open_landing(spark, data_dir)), ["cells"])
    return rows.select("file_id", "sheet_name", "position", "cells")


def _stage_and_publish(
    warehouse: Warehouse, sheets: Sequence[str], strict: bool, require_rows: bool
) -> None:
    landing = open_landing(warehouse.spark, warehouse.data_dir)
    publish_load(
        warehouse, stage_sheets(warehouse, landing, sheets), strict, require_rows
    )
