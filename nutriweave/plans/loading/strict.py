"""Load source files on an all-or-nothing basis: any error rejects the entire file."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CORE_TABLES, PUBLISHER_HEADERS, SHEETS
from nutriweave.errors import IntegrityError
from nutriweave.operators.combine import union_by_name
from nutriweave.operators.ranking import first_per_key
from nutriweave.plans.loading.csv_tables import read_records
from nutriweave.plans.loading.store import (
    REJECTION_COLUMNS,
    DUPLICATE_KEY_REASON,
    refusals_of,
    store_records,
)
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.csv_files import HEADER_ONLY, MISSING_COLUMN
from nutriweave.sources.landing import open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.sources.workbooks import bind_sheet, read_workbook_rows

REJECTED_FILES_TABLE = "refused_files"


def load_files_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: Mapping[str, str] = PUBLISHER_HEADERS,
    fail_on_fault: bool = False,
) -> DataFrame:
    """Load all nine tables, using only the source files that have no validation errors.

    Returns each file's `outcome`: `bad_file` if it is unreadable or missing its header, a column or
    a sheet; `bad_record`, with the sheet and position of the first invalid record; or `loaded`,
    with the number of rows written. Later records with a duplicate key are skipped but are not
    errors. `refused_files` holds the first error per file. With `fail_on_fault`, any error fails
    the run, and only that table is published.

    `headers` maps header aliases to column names and applies only when the column is missing.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    landing = open_landing(spark, data_dir)
    sources = [read_records(landing, spec, headers) for spec in CORE_TABLES]
    sources.append(read_workbook_rows(landing, list(SHEETS)))
    *csv_dfs, workbook_rows = run_concurrently(
        partial(materialize, source) for source in sources
    )
    parsed = [bind_sheet(workbook_rows, sheet, spec) for sheet, spec in SHEETS.items()]
    sheet_dfs = dict(
        zip(SHEETS, run_concurrently(partial(materialize, df) for df in parsed))
    )
    records_by_spec = dict(
        zip((*CORE_TABLES, *SHEETS.values()), (*csv_dfs, *sheet_dfs.values()))
    )
    validation_results = union_by_name(
        df.select(*REJECTION_COLUMNS, F.lit(sheet).cast("string").alias("sheet_name"))
        for sheet, df in (*((None, df) for df in csv_dfs), *sheet_dfs.items())
    )

    num_rejected = warehouse.replace(
        REJECTED_FILES_TABLE, _get_first_error_per_file(validation_results)
    )
    rejected_files = warehouse[REJECTED_FILES_TABLE]
    if num_rejected and fail_on_fault:
        warehouse.publish(published=False, files_refused=num_rejected)
        raise IntegrityError(
            f"{num_rejected} delivered files have a fault; see {REJECTED_FILES_TABLE}"
        )
    table_metrics = run_concurrently(
        partial(
            store_records,
            warehouse,
            df.join(rejected_files, "file_id", "left_anti"),
            spec,
        )
        for spec, df in records_by_spec.items()
    )
    load_metrics = {
        spec.name: metrics for spec, metrics in zip(records_by_spec, table_metrics)
    }
    warehouse.publish(published=True, files_refused=num_rejected, loads=load_metrics)

    rejected_rows = union_by_name(
        warehouse[refusals_of(spec.name)] for spec in records_by_spec
    )
    count_deltas = [
        validation_results.withColumn("stored", F.isnull("reason").cast("int")),
        rejected_rows.filter(F.col("reason") == DUPLICATE_KEY_REASON).withColumn(
            "stored", F.lit(-1)
        ),
        workbook_rows.select("file_id", "file_name", F.lit(0).alias("stored")),
    ]
    file_counts = (
        union_by_name(count_deltas)
        .groupBy("file_id", "file_name")
        .agg(F.sum("stored").alias("stored"))
    )
    return file_counts.join(
        rejected_files.drop("file_name"), "file_id", "left"
    ).selectExpr(
        "file_id",
        "file_name",
        "coalesce(outcome, 'loaded') AS outcome",
        "sheet_name",
        "position",
        "if(outcome IS NULL, stored, 0) AS loaded_rows",
    )


def _get_first_error_per_file(validation_results: DataFrame) -> DataFrame:
    is_record_error = F.isnotnull("position") & (F.col("reason") != MISSING_COLUMN)
    error_details = {
        name: F.when(is_record_error, F.col(name))
        for name in ("sheet_name", "position", "record")
    }
    outcome = F.when(is_record_error, "bad_record").otherwise("bad_file")
    errors = validation_results.filter(validation_results.reason != HEADER_ONLY)
    errors = errors.withColumns({"outcome": outcome, **error_details})
    sheet_order = F.array_position(F.lit(list(SHEETS)), F.col("sheet_name"))
    return first_per_key(errors, "file_id", [sheet_order, "position"])
