"""Read source XLSX workbooks and validate them against table specs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from nutriweave.functions.text import TRIM_PATTERN
from nutriweave.operators.cleaning import drop_blank_rows, validate_rows
from nutriweave.runtime import portable
from nutriweave.sources.landing import FILE_COLUMNS, LandingZone
from nutriweave.sources.xlsx_cells import (
    DATE_1900,
    DATE_1904,
    DATE_ISO,
    NUMBER,
    CHUNK_SCHEMA,
    ROW_SCHEMA,
    cut_sheets,
    read_cells,
)
from nutriweave.specs import TableSpec

# The Excel date serial number of 9999-12-31.
_MAX_DATE_SERIAL = 2_958_465


def read_workbook_rows(
    landing: LandingZone,
    sheets: Sequence[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return each sheet row with its `sheet_name`, 1-based `position`, `cells` and their `kinds`.

    Formula cells return their cached value. A workbook that is unreadable, or is missing a
    requested or `required` sheet, yields a single row with the `reason` instead.
    """
    files = landing.whole_files("*.xlsx").select(*FILE_COLUMNS, "file_bytes")
    file_fields = list(files.drop("file_bytes").schema)
    chunk_sheets = partial(portable(cut_sheets), sheets=sheets, required=required)
    return (
        files.mapInArrow(
            chunk_sheets, StructType([*file_fields, *from_arrow_schema(CHUNK_SCHEMA)])
        )
        .hint("rebalance", "file_id", "sheet_name", "rows_before")
        .mapInArrow(
            portable(read_cells),
            StructType([*file_fields, *from_arrow_schema(ROW_SCHEMA)]),
        )
    )


def xlsx_ingest(landing: LandingZone, sheet: str, spec: TableSpec) -> DataFrame:
    """Read and validate one sheet of every workbook. See `bind_sheet` for the output."""
    return bind_sheet(read_workbook_rows(landing, [sheet]), sheet, spec)


def bind_sheet(df: DataFrame, sheet: str, spec: TableSpec) -> DataFrame:
    """Map a sheet's cells to the spec's columns by position, skipping the header and blank rows.

    As with CSV files, each row has its file metadata, `position`, typed columns and a rejection
    `reason` that is null for valid rows. Rejected rows keep their raw cells in `record`.
    """
    data_rows = df.where(
        F.isnull("sheet_name") | ((df.sheet_name == sheet) & (df.position > 1))
    )
    integer_positions = [
        i for i, c in enumerate(spec.columns) if isinstance(c.dtype, IntegralType)
    ]
    raw_df = (
        drop_blank_rows(data_rows, ["cells", "reason"])
        .withColumn("texts", cells_to_text(integer_positions))
        .selectExpr(
            *FILE_COLUMNS,
            "bigint(position) AS position",
            *[
                f"get(texts, {i}) AS {column.quoted}"
                for i, column in enumerate(spec.columns)
            ],
            "reason",
            "cells",
        )
    )
    rejected_record = F.when(F.isnotnull("reason"), F.to_json("cells"))
    return (
        validate_rows(raw_df, spec).withColumn("record", rejected_record).drop("cells")
    )


def xlsx_sheet_inventory(landing: LandingZone) -> DataFrame:
    """Return one row per sheet with its header and the dimensions of its populated range.

    An unreadable workbook yields one row in which every column except `file_id` is null.
    """
    is_readable = F.isnotnull("sheet_name")
    width = F.array_size("cells")
    last_row = F.when(
        is_readable, F.coalesce(F.max(F.when(width > 0, F.col("position"))), F.lit(0))
    )
    header = F.coalesce(
        F.max(F.when(F.col("position") == 1, F.col("cells"))), F.array()
    )
    return (
        read_workbook_rows(landing)
        .groupBy("file_id", "sheet_name")
        .agg(
            last_row.alias("max_row"),
            F.max(width).alias("max_column"),
            F.when(is_readable, F.greatest(last_row - 1, F.lit(0))).alias("data_rows"),
            F.when(is_readable, header).alias("header"),
        )
    )


def cells_to_text(integer_positions: Sequence[int] = ()) -> Column:
    """Convert a row's cells to strings: dates as yyyy-MM-dd, others trimmed, and blanks as null.

    Numeric cells at the 0-based `integer_positions` are truncated toward zero. In Excel's 1900 date
    system, serial 1 is 1900-01-01 and serial 60 is the nonexistent leap day 1900-02-29.
    """
    int_value = "try_cast(try_cast(cell AS double) AS bigint)"
    is_integer = f"i IN ({', '.join(map(str, integer_positions)) or 'NULL'})"
    return F.expr(f"""transform(cells, (cell, i) -> CASE substr(kinds, i + 1, 1)
          WHEN '{NUMBER}' THEN if({is_integer}, nvl(string({int_value}), cell), cell)
          WHEN '{DATE_1900}' THEN string(CASE
            WHEN {int_value} > {_MAX_DATE_SERIAL} THEN NULL
            WHEN {int_value} > 60 THEN DATE '1899-12-30' + int({int_value})
            WHEN {int_value} > 0 AND {int_value} < 60 THEN DATE '1899-12-31' + int({int_value}) END)
          WHEN '{DATE_1904}' THEN string(
            if({int_value} >= 0 AND {int_value} <= {_MAX_DATE_SERIAL}, DATE '1904-01-01' + int({int_value}), NULL))
          WHEN '{DATE_ISO}' THEN substring_index(cell, 'T', 1)
          ELSE nullif(regexp_replace(cell, r'{TRIM_PATTERN}', ''), '') END)""")
