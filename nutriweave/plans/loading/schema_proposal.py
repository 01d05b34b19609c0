"""Infer table schemas from the raw source files, independently of the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from nutriweave.functions.conditions import sum_where
from nutriweave.functions.convert import parse_date, parse_decimal, parse_integer
from nutriweave.operators.combine import union_by_name
from nutriweave.runtime import materialize
from nutriweave.sources.csv_chunks import read_csv_chunks
from nutriweave.sources.csv_files import (
    explode_csv_records,
    field_value_sql,
    split_fields,
)
from nutriweave.sources.landing import LandingZone, open_landing
from nutriweave.sources.workbooks import cells_to_text, read_workbook_rows

_COLUMN_KEY = ["table_name", "column_name"]


def propose_table_schemas(
    spark: SparkSession,
    data_dir: str,
    misfit_share: float = 0.05,
    missing_share: float = 0.01,
    shared_key_share: float = 0.1,
) -> DataFrame:
    """Infer each source column's type and length, and whether it is required or the primary key.

    CSV files or sheets with the same name form one table, and columns are identified by header.
    Numeric strings with leading zeros, such as barcodes, remain strings.

    Source data is dirty, so the thresholds set the tolerated fraction of records with a type
    mismatch (`misfit_share`), a missing required value (`missing_share`) or the same key as a
    different record (`shared_key_share`). The output includes the observed counts.
    """
    landing = open_landing(spark, data_dir)
    stats = _count_type_matches(
        union_by_name([_read_csv_records(landing), _read_sheet_records(landing)])
    )
    table_window = Window.partitionBy("table_name")
    non_nulls = stats.filled_cnt

    def match_type(type_name: str) -> Column:
        return F.when(
            (non_nulls > 0)
            & (stats[f"{type_name}_cnt"] >= non_nulls * (1 - misfit_share)),
            type_name,
        )

    # Among candidate keys, prefer integer columns, then the leftmost column.
    is_candidate_key = F.col("required") & (
        stats.shared_cnt <= non_nulls * shared_key_share
    )
    key_priority = F.struct(F.col("kind") != "integer", "mean_index", "column_name")
    return (
        stats.withColumn("row_cnt", F.max("row_cnt").over(table_window))
        .withColumn(
            "kind",
            F.coalesce(*map(match_type, ["integer", "date", "decimal"]), F.lit("text")),
        )
        .withColumn("required", non_nulls >= F.col("row_cnt") * (1 - missing_share))
        .withColumn(
            "key", F.min(F.when(is_candidate_key, key_priority)).over(table_window)
        )
        .selectExpr(
            *_COLUMN_KEY,
            """CASE kind
                 WHEN 'integer' THEN if(largest < 2147483648, 'int', 'bigint')
                 WHEN 'date' THEN 'date'
                 WHEN 'decimal' THEN printf('decimal(%d,%d)', length(floor(largest)) + scale, scale)
                 ELSE 'string' END AS proposed_type""",
            "if(kind = 'text', max_length, NULL) AS max_length",
            "required",
            "column_name <=> key.column_name AS primary_key",
            "row_cnt",
            "row_cnt - filled_cnt AS missing_cnt",
            "distinct_cnt",
            """filled_cnt - CASE kind WHEN 'integer' THEN integer_cnt WHEN 'date' THEN date_cnt
                            WHEN 'decimal' THEN decimal_cnt ELSE filled_cnt END AS misfit_cnt""",
        )
    )


def _count_type_matches(records: DataFrame) -> DataFrame:
    """Count the records that match each type, per column. Each distinct value is parsed once."""
    unpadded_sql = "if(text RLIKE '^ *0[0-9]', NULL, text)"
    value_stats = (
        records.withColumn("record", F.xxhash64("fields"))
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .groupBy(*_COLUMN_KEY, F.get("fields", "index").alias("text"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("index").alias("index_sum"),
            (F.min("record") != F.max("record")).alias("shared"),
        )
        .withColumns(
            {
                "is_integer": F.isnotnull(parse_integer(unpadded_sql, LongType())),
                "number": F.abs(parse_decimal(unpadded_sql, DecimalType(38, 10))),
                "is_date": F.isnotnull(parse_date("text")),
            }
        )
    )
    has_value = F.isnotnull("text")
    fractional_digits = F.regexp_extract(
        value_stats.number.cast("string"), r"\.([0-9]*[1-9])", 1
    )
    return value_stats.groupBy(_COLUMN_KEY).agg(
        F.sum("rows").alias("row_cnt"),
        (F.sum("index_sum") / F.sum("rows")).alias("mean_index"),
        sum_where("rows", has_value).alias("filled_cnt"),
        F.count("text").alias("distinct_cnt"),
        sum_where("rows", has_value & value_stats.shared).alias("shared_cnt"),
        F.max(F.length("text")).alias("max_length"),
        sum_where("rows", value_stats.is_integer).alias("integer_cnt"),
        sum_where("rows", F.isnotnull("number")).alias("decimal_cnt"),
        sum_where("rows", value_stats.is_date).alias("date_cnt"),
        F.max("number").alias("largest"),
        F.max(F.length(fractional_digits)).alias("scale"),
    )


def _read_csv_records(landing: LandingZone) -> DataFrame:
    """Read raw CSV records with their column names.

    Records whose field count differs from the header's have misaligned values, so they get null
    `names`, which excludes them from inference.
    """
    chunks = read_csv_chunks(landing, "*.csv").withColumns(
        {
            "table_name": F.regexp_replace("file_name", r"\.csv\z", ""),
            "names": split_fields("header"),
        }
    )
    return (
        explode_csv_records(chunks)
        .filter("position > 0")
        .withColumn("fields", split_fields("record"))
        .selectExpr(
            "table_name",
            "names",
            f"transform(fields, f -> {field_value_sql('f')}) AS fields",
        )
        .withColumn("names", F.expr("if(size(fields) = size(names), names, NULL)"))
    )


def _read_sheet_records(landing: LandingZone) -> DataFrame:
    """Read raw sheet records, normalizing their free-form headers to snake case."""
    rows = materialize(
        read_workbook_rows(landing)
        .filter("size(cells) > 0")
        .withColumns({"table_name": F.lower("sheet_name"), "fields": cells_to_text()})
        .select("file_id", "table_name", "position", "fields")
    )
    name_sql = r"nvl(regexp_replace(lower(name), r'[^\p{L}\p{N}]+', '_'), 'column_' || (i + 1))"
    headers = rows.filter("position = 1").selectExpr(
        "file_id", "table_name", f"transform(fields, (name, i) -> {name_sql}) AS names"
    )
    data_rows = rows.filter("position > 1").join(headers, ["file_id", "table_name"])
    return data_rows.select("table_name", "names", "fields")
