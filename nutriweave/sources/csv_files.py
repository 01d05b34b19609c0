"""Read source CSV files and validate them against a table spec, accounting for every record.

The readers return one row per record, with its file metadata, its `position` in the file, the typed
columns and a rejection `reason` that is null for valid records. Rejected records keep their raw
text in `record`. A file without records yields one row with a null position and the reason.

By default a table is read from files named `<table>.csv`; pass `file_pattern` to override this.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.functions.text import has_non_ascii, count_occurrences
from nutriweave.operators.cleaning import validate_rows
from nutriweave.sources.csv_chunks import RECORD_PATTERN, read_csv_chunks
from nutriweave.sources.landing import FILE_COLUMNS, LandingZone
from nutriweave.specs import TableSpec

UNREADABLE = "unreadable file"
MISSING_COLUMN = "missing column"
HEADER_ONLY = "header only"

# Matches a comma and the next field of a well-formed record. Group 1 excludes enclosing quotes.
_FIELD_CONTENT = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+'


def csv_load_positional(
    landing: LandingZone, spec: TableSpec, file_pattern: str | None = None
) -> DataFrame:
    """Read the table's files, skipping the header and mapping fields to columns by position."""
    chunks = read_csv_chunks(landing, file_pattern or f"{spec.name}.csv")
    mapped_chunks = chunks.selectExpr(
        "*", f"{len(spec.columns)} AS _width", "true AS _bound"
    )
    records = _split_records(mapped_chunks)
    value_exprs = [
        field_value_sql(f"get(_fields, {i})", c.is_text)
        for i, c in enumerate(spec.columns)
    ]
    return _validate_records(records, spec, value_exprs)


def csv_load_by_header(
    landing: LandingZone,
    spec: TableSpec,
    file_pattern: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table's files, mapping fields to columns by exact header name.

    Columns may appear in any order and extra columns are dropped. If a column is missing, all
    records in that file are rejected. `headers` maps header aliases to column names; an alias is
    used only when the file lacks the column's own name.
    """

    def get_field_index(column: Column) -> Column:
        aliases = [
            F.when(column == target, alias) for alias, target in (headers or {}).items()
        ]
        positions = [
            F.array_position("_names", header) for header in (column, *aliases)
        ]
        return F.coalesce(*[F.when(pos > 0, pos - 1) for pos in positions], F.lit(-1))

    indexes = F.transform(F.lit(spec.names), get_field_index)
    mapped_chunks = (
        read_csv_chunks(landing, file_pattern or f"{spec.name}.csv")
        .withColumn("_names", split_fields("header"))
        .withColumns(
            {"_width": F.array_size("_names"), "_indexes": indexes.cast("array<int>")}
        )
        .withColumn("_bound", F.array_min("_indexes") >= 0)
    )
    values_sql = (
        f"transform(_indexes, index -> {field_value_sql('get(_fields, index)')})"
    )
    records = _split_records(mapped_chunks).withColumn("_values", F.expr(values_sql))
    return _validate_records(
        records, spec, [f"get(_values, {i})" for i in range(len(spec.columns))]
    )


def explode_csv_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per `record` with its `position` (the header is 0).

    A chunk without records, such as one from an unreadable file, yields one row with both null.
    """
    records = F.when(
        F.col("readable"), F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0)
    )
    passthrough_cols = [name for name in chunks.columns if name != "text"]
    return (
        chunks.select(
            *passthrough_cols, F.posexplode_outer(records).alias("_index", "record")
        )
        .withColumn("position", F.expr("first_position + _index"))
        .drop("_index")
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, stripping enclosing quotes but leaving inner quotes doubled."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_CONTENT), 1)


def field_value_sql(field: str, is_text: bool = True) -> str:
    """Build SQL for a `split_fields` field's value: null if empty, and unescaped if it is text."""
    unescaped = f"""replace({field}, '""', '"')""" if is_text else field
    return f"if({field} = '', NULL, {unescaped})"


def audit_csv_files(landing: LandingZone, file_pattern: str = "*.csv") -> DataFrame:
    """Profile each file: line and record counts, multiline records, line endings and non-ASCII.

    Returns one row per file. The record counts and `line_ending` are null for an unreadable file.
    """

    # Replace each quoted span with one letter, so all remaining newlines and commas are delimiters.
    def mask_quoted(text_col: str) -> Column:
        return F.regexp_replace(text_col, r'"[^"]*+"', "q")

    def count_data_records(
        records: Column, condition: Callable[[Column], Column]
    ) -> Column:
        position = F.col("first_position")
        return F.array_size(
            F.filter(records, lambda r, i: (position + i > 0) & condition(r))
        )

    lines = F.col("lines")
    header_commas = F.col("commas")
    records = F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0)
    line_feeds = count_occurrences("text", "\n")
    line_ends = count_occurrences("skeleton", "\n")
    multiline_count = count_data_records(records, lambda record: record.contains("\n"))
    chunk_stats = (
        read_csv_chunks(landing, file_pattern)
        .withColumn("unended", F.expr(r"int(text IS NOT NULL AND text NOT LIKE '%\n')"))
        .fillna("", "text")
        .withColumns(
            {
                "skeleton": mask_quoted("text"),
                "commas": count_occurrences(mask_quoted("header"), ","),
            }
        )
        .withColumn("lines", F.regexp_extract_all("skeleton", F.lit(r"[^\r\n]++"), 0))
        .withColumns(
            {
                "physical_lines": line_feeds + F.col("unended"),
                "non_ascii": has_non_ascii("text"),
                "record_cnt": count_data_records(lines, F.isnotnull),
                "multiline_records": F.when(
                    line_feeds > line_ends, multiline_count
                ).otherwise(0),
                "ragged_records": count_data_records(
                    lines, lambda line: count_occurrences(line, ",") != header_commas
                ),
                "line_ends": line_ends,
                "crlf_ends": count_occurrences("skeleton", "\r"),
            }
        )
    )
    is_readable = chunk_stats.readable
    line_ending = (
        F.when(F.sum("line_ends") == 0, "none")
        .when(F.sum("crlf_ends") == 0, "lf")
        .when(F.sum("crlf_ends") == F.sum("line_ends"), "crlf")
        .otherwise("mixed")
    )
    count_cols = ("record_cnt", "multiline_records", "ragged_records")
    return (
        chunk_stats.groupBy("file_id", "file_name", "readable")
        .agg(
            F.sum("physical_lines").alias("physical_lines"),
            F.bool_or("non_ascii").alias("non_ascii"),
            *[F.when(is_readable, F.sum(name)).alias(name) for name in count_cols],
            F.when(is_readable, line_ending).alias("line_ending"),
        )
        .drop("readable")
    )


def _split_records(chunks: DataFrame) -> DataFrame:
    """Return data records split into `_fields`, plus one row for each file without data records."""
    is_header_only = (
        rf"first_position = 0 AND text RLIKE r'\A[\r\n]*+{RECORD_PATTERN}[\r\n]*+\z'"
    )
    return (
        explode_csv_records(chunks.withColumn("_header_only", F.expr(is_header_only)))
        .filter("position > 0 OR _header_only OR header IS NULL OR NOT readable")
        .withColumn("_fields", split_fields("record"))
    )


def _validate_records(
    records: DataFrame, spec: TableSpec, value_exprs: list[str]
) -> DataFrame:
    raw_df = records.selectExpr(
        *FILE_COLUMNS,
        "nullif(position, 0) AS position",
        *[
            f"{expr} AS {column.quoted}"
            for expr, column in zip(value_exprs, spec.columns)
        ],
        f"""CASE WHEN NOT readable THEN '{UNREADABLE}'
                 WHEN header IS NULL THEN 'empty file'
                 WHEN NOT _bound THEN '{MISSING_COLUMN}'
                 WHEN position = 0 THEN '{HEADER_ONLY}'
                 WHEN size(_fields) <> _width THEN 'wrong field count' END AS reason""",
        "record",
    )
    return validate_rows(raw_df, spec).withColumn(
        "record", F.expr("if(reason IS NULL, NULL, record)")
    )
