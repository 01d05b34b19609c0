"""Table-level cleaning and type conversion, each implemented as a single projection or filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
)

from nutriweave.functions.convert import (
    DATE_FORMATS,
    parse_date,
    parse_decimal,
    parse_integer,
)
from nutriweave.functions.text import null_if_empty, strip
from nutriweave.operators.constraints import violation_conditions
from nutriweave.specs import ColumnSpec, TableSpec

OnError = Literal["fail", "null"]


def text_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null, without trimming. Defaults to all string columns."""
    return df.withColumns(
        {name: null_if_empty(name) for name in columns or text_columns(df)}
    )


def trim_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim surrounding whitespace, then replace empty strings with null."""
    names = columns or text_columns(df)
    return df.withColumns(
        {name: null_if_empty(strip(df[name].cast("string"))) for name in names}
    )


def coerce_int(
    df: DataFrame,
    columns: Sequence[str],
    dtype: DataType = LongType(),
    on_error: OnError = "fail",
) -> DataFrame:
    """Convert to integers. Strings must represent an integer; numbers are truncated toward zero."""
    return _coerce(
        df, [ColumnSpec(name, dtype, lenient=on_error == "null") for name in columns]
    )


def coerce_decimal(
    df: DataFrame,
    columns: Sequence[str],
    dtype: DecimalType,
    on_error: OnError = "fail",
) -> DataFrame:
    """Convert to decimals, rounding half away from zero. Overflow is treated as malformed input."""
    return _coerce(
        df, [ColumnSpec(name, dtype, lenient=on_error == "null") for name in columns]
    )


def coerce_date_iso(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert timestamps and year-month-day strings to dates; other strings become null."""
    return _coerce(df, [ColumnSpec(name, DateType(), lenient=True) for name in columns])


def coerce_date_lenient(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse strings in any of `formats` as dates; other strings become null."""
    specs = [
        ColumnSpec(name, DateType(), lenient=True, date_formats=formats)
        for name in columns
    ]
    return _coerce(df, specs)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, converting each to its declared type.

    A malformed value fails the job unless its column is lenient. Use `validate_rows` to flag such
    rows for quarantine instead.
    """
    return _coerce(df, spec.columns).select(*spec.names)


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the declared columns from strings and record validation failures in `reason`.

    `reason` names the first malformed value or constraint violation, and is null for valid rows.
    An existing reason in `df` takes precedence. Missing values must be null, not empty strings.
    """
    columns_to_parse = [
        column for column in spec.columns if column.convert or not column.is_text
    ]
    not_null_flags = {
        column.quoted: f"_given_{n}"
        for n, column in enumerate(columns_to_parse)
        if not column.lenient
    }
    cases = ["WHEN reason IS NOT NULL THEN reason"]
    for column in spec.columns:
        rules = violation_conditions(column)
        if column.quoted in not_null_flags:
            rules = {
                "malformed": f"{not_null_flags[column.quoted]} AND {column.quoted} IS NULL"
            } | rules
        cases += [
            f"WHEN {condition} THEN '{column.name}: {rule}'"
            for rule, condition in rules.items()
        ]
    if "reason" not in df.columns:
        df = df.withColumn("reason", F.lit(None).cast("string"))
    return (
        df.selectExpr(
            "*",
            *[f"{name} IS NOT NULL AS {flag}" for name, flag in not_null_flags.items()],
        )
        .withColumns(
            {column.name: _parse_column(column) for column in columns_to_parse}
        )
        .withColumn("reason", F.expr(f"CASE {' '.join(cases)} END"))
        .drop(*not_null_flags.values())
    )


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every value is null or an empty string. Whitespace counts as a value.

    All columns are checked by default; array columns are checked element by element.
    """
    array_columns = {
        column.name for column in df.schema if isinstance(column.dataType, ArrayType)
    }
    values = [
        df[name].cast("array<string>" if name in array_columns else "string")
        for name in columns or df.columns
    ]
    return df.filter(F.concat_ws("", *values) != "")


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns, filling those missing from `df` with their default or null."""
    mapping = {
        column.name: column.quoted
        for column in spec.columns
        if column.name in df.columns
    }
    return project_with_defaults(df, mapping, spec)


def with_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add missing declared columns with their default or null, keeping all existing columns."""
    missing = [column for column in spec.columns if column.name not in df.columns]
    return df.withColumns({c.name: F.lit(c.default).cast(c.dtype) for c in missing})


def project_with_defaults(
    df: DataFrame, mapping: Mapping[str, str], spec: TableSpec
) -> DataFrame:
    """Project `df` onto the target schema. `mapping` maps target columns to SQL expressions."""
    defaults = {
        column.name: F.lit(column.default).cast(column.dtype.simpleString())
        for column in spec.columns
        if column.name not in mapping and column.default is not None
    }
    select_exprs = [
        f"CAST({mapping.get(c.name, 'NULL')} AS {c.dtype.simpleString()}) AS {c.quoted}"
        for c in spec.columns
    ]
    return df.selectExpr(*select_exprs).withColumns(defaults)


def filter_rows(
    df: DataFrame, predicate: Column | str | None = None, **filters: object
) -> DataFrame:
    """Keep rows matching `predicate` and all equality `filters`; a `None` value matches null."""
    for name, value in filters.items():
        df = df.filter(F.isnull(name) if value is None else df[name] == value)
    return df if predicate is None else df.filter(predicate)


def _coerce(df: DataFrame, columns: Sequence[ColumnSpec]) -> DataFrame:
    string_columns = set(text_columns(df))

    def convert_column(column: ColumnSpec) -> Column:
        value = (
            _parse_column(column)
            if column.name in string_columns
            else _try_cast_column(column)
        )
        if column.lenient or (column.is_text and not column.convert):
            return value
        text = f"string({column.quoted})"
        error_expr = f"if({text} <> '', raise_error('{column.name} cannot hold ' || {text}), NULL)"
        return F.coalesce(value, F.expr(error_expr))

    return df.withColumns({column.name: convert_column(column) for column in columns})


def _parse_column(column: ColumnSpec) -> Column:
    if column.convert:
        return column.convert(null_if_empty(column.quoted))
    if isinstance(column.dtype, IntegralType):
        return parse_integer(column.quoted, column.dtype)
    if isinstance(column.dtype, DecimalType):
        return parse_decimal(column.quoted, column.dtype)
    if isinstance(column.dtype, DateType):
        return parse_date(column.quoted, column.date_formats)
    return null_if_empty(column.quoted) if column.is_text else _try_cast_column(column)


def _try_cast_column(column: ColumnSpec) -> Column:
    return F.expr(f"try_cast({column.quoted} AS {column.dtype.simpleString()})")
