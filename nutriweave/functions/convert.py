"""Strict parsing of strings into numbers and dates.

A plain cast is too permissive (`2021` as a date, non-ASCII digits as a number), so each parser
validates the format first. Surrounding spaces are ignored; any other malformed input returns
null, whether or not the session is in ANSI mode.

`expr` is a column name or any SQL expression. The parsers are written as SQL because a load
needs dozens of them, and this way each is built in a single JVM call.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ISO_DATE = "yyyy-M-d"
DATE_FORMATS = (ISO_DATE, "yyyy-M-d HH:mm:ss", "yyyy/M/d", "M/d/yyyy", "yyyyMMdd")

_INTEGER = "[+-]?+[0-9]++"
_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# The cast fails on huge exponents and rejects zero with a large exponent, so both bypass it.
_DECIMAL = rf"(?![+-]?+[0.]++[eE]){_MANTISSA}(?:[eE][+-]?+0*[0-9]{{1,4}})?"
_ZERO_OR_UNDERFLOW = (
    rf"{_MANTISSA}[eE]-0*+[0-9]{{5,}}|[+-]?+(?:0++\.?+0*+|\.0++)[eE]{_INTEGER}"
)


def parse_integer(expr: str, dtype: DataType) -> Column:
    """Parse ASCII digits with an optional sign, returning null if the value overflows `dtype`."""
    return F.expr(
        _if_matches_sql(expr, _INTEGER, f"try_cast({expr} AS {dtype.simpleString()})")
    )


def parse_decimal(expr: str, dtype: DataType) -> Column:
    """Parse a decimal with an optional sign, point and exponent, rounding half away from zero."""
    sql_type = dtype.simpleString()
    zero = _if_matches_sql(expr, _ZERO_OR_UNDERFLOW, f"CAST(0 AS {sql_type})")
    return F.expr(
        _if_matches_sql(
            expr, _DECIMAL, f"try_cast({expr} AS {sql_type})", otherwise=zero
        )
    )


def parse_date(expr: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date using the first matching format, discarding any time component."""

    def parse_sql(value_sql: str, date_format: str) -> str:
        date_sql = f'try_to_date(trim({value_sql}), "{date_format}")'
        if date_format == ISO_DATE:
            date_sql = f"try_cast({value_sql} AS date)"
        return _if_matches_sql(value_sql, _date_format_to_regex(date_format), date_sql)

    primary_format, *fallback_formats = formats
    if not fallback_formats:
        return F.expr(parse_sql(expr, primary_format))
    # Inlining the fallback formats would make the generated method too long for the JVM to compile.
    coalesce_sql = (
        f"coalesce({', '.join(parse_sql('value', fmt) for fmt in fallback_formats)})"
    )
    fallback_sql = (
        f"if({expr} <> '', transform(array({expr}), value -> {coalesce_sql})[0], NULL)"
    )
    return F.expr(f"coalesce({parse_sql(expr, primary_format)}, {fallback_sql})")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def _if_matches_sql(expr: str, pattern: str, then: str, otherwise: str = "NULL") -> str:
    return rf"if({expr} RLIKE r'\A *+(?:{pattern}) *+\z', {then}, {otherwise})"


def _date_format_to_regex(date_format: str) -> str:
    """Build a regular expression that matches the structure of a date format."""

    def field_to_regex(match: re.Match) -> str:
        token = match.group()
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        if token[0] in "yMdHhms" and len(token) <= 2:
            return f"[0-9]{{{len(token)},2}}"
        return ".+?"

    return re.sub(
        r"([A-Za-z])\1*", field_to_regex, re.escape(date_format.replace("'", ""))
    )
