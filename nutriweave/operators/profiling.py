"""Table profiling: row counts, value distributions and consistency checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from nutriweave.functions.conditions import not_null, sum_where
from nutriweave.functions.convert import parse_decimal
from nutriweave.functions.numbers import exact_mean, percentage
from nutriweave.functions.text import has_non_ascii, is_digits, collation_key
from nutriweave.operators.cleaning import text_columns
from nutriweave.operators.combine import (
    flag_key_match,
    combine_single_rows,
    union_by_name,
)
from nutriweave.specs import TableProvider


def count_as(df: DataFrame, name: str = "row_cnt") -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return df.agg(F.count("*").alias(name))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `row_cnt`."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_cnt"))
        for name, df in tables.items()
    )


def row_count_check(
    tables: TableProvider, expected: Mapping[str, Column | int]
) -> DataFrame:
    """Check the row count of each table in `expected` against a literal or scalar subquery."""
    counts = union_by_name(
        table_counts({name: tables[name]}).withColumn(
            "expected_cnt", F.lit(count).cast("long")
        )
        for name, count in expected.items()
    )
    delta = counts.row_cnt - counts.expected_cnt
    return counts.withColumns({"delta": delta, "ok": delta == 0})


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the null count of each column. Counts are null for an empty table."""
    return df.selectExpr(
        *[f"sum(int(`{name}` IS NULL)) AS `{name}`" for name in columns]
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in each column."""
    return df.agg(*[F.count_distinct(name).alias(name) for name in columns])


def measure_summary(df: DataFrame, column: str, suffix: str) -> DataFrame:
    """Return one row with a decimal column's null count, min, max and mean, named with `suffix`."""
    return df.agg(*measure_aggregates(column, suffix, df.schema[column].dataType))


def measure_aggregates(column: str, suffix: str, dtype: DecimalType) -> list[Column]:
    """Build the `measure_summary` aggregates, so they can share a scan with other aggregates."""
    return [
        F.count_if(F.isnull(column)).alias(f"null_{suffix}s"),
        F.min(column).alias(f"min_{suffix}"),
        F.max(column).alias(f"max_{suffix}"),
        exact_mean(column, dtype).alias(f"avg_{suffix}"),
    ]


def value_distribution(
    df: DataFrame, column: str, use_collation: bool = True
) -> DataFrame:
    """Return the `row_cnt` of each distinct value, including null.

    With `use_collation`, strings that differ only in case, accents or trailing spaces are grouped
    under the variant that sorts first in binary order. Raw values are pre-aggregated because
    collation is expensive.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("row_cnt"))
    if not (use_collation and isinstance(df.schema[column].dataType, StringType)):
        return counts
    return (
        counts.groupBy(collation_key(column).alias("_value"))
        .agg(F.min(column).alias(column), F.sum("row_cnt").alias("row_cnt"))
        .drop("_value")
    )


def share_of_total(df: DataFrame, column: str) -> DataFrame:
    """Return `value_distribution` with each value's `share_pct` of all rows, to one decimal."""
    return (
        value_distribution(df, column)
        .withColumn("_total", count_as(df).scalar())
        .withColumn("share_pct", percentage("row_cnt", "_total", DecimalType(4, 1)))
        .drop("_total")
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile each column in a single scan: missing count, range, max length and numeric count."""

    def build_profile(name: str) -> Column:
        text = df[name].cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name) | (text == "")).alias("missing_cnt"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
            F.max(F.length(text)).alias("max_length"),
            F.count(parse_decimal(f"string(`{name}`)", DecimalType(38, 0))).alias(
                "numeric_cnt"
            ),
        )

    profiles = F.array(*[build_profile(name) for name in columns or df.columns])
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def text_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: missing and distinct counts, max length and character classes.

    Values are pre-aggregated, so each distinct string is shuffled and inspected roughly once.
    """
    column_names = text_columns(df)
    unpivoted = df.select(
        F.posexplode(F.array(*column_names)).alias("index", "text"),
        F.lit(1).alias("rows"),
    )
    # Zero-weight placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(len(column_names), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("index", "text")
        .agg(F.sum("rows").alias("rows"))
    )
    text = value_counts.text
    is_non_empty = text != ""
    return (
        value_counts.groupBy("index")
        .agg(
            sum_where("rows", F.isnull(text)).alias("null_cnt"),
            sum_where("rows", ~is_non_empty).alias("empty_cnt"),
            F.count_if(is_non_empty).alias("distinct_cnt"),
            F.max(F.when(is_non_empty, F.length(text))).alias("max_length"),
            sum_where("rows", is_digits(text)).alias("digits_cnt"),
            sum_where("rows", is_non_empty & ~is_digits(text)).alias("other_cnt"),
            sum_where("rows", has_non_ascii(text)).alias("non_ascii_cnt"),
        )
        .select(F.get(F.lit(column_names), "index").alias("column_name"), "*")
        .drop("index")
    )


def insert_audit(
    before: DataFrame, after: DataFrame, key: str, flag: Column, is_new: Column
) -> DataFrame:
    """Return one row comparing a table before and after an insert of flagged rows.

    `is_new` identifies the inserted rows in `after`, for example by id range. Each table is
    scanned once, and only partial aggregates are shuffled.
    """

    def build_counts(suffix: str) -> list[Column]:
        return [
            F.count("*").alias(f"rows_{suffix}"),
            F.count_if(flag).alias(f"flagged_{suffix}"),
        ]

    new_key = F.when(is_new, F.col(key))
    after_stats = after.agg(
        *build_counts("after"),
        F.count_if(is_new).alias("new_rows"),
        F.min(new_key).alias("first_id"),
        F.max(new_key).alias("last_id"),
        (F.count_if(is_new & flag) == F.count_if(is_new)).alias("all_new_flagged"),
    )
    return combine_single_rows(before.agg(*build_counts("before")), after_stats)


def grid_completeness(
    cells: DataFrame, row_key: str, column_values: DataFrame, matched_keys: DataFrame
) -> DataFrame:
    """Check that every row key has exactly one cell for each value in `column_values`.

    Row keys are split into two sides, `matched` (present in `matched_keys`) and `unmatched`.
    Returns one row per side and value, even if a side has no data.
    """
    (column_key,) = column_values.columns
    keyed_cells = cells.filter(not_null(row_key))
    cell_counts = keyed_cells.groupBy(row_key, column_key).count()
    present_counts = (
        flag_key_match(cell_counts, matched_keys, row_key, "matched")
        .groupBy("matched", column_key)
        .agg(F.count("*").alias("codes_present"), F.sum("count").alias("row_cnt"))
    )
    expected_counts = (
        flag_key_match(
            keyed_cells.select(row_key).distinct(), matched_keys, row_key, "matched"
        )
        .groupBy("matched")
        .agg(F.count("*").alias("side_codes"))
    )
    return (
        column_values.withColumn("matched", F.explode(F.lit([True, False])))
        .join(present_counts, ["matched", column_key], "left")
        .join(expected_counts, "matched", "left")
        .fillna(0, ["side_codes", "codes_present", "row_cnt"])
        .selectExpr(
            "if(matched, 'matched', 'unmatched') AS side",
            column_key,
            "side_codes",
            "codes_present",
            "side_codes - codes_present AS codes_missing",
            "row_cnt",
            "codes_present = side_codes AND row_cnt = side_codes AS complete",
        )
    )


def subtype_reconciliation(
    parent: DataFrame,
    key: str,
    type_column: str,
    detail_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Reconcile the parent rows of each subtype with the detail table of the same name.

    Types are compared ignoring case, accents and trailing spaces. Keys must be unique per table.
    """
    # Try an exact match first, so that most rows skip the expensive collated comparison.
    type_variants = (parent[type_column], collation_key(type_column))
    subtype = F.coalesce(
        *[
            F.when(variant == name, name)
            for variant in type_variants
            for name in detail_tables
        ]
    )
    parents = parent.select(
        key, subtype.alias(type_column), F.lit(True).alias("is_parent")
    )
    children = [
        df.select(key, F.lit(name).alias(type_column))
        for name, df in detail_tables.items()
    ]
    parent_cnt = F.count("is_parent")
    counts = (
        union_by_name([parents, *children])
        .groupBy(type_column, key)
        .agg(parent_cnt.alias("parents"), (F.count("*") - parent_cnt).alias("details"))
        .groupBy(type_column)
        .agg(
            F.sum("parents").alias("parent_cnt"),
            F.sum("details").alias("detail_cnt"),
            F.expr("sum(details - parents) AS delta"),
            F.expr("count_if(details = 0) AS parents_without_detail"),
            F.expr("count_if(parents = 0) AS details_without_parent"),
        )
    )
    subtypes = parent.sparkSession.tvf.explode(F.lit(list(detail_tables))).toDF(
        type_column
    )
    return subtypes.join(counts, type_column, "left").fillna(0)


def component_total_check(
    df: DataFrame,
    key: str,
    item_column: str,
    amount_column: str,
    total_id: int,
    component_ids: Sequence[int],
) -> DataFrame:
    """Compare each key's maximum stored total with the sum of all its component amounts."""
    sum_dtype = DecimalType(25, df.schema[amount_column].dataType.scale)
    sums = (
        df.filter(F.isnotnull(key) & df[item_column].isin(total_id, *component_ids))
        .groupBy(key)
        .agg(
            F.max(F.when(df[item_column] == total_id, df[amount_column])).alias(
                "stored_total"
            ),
            F.sum(F.when(df[item_column].isin(*component_ids), df[amount_column]))
            .cast(sum_dtype)
            .alias("component_sum"),
        )
    )
    difference = (sums.stored_total - sums.component_sum).cast(sum_dtype)
    return sums.withColumns({"difference": difference, "adds_up": difference == 0})
