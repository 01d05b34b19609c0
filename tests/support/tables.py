"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nutriweave.catalog import INPUT_TABLES


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples, passing them to Spark as a single Arrow table."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns. Omitted columns are null."""
    spec = INPUT_TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(spec.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table, converting list values to tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def assert_rows(table, expected) -> None:
    """Assert that the table contains exactly the expected rows, in any order."""
    actual = Counter(collect_tuples(table))
    expected = Counter(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:4]}\nmissing: {missing[:4]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows. A double column must be last and gets a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    if pa.float64() not in actual.schema.types:
        return assert_rows(actual, collect_tuples(expected))
    actual_by_key, expected_by_key = (
        {row[:-1]: row[-1] for row in collect_tuples(t)} for t in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    assert actual_by_key == pytest.approx(expected_by_key, abs=1e-9)
