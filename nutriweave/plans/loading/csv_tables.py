"""Load the six core tables from source CSV files.

`data_dir` is the landing directory. Unreadable files, and records with a wrong field count, a
malformed value or a constraint violation, go to `refused_<table>` with a rejection reason. Valid
records are deduplicated by key: the first by file and position is loaded and the rest are rejected.

`headers` maps header aliases to column names and applies only when the column itself is missing.
With `strict`, any rejection fails the load. With `require_rows`, the load fails if a table would be
empty. In both cases the target tables are left unchanged, but the rejected records are published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import (
    POSITIONAL_TABLES,
    BRIDGE,
    CORE_TABLES,
    FACT,
    FOOD,
    LABEL,
    LEGACY,
    NUTRIENT,
)
from nutriweave.operators.combine import union_by_name
from nutriweave.plans.loading.store import publish_load, store_records
from nutriweave.runtime import run_concurrently
from nutriweave.sources.csv_files import csv_load_by_header, csv_load_positional
from nutriweave.sources.landing import LandingZone, open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec


def read_records(
    landing: LandingZone, spec: TableSpec, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read and parse a core table's source records, with a rejection reason on invalid ones."""
    if spec in POSITIONAL_TABLES:
        return csv_load_positional(landing, spec)
    return csv_load_by_header(landing, spec, headers=headers)


def load_tables(
    warehouse: Warehouse,
    landing: LandingZone,
    specs: Sequence[TableSpec],
    headers: Mapping[str, str] | None = None,
) -> dict:
    """Write the given core tables without publishing them, and return load metrics per table."""

    def load_table(spec: TableSpec) -> dict[str, int]:
        return store_records(warehouse, read_records(landing, spec, headers), spec)

    table_metrics = run_concurrently(partial(load_table, spec) for spec in specs)
    return {spec.name: metrics for spec, metrics in zip(specs, table_metrics)}


def load_food_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Load the food master table by column position, handling quoted commas and line breaks."""
    return _load_tables(
        Warehouse(spark, data_dir, out_dir), [FOOD], strict, require_rows
    )[FOOD.name]


def load_food_nutrient_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Load the fact table by column position, with exact decimals, sorted by food and nutrient.

    An empty amount is loaded as null, not zero.
    """
    return _load_tables(
        Warehouse(spark, data_dir, out_dir), [FACT], strict, require_rows
    )[FACT.name]


def load_branded_food_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Load product labels by header name. Invalid dates and serving sizes become null."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _load_tables(warehouse, [LABEL], strict, require_rows, headers)[LABEL.name]


def load_small_tables_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Load the nutrient lookup table and both code mapping tables by header name.

    Returns the rows of all three, each with its `table_name` and its key as `row_key`.
    """
    specs = [NUTRIENT, BRIDGE, LEGACY]
    warehouse = _load_tables(
        Warehouse(spark, data_dir, out_dir), specs, strict, require_rows, headers
    )
    return union_by_name(
        warehouse[spec.name]
        .select(F.lit(spec.name).alias("table_name"), *spec.names)
        .withColumnRenamed(spec.key, "row_key")
        for spec in specs
    )


def load_core_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    strict: bool = False,
    require_rows: bool = False,
) -> DataFrame:
    """Load all six core tables in one release, and return written and rejected counts for each."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    report = _load_tables(warehouse, CORE_TABLES, strict, require_rows, headers).report
    return spark.createDataFrame(
        [{"table_name": name, **metrics} for name, metrics in report.items()],
        "table_name string, rows_written bigint, rows_in_table bigint, rows_refused bigint",
    )


def delivered_food_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a positional load: return all source food records with any rejection reason."""
    return csv_load_positional(open_landing(spark, data_dir), FOOD)


def delivered_bridge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a header-based load: return all source bridge records with any rejection reason."""
    return csv_load_by_header(open_landing(spark, data_dir), BRIDGE)


def _load_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    strict: bool,
    require_rows: bool,
    headers: Mapping[str, str] | None = None,
) -> Warehouse:
    landing = open_landing(warehouse.spark, warehouse.data_dir)
    publish_load(
        warehouse, load_tables(warehouse, landing, specs, headers), strict, require_rows
    )
    return warehouse
