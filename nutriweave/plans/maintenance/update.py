"""End-to-end incremental load: apply an incoming release to all core tables in one job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CORE_TABLES, FOREIGN_KEYS, get_storage_spec
from nutriweave.errors import require_equal
from nutriweave.operators.changes import upsert
from nutriweave.operators.cleaning import fill_defaults
from nutriweave.operators.combine import flag_key_match, union_by_name
from nutriweave.plans.loading.csv_tables import read_records
from nutriweave.plans.loading.store import (
    get_latest_valid_records,
    refusals_of,
    get_rejected_records,
    valid,
)
from nutriweave.runtime import run_concurrently, materialize, materialize_and_measure
from nutriweave.sources.landing import open_landing
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableProvider, TableSpec

ACTIONS = ("inserted", "replaced", "held_back")

# Spark estimates a key column's size from its share of the compressed files, so it can broadcast
# millions of keys and hash them on the driver. Above this limit, use a shuffle hash join instead.
MAX_BROADCAST_KEYS = 100_000


def update_database_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert the latest valid incoming record per key into the six core tables, then publish.

    Returns every existing or valid incoming key with its `action`: `kept` if it has no incoming
    record, `held_back` if the record violates a foreign key, otherwise `replaced` or `inserted`.
    Held-back records are written to `refused_<table>` with the rejected ones. Nothing is published
    unless each table's row count grew by exactly its number of inserts. The job is idempotent, and
    tables with no records to apply are not rewritten. Run `rerun_integration` afterwards if the
    bridge table changed.

    `headers` maps header aliases to column names, and applies only when those columns are absent.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    landing = open_landing(spark, landing_dir or data_dir)

    def update_table(spec: TableSpec) -> tuple[dict, DataFrame]:
        return _upsert_table(warehouse, read_records(landing, spec, headers), spec)

    child_tables, results = {fk.child for fk in FOREIGN_KEYS}, {}
    # Update parent tables first so that foreign keys are validated against the updated data.
    for is_child in (False, True):
        specs = [
            spec for spec in CORE_TABLES if (spec.name in child_tables) == is_child
        ]
        updates = run_concurrently(partial(update_table, spec) for spec in specs)
        results |= {spec.name: result for spec, result in zip(specs, updates)}
    warehouse.publish(**{name: metrics for name, (metrics, _) in results.items()})
    return union_by_name(
        actions.select(F.lit(name).alias("table_name"), "*")
        for name, (_, actions) in results.items()
    )


def _upsert_table(
    warehouse: Warehouse, records: DataFrame, spec: TableSpec
) -> tuple[dict, DataFrame]:
    """Upsert records into one table and return its metrics and the action taken for each key."""
    existing = warehouse[spec.name]
    records = materialize(records)
    fk_columns = [fk.column for fk in FOREIGN_KEYS if fk.child == spec.name]
    latest, key_counts = materialize_and_measure(
        get_latest_valid_records(records, spec.key),
        **{name: F.approx_count_distinct(name) for name in fk_columns}
        | {spec.key: F.count("*")},
    )
    shuffle_columns = {
        name for name, count in key_counts.items() if count > MAX_BROADCAST_KEYS
    }
    incoming, metrics = materialize_and_measure(
        _with_action(warehouse, latest, spec, shuffle_columns),
        **{
            f"rows_{action}": F.count_if(F.col("action") == action)
            for action in ACTIONS
        },
    )
    updates = fill_defaults(
        valid(incoming), get_storage_spec(spec).shaped_like(existing.schema)
    )
    keys = incoming.select(spec.key)
    if spec.key in shuffle_columns:
        updates = updates.hint("shuffle_hash")
        keys = keys.hint("shuffle_hash")
    rejected = union_by_name(
        [get_rejected_records(records), get_rejected_records(incoming)]
    )
    tasks = [
        existing.count,
        partial(warehouse.replace, refusals_of(spec.name), rejected),
    ]
    if metrics["rows_inserted"] or metrics["rows_replaced"]:
        tasks.append(
            partial(warehouse.rewrite, spec.name, upsert(existing, updates, spec.key))
        )
    metrics["rows_before"], metrics["rows_refused"], *_ = run_concurrently(tasks)
    metrics["rows_after"] = warehouse[spec.name].count()
    expected_rows = metrics["rows_before"] + metrics["rows_inserted"]
    require_equal(f"rows in {spec.name}", metrics["rows_after"], expected_rows)

    unchanged = existing.join(keys, spec.key, "left_anti").selectExpr(
        spec.key, "'kept' AS action"
    )
    actions = union_by_name([unchanged, incoming.select(spec.key, "action", "file_id")])
    return metrics, actions.withColumnRenamed(spec.key, "row_key")


def _with_action(
    tables: TableProvider, latest: DataFrame, spec: TableSpec, shuffle_columns: set[str]
) -> DataFrame:
    """Add each record's upsert `action`. `shuffle_columns` have too many keys to broadcast."""

    def flag_existing(
        df: DataFrame, column: str, table: str, key: str, flag: str
    ) -> DataFrame:
        keys = tables[table].select(F.col(key).alias(column))
        if column in shuffle_columns:
            keys = keys.hint("shuffle_hash")
        else:
            # Semi-join on the incoming keys so that a small batch doesn't shuffle the stored table.
            keys = keys.join(
                materialize(latest.select(column).distinct()), column, "left_semi"
            )
        return flag_key_match(df, keys, column, flag, unique=True)

    flagged = flag_existing(latest, spec.key, spec.name, spec.key, "loaded")
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == spec.name):
        flagged = flag_existing(
            flagged, fk.column, fk.parent, fk.parent_column, fk.label
        )
        orphan_reason = F.when(~F.col(fk.label), f"held back: unknown {fk.parent}")
        flagged = flagged.withColumn("reason", F.coalesce("reason", orphan_reason))
    held_back = F.isnotnull("reason")
    action = (
        F.when(held_back, "held_back")
        .when(F.col("loaded"), "replaced")
        .otherwise("inserted")
    )
    record_json = F.when(held_back, F.to_json(F.struct(spec.names)))
    return flagged.withColumns({"action": action, "record": record_json})
