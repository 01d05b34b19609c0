"""The common last step of every load: store the valid records and keep the refused ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.catalog import FACT, FOOD, LABEL, get_storage_spec
from nutriweave.errors import IntegrityError, require_equal
from nutriweave.operators.cleaning import with_missing_columns
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.numbering import sequence_ids
from nutriweave.operators.ranking import first_per_key
from nutriweave.runtime import run_concurrently, delete_materialized, materialize
from nutriweave.sources.csv_files import HEADER_ONLY
from nutriweave.sources.landing import FILE_COLUMNS
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec

REJECTION_COLUMNS = (*FILE_COLUMNS, "position", "reason", "record")
FILE_ORDER = ("file_id", "position")
DUPLICATE_KEY_REASON = "repeated key"
LARGE_TABLES = (FOOD, LABEL, FACT)


def valid(records: DataFrame) -> DataFrame:
    return records.filter(F.isnull("reason"))


def get_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnotnull("reason")).select(*REJECTION_COLUMNS)


def refusals_of(table: str) -> str:
    """The name of the table that keeps what was refused for `table`."""
    return f"refused_{table}"


def get_latest_valid_records(records: DataFrame, key: str) -> DataFrame:
    """Per key, the valid record that was delivered last."""
    newest_first = [F.desc(column) for column in ("delivered_at", *FILE_ORDER)]
    return first_per_key(valid(records), key, newest_first)


def reject_duplicate_keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Refuse each valid record whose primary key an earlier valid record has.

    Records that are refused already, which may all have a null key, go around the join.
    """
    order = F.struct(*FILE_ORDER)
    repeated = (
        valid(records)
        .groupBy(spec.key)
        .agg(F.min(order).alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    if spec in LARGE_TABLES:
        # Once stored, the few repeated keys are broadcast by their size, which spares a shuffle.
        repeated = materialize(repeated)
    is_repeat = order != F.col("_first")
    verdict = {
        "reason": F.when(is_repeat, DUPLICATE_KEY_REASON),
        "record": F.when(is_repeat, F.to_json(F.struct(spec.names))),
    }
    judged = join_aggregated(valid(records), repeated, spec.key).withColumns(verdict)
    return judged.select(records.columns).union(records.filter(F.isnotnull("reason")))


def store_records(
    warehouse: Warehouse, records: DataFrame, spec: TableSpec
) -> dict[str, int]:
    """Replace a table by its valid records, and its refusals by the others; returns the figures.

    `records` is computed once, into a scratch table that is removed again. Of the records that
    share a primary key the first is kept. A table without one is numbered by file and position.
    """
    spec, refusals = get_storage_spec(spec), refusals_of(spec.name)
    parsed = materialize(records)
    records = with_missing_columns(parsed, spec)

    def store_numbered() -> int:
        numbered = sequence_ids(
            valid(records).select(*FILE_ORDER, *spec.names), FILE_ORDER
        )
        return warehouse.replace(spec.name, numbered.drop(*FILE_ORDER))

    if spec.key:
        targets = {spec.name: spec.names, refusals: REJECTION_COLUMNS}
        judged = reject_duplicate_keys(records, spec)
        sizes = warehouse.split(
            judged, F.isnull("reason"), targets, sorted_by=spec.sorted_by
        )
    else:
        store_refused = partial(
            warehouse.replace, refusals, get_rejected_records(records)
        )
        sizes = run_concurrently([store_numbered, store_refused])
    delete_materialized(parsed)
    return build_load_report(warehouse, spec.name, *sizes)


def publish_load(
    warehouse: Warehouse, loads: Mapping[str, dict], strict: bool, require_rows: bool
) -> None:
    """Publish the loaded tables, or fail and publish only what was refused, and why.

    With `strict` any refused file or record fails the load, and with `require_rows` an empty table.
    """

    def has_faults(table: str) -> bool:
        return (
            not warehouse[refusals_of(table)]
            .filter(F.col("reason") != HEADER_ONLY)
            .isEmpty()
        )

    problems = [
        f"see {refusals_of(table)}" for table in loads if strict and has_faults(table)
    ]
    problems += [
        f"nothing to replace {table} with"
        for table, figures in loads.items()
        if require_rows and not figures["rows_written"]
    ]
    if problems:
        warehouse.withhold(sorted(warehouse.unpublished - set(map(refusals_of, loads))))
        warehouse.publish(published=False, **loads)
        raise IntegrityError(
            f"the load from {warehouse.data_dir} failed: {'; '.join(problems)}"
        )
    warehouse.publish(**loads)


def build_load_report(
    warehouse: Warehouse, table: str, written: int, refusals: int
) -> dict[str, int]:
    """A load's figures, once reading the table back has confirmed them."""
    in_table = warehouse[table].count()
    require_equal(f"rows in {table}", in_table, written)
    return {
        "rows_written": written,
        "rows_in_table": in_table,
        "rows_refused": refusals,
    }
