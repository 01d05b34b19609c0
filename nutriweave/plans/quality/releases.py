"""Diff and audit stored releases. Neither job modifies the tables it inspects."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import (
    AMOUNT,
    BRIDGE,
    COMPOUND,
    FACT,
    NEXT_RELEASE_PREFIX,
    RELEASE_TABLES,
    STAGED,
    UNMATCHED,
)
from nutriweave.errors import MissingTableError
from nutriweave.operators.cleaning import with_missing_columns
from nutriweave.operators.combine import flag_key_match, union_by_name, anti_join
from nutriweave.operators.differences import (
    find_changed_groups,
    find_changed_rows,
    count_row_occurrences,
)
from nutriweave.operators.reconcile import bridge_join
from nutriweave.plans.integration.views import (
    MEASUREMENT_COLUMNS,
    STAGED_KEY,
    to_fact_rows,
)
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec

_AUDIT_COLUMNS = ("food_key", "nutrient_id", "amount")
_DIFF_SCHEMA = """table_name string, key_1 long, key_2 long, old_rows long, new_rows long,
    changed_columns string"""


def compare_releases(
    spark: SparkSession, data_dir: str, new_dir: str | None = None
) -> DataFrame:
    """List the keys in each table that were `added`, `removed` or `changed` between two releases.

    `data_dir` holds the old release. The new release is read from `new_dir` if given, otherwise
    from `data_dir` with each `next_<table>` overriding `<table>`. A table missing from a release
    is treated as empty, and tables whose files are shared by both releases are skipped. Values are
    compared exactly. `changed_columns` lists the differing columns for tables with a primary key;
    the staged values have none, so their rows are compared in groups by food and compound.
    """
    old = Warehouse(spark, data_dir)
    new = Warehouse(spark, new_dir or data_dir)
    for release in (old, new):
        if not any(spec.name in release for spec in RELEASE_TABLES):
            raise MissingTableError(f"no release in {release.data_dir}")
    diffs = [spark.createDataFrame([], _DIFF_SCHEMA).limit(0)]
    for spec in RELEASE_TABLES:
        sides = [
            (old, spec.name),
            (new, spec.name if new_dir else _resolve_table_name(new, spec)),
        ]
        folders = [
            name in release and release.stored(name).folders for release, name in sides
        ]
        if folders[0] != folders[1]:
            changes = _diff_table(
                *[_select_declared_columns(*side, spec) for side in sides], spec
            )
            diffs.append(changes.withColumn("table_name", F.lit(spec.name)))
    return union_by_name(diffs).selectExpr(
        "table_name",
        "key_1",
        "key_2",
        "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS status",
        "old_rows",
        "new_rows",
        "coalesce(changed_columns, '') AS changed_columns",
    )


def audit_stored_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = NEXT_RELEASE_PREFIX,
) -> DataFrame:
    """Find staged values that were lost, duplicated or altered in the fact and quarantine tables.

    Returns each combination of `destination`, food, nutrient and amount with fewer (`missing`) or
    more (`surplus`) stored rows than expected. A fact is in scope if it is expected or belongs to
    a listed compound. Tables named with `prefix` override their unprefixed counterparts. Findings
    are written to `release_audit`, and the report marks the release `sound` if there are none.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged, facts, quarantine, bridge, compounds = (
        warehouse[_resolve_table_name(warehouse, spec, prefix)]
        for spec in (STAGED, FACT, UNMATCHED, BRIDGE, COMPOUND)
    )

    def to_audit_rows(df: DataFrame) -> DataFrame:
        return df.select(*STAGED_KEY, F.col("nutrient_value").cast(AMOUNT)).toDF(
            *_AUDIT_COLUMNS
        )

    # Filter out non-flavonoid facts, which are nearly the whole table, before any shuffle.
    codes = materialize(
        union_by_name([staged, compounds]).select("nutrient_code").distinct()
    )
    actual = facts.join(
        codes, facts.nutrient_id.eqNullSafe(codes.nutrient_code), "left_semi"
    )
    expected = to_fact_rows(bridge_join(staged, bridge, "food_code", "fdc_id"))
    fact_counts = count_row_occurrences(
        expected.toDF(*_AUDIT_COLUMNS),
        actual.select(MEASUREMENT_COLUMNS).toDF(*_AUDIT_COLUMNS),
    )
    compound_ids = compounds.selectExpr("nutrient_code AS nutrient_id")
    fact_counts = flag_key_match(fact_counts, compound_ids, "nutrient_id", "listed")
    unmatched = anti_join(staged, bridge, "food_code")
    counts_by_destination = {
        "fact": fact_counts.filter("listed OR old_rows > 0"),
        "quarantine": count_row_occurrences(
            to_audit_rows(unmatched), to_audit_rows(quarantine)
        ),
    }
    counts = materialize(
        union_by_name(
            df.select(
                F.lit(name).alias("destination"),
                *_AUDIT_COLUMNS,
                "old_rows",
                "new_rows",
            )
            for name, df in counts_by_destination.items()
        ).withColumnsRenamed({"old_rows": "due_rows", "new_rows": "stored_rows"})
    )
    findings = counts.filter("due_rows <> stored_rows").withColumn(
        "finding", F.expr("if(stored_rows < due_rows, 'missing', 'surplus')")
    )
    stored_totals = counts.selectExpr(
        "zeroifnull(sum(if(destination = 'fact', stored_rows, 0))) AS stored_facts",
        "zeroifnull(sum(if(destination = 'quarantine', stored_rows, 0))) AS quarantined_rows",
    )
    finding_count, staged_rows, totals = run_concurrently(
        [
            partial(warehouse.replace, "release_audit", findings),
            staged.count,
            stored_totals.first,
        ]
    )
    warehouse.publish(
        staged_rows=staged_rows,
        **totals.asDict(),
        findings=finding_count,
        sound=not finding_count,
    )
    return warehouse["release_audit"]


def _resolve_table_name(
    tables: Warehouse, spec: TableSpec, prefix: str = NEXT_RELEASE_PREFIX
) -> str:
    return prefix + spec.name if prefix + spec.name in tables else spec.name


def _select_declared_columns(
    release: Warehouse, name: str, spec: TableSpec
) -> DataFrame:
    """Select the declared columns with their stored types. A missing table is read as empty."""
    release.declare(name, spec.schema)
    return with_missing_columns(release[name], spec).select(spec.names)


def _diff_table(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.key:
        return find_changed_rows(old, new, spec.key).withColumnRenamed(
            spec.key, "key_1"
        )
    changed_groups = find_changed_groups(old, new, STAGED_KEY)
    return changed_groups.withColumnsRenamed(dict(zip(STAGED_KEY, ("key_1", "key_2"))))
