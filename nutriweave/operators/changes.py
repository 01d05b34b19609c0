"""Insert, delete, upsert and cascade operations that return the updated tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.errors import require_equal
from nutriweave.operators.cleaning import fill_defaults
from nutriweave.operators.combine import (
    flag_key_match,
    join_aggregated,
    union_by_name,
    semi_join,
)
from nutriweave.operators.numbering import sequence_ids
from nutriweave.operators.reconcile import count_key_conflicts
from nutriweave.runtime import materialize
from nutriweave.specs import ForeignKey, TableSpec, TableProvider


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true. Rows where it is null are kept."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def insert_missing(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Append the source rows whose key is not in `target`, flagging them in an `added` column."""
    new_rows = source.select(target.columns).join(target.select(key), key, "left_anti")
    return target.withColumn("added", F.lit(False)).union(
        new_rows.withColumn("added", F.lit(True))
    )


def extend_dimension(
    dimension: DataFrame, new_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    """Append rows to a dimension, applying `spec` defaults to both. Fails on a key conflict."""
    conflicts = count_key_conflicts(new_rows, dimension, spec.key).first().conflicts
    require_equal(f"new keys that {spec.name} already has", conflicts, 0)
    return fill_defaults(dimension, spec).union(fill_defaults(new_rows, spec))


def upsert(
    target: DataFrame, changes: DataFrame, key: str, is_delete: Column | None = None
) -> DataFrame:
    """Apply inserts, full-row updates and deletes. Expects at most one change per key."""
    unchanged_df = target.join(changes.select(key), key, "left_anti")
    return union_by_name(
        [
            unchanged_df,
            changes if is_delete is None else delete_where(changes, is_delete),
        ]
    )


class ReplacedBatch(NamedTuple):
    """Result of `replace_batch`. Ids in the new batch start after `after_id`."""

    table: DataFrame
    rows_kept: int
    rows_removed: int
    after_id: int


def replace_batch(
    target: DataFrame,
    batch: DataFrame,
    batch_keys: DataFrame,
    order_by: Sequence[Column | str],
) -> ReplacedBatch:
    """Delete the rows inserted by previous runs, then append `batch` with new ids.

    `batch_keys` holds the columns and values that identify the batch's rows. Ids continue from the
    largest remaining id, so the operation is idempotent.
    """
    rows_kept, rows_removed, after_id = (
        flag_key_match(target, batch_keys, batch_keys.columns, "owned")
        .selectExpr(
            "count_if(NOT owned)", "count_if(owned)", "nvl(max(if(owned, NULL, id)), 0)"
        )
        .first()
    )
    retained_df = target.join(batch_keys, batch_keys.columns, "left_anti").select(
        target.columns
    )
    new_rows = sequence_ids(
        batch.join(batch_keys, batch_keys.columns, "left_semi"),
        order_by,
        after=after_id,
    )
    return ReplacedBatch(
        union_by_name([retained_df, new_rows]), rows_kept, rows_removed, after_id
    )


def get_key_columns(
    parent: TableSpec, foreign_keys: Sequence[ForeignKey]
) -> dict[str, str]:
    """Map the parent table and each child table to the column that holds the parent's key."""
    child_columns = {
        fk.child: fk.column for fk in foreign_keys if fk.parent == parent.name
    }
    return {parent.name: parent.key} | child_columns


def cascade_delete(
    tables: TableProvider,
    parent: TableSpec,
    foreign_keys: Sequence[ForeignKey],
    keys: DataFrame,
) -> dict[str, DataFrame]:
    """Delete the parent rows listed in the single-column `keys`, along with their child rows.

    Keys missing from the parent table are ignored, so existing orphans are preserved.
    """
    parent_keys = tables[parent.name].select(parent.key)
    deleted_keys = materialize(
        semi_join(parent_keys, keys.toDF(parent.key), parent.key)
    )
    updated_tables = {}
    for name, column in get_key_columns(parent, foreign_keys).items():
        df = tables[name]
        updated_tables[name] = df.join(
            deleted_keys.toDF(column), column, "left_anti"
        ).select(df.columns)
    return updated_tables


def cascade_update(
    tables: TableProvider,
    parent: TableSpec,
    foreign_keys: Sequence[ForeignKey],
    key_updates: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remap keys from `old_key` to `new_key` simultaneously in the parent and child tables.

    Returns the updated tables and the key updates, with a `reason` on each rejected update. A new
    key must be unused in every table, or existing orphans would be linked to an unrelated parent.
    """
    key_columns = get_key_columns(parent, foreign_keys)
    dfs = {name: tables[name] for name in key_columns}
    used_keys = union_by_name(
        dfs[name].select(F.col(key).alias("new_key"))
        for name, key in key_columns.items()
    )
    parent_keys = dfs[parent.name].select(F.col(parent.key).alias("old_key"))
    validated_df = materialize(
        _validate_key_updates(
            key_updates.select("old_key", "new_key").distinct(), parent_keys, used_keys
        )
    )
    accepted_df = validated_df.filter(F.isnull("reason")).select("old_key", "new_key")
    updated_tables = {
        name: dfs[name]
        .join(accepted_df.toDF(column, "_new_key"), column, "left")
        .withColumn(column, F.coalesce("_new_key", column))
        .select(dfs[name].columns)
        for name, column in key_columns.items()
    }
    return updated_tables, validated_df


def _validate_key_updates(
    key_updates: DataFrame, parent_keys: DataFrame, used_keys: DataFrame
) -> DataFrame:
    flagged_df = flag_key_match(key_updates, parent_keys, "old_key", "known")
    valid_df = flagged_df.filter(F.col("known") & F.isnotnull("new_key"))
    for key in ("old_key", "new_key"):
        flagged_df = join_aggregated(
            flagged_df,
            valid_df.groupBy(key).agg(F.count("*").alias(f"{key}_uses")),
            key,
        )
    reason = (
        F.when(~F.col("known"), "unknown key")
        .when(F.isnull("new_key"), "no new key")
        .when(F.col("used"), "new key is in use")
        .when(F.col("new_key_uses") > 1, "new key is requested for several rows")
        .when(F.col("old_key_uses") > 1, "several new keys are requested")
    )
    return flag_key_match(flagged_df, used_keys, "new_key", "used").select(
        "old_key", "new_key", reason.alias("reason")
    )
