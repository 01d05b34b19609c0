"""Key mapping, matching and reconciliation between two sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.errors import require_equal
from nutriweave.functions.conditions import not_null, sum_where
from nutriweave.functions.text import by_letters
from nutriweave.operators.combine import (
    flag_key_match,
    combine_single_rows,
    union_by_name,
    semi_join,
    anti_join,
)
from nutriweave.operators.constraints import find_duplicate_keys

# Join key builders for matching descriptions, from most to least strict.
TEXT_KEYS: dict[str, Callable[[str], Column]] = {
    "binary": F.col,
    "exact": by_letters,
    "normalized": lambda name: by_letters(F.ltrim(name)),
}


def bridge_join(
    staged: DataFrame,
    bridge: DataFrame,
    source_key: str,
    target_key: str,
    unique: bool = False,
) -> DataFrame:
    """Inner join the staged rows to the bridge table on `source_key`, adding `target_key`.

    Duplicate source keys in the bridge cause join fan-out; with `unique`, they raise an error.
    """
    if unique:
        require_equal(
            f"repeated {source_key}", find_duplicate_keys(bridge, source_key).count(), 0
        )
    return staged.join(bridge.select(source_key, target_key), source_key)


def quarantine_unmatched(
    staged: DataFrame, bridge: DataFrame, key: str, reason: str
) -> DataFrame:
    """Return the staged rows that `bridge_join` drops, with `unmatch_reason` added."""
    return anti_join(staged, bridge, key).withColumn("unmatch_reason", F.lit(reason))


def key_coverage(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return each key in `source` with its `row_cnt` and whether it is `matched` in `target`."""
    counts = source.groupBy(keys).agg(F.count("*").alias("row_cnt"))
    return flag_key_match(counts, target, keys, "matched")


def match_coverage(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Dry-run a join, returning one row with the matched and unmatched source row counts."""
    return key_coverage(source, target, keys).agg(
        sum_where("row_cnt", F.col("matched")).alias("matched_rows"),
        sum_where("row_cnt", ~F.col("matched")).alias("unmatched_rows"),
    )


def count_key_conflicts(
    incoming: DataFrame, existing: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return one row with the number of incoming rows whose key already exists."""
    return semi_join(incoming, existing, keys).agg(F.count("*").alias("conflicts"))


def reconcile_row_counts(
    staged: DataFrame, matched: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return one row showing whether the matched and unmatched counts sum to the staged count."""
    tables = {
        "staged_rows": staged,
        "matched_rows": matched,
        "unmatched_rows": unmatched,
    }
    return (
        combine_single_rows(
            *[df.agg(F.count("*").alias(name)) for name, df in tables.items()]
        )
        .withColumn("delta", F.expr("matched_rows + unmatched_rows - staged_rows"))
        .withColumn("conserved", F.col("delta") == 0)
    )


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, with its row count in each version and its `status`.

    The status is `shared`, `retired` (only in the old version) or `added` (only in the new one).
    """
    counts = (
        union_by_name(
            [
                old.select(key, F.lit(1).alias("_old")),
                new.select(key, F.lit(1).alias("_new")),
            ]
        )
        .filter(not_null(key))
        .groupBy(key)
        .agg(F.count("_old").alias("old_rows"), F.count("_new").alias("new_rows"))
    )
    status = F.when(counts.old_rows == 0, "added").when(counts.new_rows == 0, "retired")
    return counts.withColumn("status", status.otherwise("shared"))


def version_overlap(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys present in both versions."""
    return compare_versions(old, new, key).filter("status = 'shared'").select(key)


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys that were `retired` or `added` between two versions."""
    return (
        compare_versions(old, new, key)
        .filter("status <> 'shared'")
        .select(key, "status")
    )


def resolve_unique_targets(
    mappings: DataFrame, key: str, target_column: str
) -> DataFrame:
    """Return one row per key with an `ambiguous` flag and its target, or null if ambiguous."""
    is_ambiguous = F.min(target_column) != F.max(target_column)
    unique_target = F.when(~is_ambiguous, F.min(target_column))
    return mappings.groupBy(key).agg(
        is_ambiguous.alias("ambiguous"), unique_target.alias(target_column)
    )


def with_text_key(df: DataFrame, text_column: str, method: str) -> DataFrame:
    """Drop rows with null or blank text and add `text_key`, the join key for `method`."""
    return df.filter(F.rtrim(text_column) != "").withColumn(
        "text_key", TEXT_KEYS[method](text_column)
    )


def flag_text_match(
    df: DataFrame,
    text_column: str,
    candidates: DataFrame,
    candidate_column: str,
    method: str,
) -> DataFrame:
    """Add a boolean column, named after `method`, flagging rows whose text matches a candidate."""
    keyed_candidates = with_text_key(candidates, candidate_column, method)
    keyed = df.withColumn("text_key", TEXT_KEYS[method](text_column))
    return flag_key_match(keyed, keyed_candidates, "text_key", method).drop("text_key")


def recover_exact(
    unmatched: DataFrame, text_column: str, candidates: DataFrame, candidate_column: str
) -> DataFrame:
    """Return rows whose text matches a candidate, ignoring case, accents and trailing spaces."""
    flagged = flag_text_match(
        unmatched, text_column, candidates, candidate_column, "exact"
    )
    return flagged.filter("exact").drop("exact")


def recover_normalized(
    unmatched: DataFrame, text_column: str, candidates: DataFrame, candidate_column: str
) -> DataFrame:
    """Match rows as in `recover_exact`, but also ignore leading spaces."""
    flagged = flag_text_match(
        unmatched, text_column, candidates, candidate_column, "normalized"
    )
    return flagged.filter("normalized").drop("normalized")
