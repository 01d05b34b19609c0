"""Mix sources to target weights using capped water-filling, then sample full and partial epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.functions.numbers import integer_divide
from nutriweave.llm.frames import join_with_size_hint, let, unique_column_name
from nutriweave.operators.combine import union_by_name
from nutriweave.runtime import delete_materialized, materialize, materialize_and_measure

_DRAW_BITS = 56
_DIGIT_BITS = 8
_MAX_RANGES = 4
_EMPTY_RANGES_SQL = (
    "CAST(array() AS array<struct<start long, stop long, longest long>>) AS stretches"
)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Compute each document's repeat count in the mix from `doc_id`, `text` and `source`.

    `weights` has the columns `source` and `weight`. The budget, `budget_share` of the total word
    count, is allocated by weight. Each source is capped at `max_epochs` epochs, and any excess is
    redistributed to the others. Full epochs include all of a source's documents. The partial epoch
    samples them in seeded hash order, stopping as close to the target as possible. Documents are
    never truncated, so a source deviates from its target by at most half a document. If the
    relative error would exceed `tolerance`, a long document is skipped for later, shorter ones.

    Adds or replaces `size` (word count), `source_size`, `target` (per source, in words) and
    `repeats`. A null source is treated as a regular source. Sources without a positive weight get
    no budget, and duplicate entries in `weights` are summed. Null or blank texts have size 0 and
    are never sampled. Rows with the same ID and text are sampled together as one document; a null
    ID is treated as a regular ID. Empty input produces empty output.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    source_key = F.coalesce(F.sha1(F.col("source").cast("string")), F.lit(""))

    hashes_df = materialize(
        docs.select(source_key, sample_hash, word_count).toDF("key", "draw", "size")
    )
    weights_df = weights.select(source_key.alias("key"), F.col("weight").cast("double"))
    sources_df, metrics = materialize_and_measure(
        union_by_name(
            [hashes_df, weights_df.filter((F.col("weight") > 0) & ~F.isnan("weight"))]
        )
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.zeroifnull(F.sum("weight")).alias("weight"),
        )
        .filter(F.isnotnull("source_size")),
        count=F.count("*"),
        words=F.zeroifnull(F.sum("source_size")),
    )
    targets_df = water_fill(sources_df, budget_share * metrics["words"], max_epochs)
    plans_df = materialize(
        _build_sampling_plans(targets_df, metrics["count"], hashes_df, tolerance)
    )
    delete_materialized(hashes_df, sources_df)

    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    joined_df = join_with_size_hint(
        docs.withColumn(key_col, source_key),
        plans_df.toDF(key_col, plan_col),
        metrics["count"],
        key_col,
        "left",
    ).withColumn("size", word_count)
    source_plan = F.col(plan_col)

    def is_in_sampling_range(doc_hash: Column) -> Column:
        return F.exists(
            source_plan["stretches"],
            lambda hash_range: doc_hash.between(
                hash_range["start"], hash_range["stop"] - 1
            )
            & (hash_range["longest"].isNull() | (word_count <= hash_range["longest"])),
        )

    repeats = source_plan["epochs"] + let(sample_hash, is_in_sampling_range).cast("int")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return joined_df.withColumns(
        {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "repeats": F.when(has_words, repeats).otherwise(0).cast("int"),
        }
    ).drop(key_col, plan_col)


def repeat_documents(mixed_df: DataFrame) -> DataFrame:
    """Explode each `mix_sources` row into `repeats` rows, adding a zero-based `epoch` column."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("repeats") - 1))
    return mixed_df.filter("repeats > 0").withColumn("epoch", epochs)


def water_fill(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target`, each source's share of `budget` by `weight`, capped at `max_epochs` epochs.

    Each iteration clamps the sources that reach their cap and raises the water level to
    redistribute the excess. An iteration is a single aggregation, so this scales to any number of
    sources. If every source is capped, the remaining budget is left unallocated.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _build_sampling_plans(
    targets_df: DataFrame, num_sources: int, hashes_df: DataFrame, tolerance: float
) -> DataFrame:
    """Return each source's full epoch count and the hash ranges sampled for its partial epoch."""
    target_words = F.round("target").cast("long")
    source_words = F.nullif("source_size", F.lit(0))
    remainders_df = targets_df.select(
        "key",
        (target_words % source_words).alias("gap"),
        (F.col("target") * tolerance).alias("slack"),
    )
    epochs = integer_divide(target_words, source_words).alias("epochs")
    plan = F.struct("source_size", "target", epochs, "stretches").alias("plan")
    return targets_df.join(
        _select_sampling_ranges(remainders_df, num_sources, hashes_df), "key", "left"
    ).select("key", plan)


def _select_sampling_ranges(
    remainders_df: DataFrame, num_sources: int, hashes_df: DataFrame
) -> DataFrame:
    """Select the hash ranges that best fill each source's remaining word budget, `gap`.

    A range ends at the first document that overflows the budget. If the error exceeds `slack` both
    with and without that document, a new range starts after it and includes only documents no
    longer than the remaining budget. The cutoff with the smallest error is selected.
    """
    overflow_hash = F.col("low")
    gap = F.col("gap")
    excess = F.col("held") - F.col("gap")
    error = F.least(gap, excess)
    exceeds_tolerance = error > F.col("slack")

    def append_range(stop: Column) -> Column:
        last_range = F.struct("start", stop.alias("stop"), "longest")
        return F.array_append("stretches", last_range).alias("stretches")

    pending_df = remainders_df.selectExpr(
        "*", "0L AS start", "bigint(NULL) AS longest", _EMPTY_RANGES_SQL
    )
    candidate_dfs = []
    for _ in range(_MAX_RANGES):
        overflow_df = _find_overflow_points(pending_df, num_sources, hashes_df)
        candidate_df, metrics = materialize_and_measure(
            pending_df.drop("gap", "longest").join(overflow_df, "key"),
            count=F.count_if(exceeds_tolerance),
        )
        delete_materialized(overflow_df)
        candidate_dfs.append(candidate_df)
        if not (num_sources := metrics["count"]):
            break
        next_range_cols = (
            (overflow_hash + 1).alias("start"),
            gap.alias("longest"),
            append_range(overflow_hash),
        )
        pending_df = candidate_df.filter(exceeds_tolerance).select(
            "key", "gap", "slack", *next_range_cols
        )
    best = F.min(
        F.struct(error, append_range(overflow_hash + (excess <= gap).cast("long")))
    )
    return (
        union_by_name(candidate_dfs)
        .groupBy("key")
        .agg(best["stretches"].alias("stretches"))
    )


def _find_overflow_points(
    pending_df: DataFrame, num_sources: int, hashes_df: DataFrame
) -> DataFrame:
    """Find the first document in each range that overflows the word budget.

    Returns its hash (`low`), its word count (`held`) and the budget remaining before it (`gap`).

    Sorting a source would move it into a single partition, so this uses radix selection instead.
    Each pass sums word counts by the next digit of the hash within the range containing the
    overflow, until that range narrows to a single document.
    """
    initial_bounds = {"low": F.col("start"), "high": F.lit(1 << _DRAW_BITS)}
    ranges_df = pending_df.withColumns(initial_bounds).select(
        "key", "longest", "gap", "low", "high"
    )
    window = Window.partitionBy("key").orderBy("low")
    stale_dfs = []
    for shift in range(_DRAW_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        buckets_df = (
            join_with_size_hint(hashes_df, ranges_df, num_sources, "key", "inner")
            .filter(
                "draw BETWEEN low AND high AND (longest IS NULL OR size <= longest)"
            )
            .groupBy("key", "longest", "gap", F.shiftright("draw", shift))
            .agg(F.min("draw"), F.max("draw"), F.sum("size"))
            .toDF("key", "longest", "gap", "digits", "low", "high", "held")
            .withColumn(
                "gap", F.col("gap") - F.sum("held").over(window) + F.col("held")
            )
        )
        ranges_df, metrics = materialize_and_measure(
            buckets_df.filter("gap >= 0 AND gap < held"),
            wide=F.count_if(F.expr("low < high")),
        )
        delete_materialized(*stale_dfs)
        stale_dfs = [ranges_df]
        if not metrics["wide"]:
            break
    return ranges_df
