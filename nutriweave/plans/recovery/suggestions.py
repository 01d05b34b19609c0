"""Suggest a successor for each retired food code, using the guide's known successors as labels."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import BRIDGE, SUCCESSOR
from nutriweave.functions.text import fold_accents, words
from nutriweave.operators.combine import flag_key_match, join_aggregated, semi_join
from nutriweave.operators.numbering import sequence_ids
from nutriweave.operators.ranking import first_per_key
from nutriweave.plans.holdout import holdout_split, publish_predictions
from nutriweave.plans.recovery.descriptions import (
    NEW_TEXT,
    OLD_TEXT,
    current_foods,
    get_retired_foods,
)
from nutriweave.plans.recovery.editions import food_group
from nutriweave.runtime import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    portable,
)
from nutriweave.sources.warehouse import Warehouse

_PAIR_KEY = ["food_code", "suggested_code"]

# Descriptions start with the kind of food, followed by qualifiers, as in "Waffle, plain, frozen".
_BLOCKING_KEYS_EXPR = """concat(
    array(xxhash64('all words', sort_array(words))),
    flatten(transform(words, (word, i) -> array(
        xxhash64('kind', words[0], word),
        xxhash64('kind in group', food_group, words[0], word),
        xxhash64('phrase', food_group, word, get(words, i + 1))
    ))))"""

# A task compares at most this many codes with about this many foods, regardless of key skew.
_BLOCK_CODES = 2_500
_PART_FOODS = 50_000
# Spark treats a weighted row as one observation when scaling features. Spreading the weights over
# about this many rows approximates the scaling of one row per example.
_TRAINING_ROWS = 1_000_000

# `alike` is a bitmask of matches on the first, second and third token and the food group.
_SIMILARITY_COLUMNS = ("shared", "new_size", "alike", "right")
_PAIR_COUNT_COLUMNS = (*_PAIR_KEY, *_SIMILARITY_COLUMNS, "pairs")
_FEATURES_EXPR = """array(
    shared / size,
    shared / new_size,
    double(getbit(alike, 0)),
    double(getbit(alike, 1)),
    double(getbit(alike, 2)),
    double(getbit(alike, 3)),
    evidence / (1 + evidence))"""


def learn_code_successors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a current code for each retired code, using only descriptions and food groups.

    Every current food that shares a blocking key with a retired code is a candidate, regardless of
    key frequency. Candidates are scored by a logistic regression fitted on the training split.

    Suggestions are stored in `suggested_successors` for review and are never applied.
    The release reports accuracy on the held-out codes.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    guide_pairs = (
        warehouse[SUCCESSOR.name].select("old_code", "new_code").toDF(*_PAIR_KEY)
    )
    current_codes = warehouse[BRIDGE.name].select(
        F.col("food_code").alias("suggested_code")
    )
    known_pairs = semi_join(guide_pairs, current_codes, "suggested_code")
    codes = flag_key_match(
        get_retired_foods(warehouse), known_pairs, "food_code", "known"
    )
    codes = codes.withColumn("split", holdout_split("food_code", codes.known))
    inputs = [(codes, OLD_TEXT), (current_foods(warehouse).dropna(), NEW_TEXT)]
    retired, current = run_concurrently(
        partial(_tokenize_descriptions, *args) for args in inputs
    )
    scored = _score_candidates(_generate_candidates(retired, current, known_pairs))
    best_matches = first_per_key(
        scored, "food_code", [F.desc("score"), "suggested_code"]
    )
    return publish_predictions(
        warehouse,
        "suggested_successors",
        retired.select("food_code", "split").join(best_matches, "food_code", "left"),
        test_accuracy="avg(int(right <=> true))",
    ).drop("right")


def _tokenize_descriptions(foods: DataFrame, text: str) -> DataFrame:
    columns = {"words": words(fold_accents(text)), "food_group": food_group()}
    return materialize(foods.withColumns(columns).drop(text))


def _generate_candidates(
    retired: DataFrame, current: DataFrame, known_pairs: DataFrame
) -> DataFrame:
    """Find foods that share a blocking key with each retired code. Rarer keys add more `evidence`.

    Candidates with identical similarity features would get the same score, so they are collapsed
    into one row with their smallest code and a `pairs` count. Individual pairs are never shuffled.
    """
    foods = materialize(
        current.filter("size(words) > 0")
        .groupBy("words", "food_group")
        .agg(
            F.min("fdc_id").alias("fdc_id"), F.min("food_code").alias("suggested_code")
        )
    )
    successors = known_pairs.groupBy("food_code").agg(
        F.collect_set("suggested_code").alias("successors")
    )
    nonempty = retired.filter("size(words) > 0").select(
        "food_code", "split", "words", "food_group"
    )
    codes, candidates = _build_candidate_blocks(
        join_aggregated(nonempty, successors, "food_code"), foods
    )
    counts_schema = ", ".join(f"{name} long" for name in _PAIR_COUNT_COLUMNS)
    return (
        codes.groupBy("block", "part")
        .cogroup(candidates.groupBy("food_block", "food_part"))
        .applyInArrow(
            portable(_count_similarity_patterns),
            f"{counts_schema}, evidence double, size int, split string",
        )
        .withColumn("right", F.col("right") == 1)
    )


def _build_candidate_blocks(
    retired: DataFrame, foods: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group retired codes into blocks and find the foods that share a blocking key with each block.

    Similar codes are grouped together because their candidates overlap. Each block's foods are
    hash-partitioned, and its codes are replicated to every partition. A code's `clues` column holds
    its blocking keys, each with the number of `foods` that have that key.
    """
    blocking_key = F.explode(F.expr(_BLOCKING_KEYS_EXPR)).alias("clue")
    food_keys = foods.select("fdc_id", blocking_key)
    # Spark estimates the size of exploded keys from the source files and would broadcast millions.
    key_counts = (
        food_keys.groupBy("clue").agg(F.count("*").alias("foods")).hint("shuffle_hash")
    )
    code_keys = (
        join_aggregated(
            retired.select("food_code", blocking_key), key_counts, "clue", "inner"
        )
        .groupBy("food_code")
        .agg(F.collect_list(F.struct("clue", "foods")).alias("clues"))
    )
    order = ["food_group", F.get("words", 0), "food_code"]
    codes = sequence_ids(
        materialize(retired.join(code_keys, "food_code")), order, "place"
    )
    codes = codes.withColumn("block", F.expr(f"place div {_BLOCK_CODES}"))
    keys_by_block = codes.select(
        "block", F.explode("clues.clue").alias("clue")
    ).distinct()
    matches = join_aggregated(
        food_keys, keys_by_block.hint("shuffle_hash"), "clue", "inner"
    )
    block_foods = materialize(matches.select("block", "fdc_id").distinct())
    partition_counts = block_foods.groupBy("block").agg(
        F.ceil(F.count("*") / _PART_FOODS).alias("parts")
    )
    partition_counts = materialize(partition_counts)
    candidates = block_foods.join(partition_counts, "block").join(
        foods.hint("shuffle_hash"), "fdc_id"
    )
    return (
        codes.join(partition_counts, "block").selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        ),
        candidates.selectExpr(
            "block AS food_block",
            "pmod(xxhash64(fdc_id), parts) AS food_part",
            *(
                "suggested_code",
                "words",
                "food_group",
                f"{_BLOCKING_KEYS_EXPR} AS clues",
            ),
        ),
    )


def _count_similarity_patterns(codes: pa.Table, foods: pa.Table) -> pa.Table:
    """Count the foods that share a blocking key with each code, grouped by similarity features."""
    foods = foods.sort_by("suggested_code")
    suggested_codes = foods["suggested_code"].to_numpy()
    food_keys = pc.list_flatten(foods["clues"]).to_numpy()
    key_order = food_keys.argsort()
    food_keys = food_keys[key_order]
    food_indices = pc.list_parent_indices(foods["clues"]).to_numpy()[key_order]

    combined = pa.concat_tables(
        [table.select(["words", "food_group"]) for table in (foods, codes)],
        promote_options="permissive",
    )
    tokens = pc.list_flatten(combined["words"])
    sizes = pc.list_value_length(combined["words"]).to_numpy()
    token_ids = pc.index_in(tokens, pc.unique(tokens)).to_numpy()
    offsets = sizes.cumsum() - sizes
    match_fields = [
        np.where(sizes > i, token_ids.take(offsets + i, mode="clip"), -1)
        for i in range(3)
    ]
    match_fields.append(combined["food_group"].to_numpy())

    count_chunks, evidence_chunks = [], []
    token_mask = np.zeros(len(token_ids), np.int64)
    code_rows = codes.select(["food_code", "clues", "successors"]).to_pylist()
    for code_idx, code in enumerate(code_rows, len(foods)):
        code_keys, frequencies = np.array(
            [(c["clue"], c["foods"]) for c in code["clues"]]
        ).T
        match_starts = food_keys.searchsorted(code_keys)
        match_counts = food_keys.searchsorted(code_keys, "right") - match_starts
        candidates, inverse = np.unique(
            food_indices[_concat_ranges(match_starts, match_counts)],
            return_inverse=True,
        )
        # Integer quotients sum exactly, so rounding does not make equal sums of fractions differ.
        quotient, remainder = np.divmod(2**40, frequencies)
        evidence = sum(
            np.bincount(inverse, x.repeat(match_counts))
            for x in (quotient, remainder / frequencies)
        )

        code_tokens = token_ids[offsets[code_idx] : offsets[code_idx] + sizes[code_idx]]
        token_mask[code_tokens] = 1
        lengths = sizes[candidates]
        overlap = np.add.reduceat(
            token_mask[token_ids[_concat_ranges(offsets[candidates], lengths)]],
            lengths.cumsum() - lengths,
        )
        token_mask[code_tokens] = 0
        match_bits = sum(
            (field[candidates] == field[code_idx]) << bit
            for bit, field in enumerate(match_fields)
        )
        similarity = (
            overlap,
            lengths,
            match_bits,
            np.isin(suggested_codes[candidates], code["successors"] or []),
        )

        first_indices, pair_counts = _count_unique_columns(
            np.array([*similarity, evidence])
        )
        columns = [
            column[first_indices]
            for column in (suggested_codes[candidates], *similarity)
        ]
        count_chunks.append(
            np.array(
                [np.full(len(pair_counts), code["food_code"]), *columns, pair_counts]
            )
        )
        evidence_chunks.append(evidence[first_indices] / 2**40)
    code_indices = np.arange(len(codes)).repeat(
        [len(evidence) for evidence in evidence_chunks]
    )
    extra_columns = (
        np.hstack(evidence_chunks),
        sizes[len(foods) + code_indices],
        codes["split"].take(code_indices),
    )
    return pa.table(
        [*np.hstack(count_chunks), *extra_columns],
        [*_PAIR_COUNT_COLUMNS, "evidence", "size", "split"],
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    return np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)


def _count_unique_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and occurrence count of each distinct column in a matrix."""
    order = np.lexsort(columns)
    starts = np.flatnonzero(np.diff(columns[:, order], prepend=np.inf).any(axis=0))
    return order[starts], np.diff(starts, append=len(order))


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Score by logistic regression, or by the feature mean if either training class is empty."""
    candidates, class_counts = materialize_and_measure(
        candidates,
        right=F.expr("sum(if(split = 'train' AND right, pairs, 0))"),
        wrong=F.expr("sum(if(split = 'train' AND NOT right, pairs, 0))"),
    )
    candidates = candidates.withColumn("features", F.expr(_FEATURES_EXPR))
    if not all(class_counts.values()):
        feature_mean = F.expr(
            "aggregate(features, 0D, (total, x) -> total + x) / size(features)"
        )
        return candidates.select(*_PAIR_KEY, feature_mean.alias("score"), "right")
    max_weight = sum(class_counts.values()) // _TRAINING_ROWS + 1
    train = (
        candidates.filter("split = 'train'")
        .withColumn("remaining", F.expr(f"explode(sequence(pairs, 1, -{max_weight}))"))
        .select(
            array_to_vector("features").alias("features"),
            F.col("right").cast("double").alias("label"),
            F.least("remaining", F.lit(max_weight)).alias("weight"),
        )
    )
    model = LogisticRegression(
        regParam=0.001, maxIter=25, tol=1e-3, weightCol="weight"
    ).fit(train)
    terms = [
        F.get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return candidates.select(*_PAIR_KEY, probability.alias("score"), "right")
