"""An exact Jaccard similarity join that uses prefix filtering to avoid comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.operators.combine import join_aggregated, union_by_name
from nutriweave.runtime import materialize


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of left and right rows with a Jaccard similarity of at least `threshold`.

    Each input has two columns: an id and an array of distinct tokens. The result has `left_id`,
    `right_id` and `similarity`, the intersection size divided by the union size.

    Two sets that must share n tokens also share one outside their n - 1 most frequent (Chaudhuri,
    Ganti and Kaushik, 2006). Sets are therefore joined only on a prefix of their rarest tokens,
    and each candidate pair is verified on the full sets. Identical sets are deduplicated before
    comparison.
    """
    exact_threshold = Fraction(str(threshold))
    if not 0 < exact_threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sides = {"left": left, "right": right}
    records = materialize(
        union_by_name(
            df.toDF("id", "words").withColumn("side", F.lit(side))
            for side, df in sides.items()
        ).withColumn("set", F.unhex(F.md5(F.to_json(F.sort_array("words")))))
    )
    token_sets = materialize(_sort_tokens_by_frequency(records))

    def select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
        return df.filter(df.side == side).select(
            *[df[c].alias(f"{side}_{c}") for c in columns]
        )

    candidates = (
        _build_prefix_join_keys(token_sets, "left", "right", exact_threshold)
        .join(
            _build_prefix_join_keys(token_sets, "right", "left", exact_threshold),
            ["word", "left_class", "right_class"],
        )
        .select("left_set", "right_set")
        .distinct()
    )
    intersection_size = F.array_size(
        F.array_intersect("left_words", "right_words")
    ).cast("long")
    return (
        candidates.join(select_side(token_sets, "left", "set", "words"), "left_set")
        .join(select_side(token_sets, "right", "set", "words"), "right_set")
        .withColumn("shared", intersection_size)
        .withColumn("either", F.expr("size(left_words) + size(right_words) - shared"))
        .filter(
            f"shared * {exact_threshold.denominator} >= either * {exact_threshold.numerator}"
        )
        .selectExpr("left_set", "right_set", "shared / either AS similarity")
        .join(select_side(records, "left", "set", "id"), "left_set")
        .join(select_side(records, "right", "set", "id"), "right_set")
        .select("left_id", "right_id", "similarity")
    )


def _sort_tokens_by_frequency(records: DataFrame) -> DataFrame:
    """Return each side's distinct sets, with tokens sorted by ascending global frequency."""
    tokens = records.select("side", "set", F.explode("words").alias("word")).distinct()
    tokens_with_counts = join_aggregated(
        tokens, tokens.groupBy("word").count(), "word", "inner"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "word")))
    return tokens_with_counts.groupBy("side", "set").agg(
        sorted_tokens.word.alias("words")
    )


def _build_prefix_join_keys(
    token_sets: DataFrame, side: str, other_side: str, threshold: Fraction
) -> DataFrame:
    """Build one side's join keys: a prefix token and the size buckets of its set and a candidate.

    Larger candidate sets require more overlap and so allow a shorter prefix. Set sizes are
    therefore part of the key, in logarithmic buckets 10% wide, which keeps the number of keys
    linear in the set size. The prefix for each candidate bucket uses its smallest feasible size.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def to_size_bucket(size: str) -> str:
        return f"int(log(1.1, {size}))"

    def ceil_div(dividend: str, divisor: int) -> str:
        return f"({dividend} + {divisor - 1}) div {divisor}"

    min_candidate_size = ceil_div(f"n * {numerator}", denominator)
    min_overlap = ceil_div(f"(n + m) * {numerator}", numerator + denominator)
    return (
        token_sets.filter(token_sets.side == side)
        .selectExpr("set", "words", "bigint(size(words)) AS n")
        .selectExpr(
            "*",
            f"""explode(filter(sequence({min_candidate_size}, n * {denominator} div {numerator}),
                  (m, i) -> i = 0 OR {to_size_bucket("m")} > {to_size_bucket("m - 1")})) AS m""",
        )
        .selectExpr(
            f"set AS {side}_set",
            f"{to_size_bucket('n')} AS {side}_class",
            f"{to_size_bucket('m')} AS {other_side}_class",
            f"explode(slice(words, 1, int(n - {min_overlap} + 1))) AS word",
        )
    )
