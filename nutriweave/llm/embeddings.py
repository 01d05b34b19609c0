"""Group near-duplicate embeddings exactly, comparing them in int8 tiles with error bounds.

A unit vector u is stored as `scale * codes + residual`, where `error` is the residual's L2 norm.
By Cauchy-Schwarz, the cosine similarity of two vectors exceeds the dot product of their quantised
forms by at most `(1 + error_u) * (1 + error_v) - 1`. Pairs whose upper bound is below the threshold
are pruned using the codes alone, and only the remaining candidates are fetched in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.llm.frames import let, expand_struct
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.components import connected_components, smallest_connected
from nutriweave.runtime import delete_materialized, materialize, materialize_and_measure

_TILE_KEYS = ["dimensions", "low", "high"]
_VALUES_PER_BLOCK = 1 << 22
_VECTORS_PER_STRIP = 512
_TILES_PER_CORE = 4
# Exceeds the rounding error of the upper bound, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5


def group_similar_vectors(
    df: DataFrame, threshold: float = 0.95, block_size: int = 65_536
) -> DataFrame:
    """Cluster similar vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if the double-precision cosine similarity of their `embedding` values is at
    least `threshold`; every such pair is found. `component_id` is the smallest id in the connected
    component, and that row is marked `kept`. Vectors are deduplicated before comparison and hashed
    into blocks of up to about `block_size`. Each task processes a pair of blocks and emits one row
    per vector rather than per link. The number of comparisons is quadratic in the vector count.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. A row with a null id has no links, is kept and
    has a null component. Duplicate rows are linked to each other, and rows that share an id share a
    component. Other columns are ignored, and an empty input produces an empty output.
    """
    is_comparable = F.isnotnull("vec_id") & _is_finite_nonzero(F.col("embedding"))
    vectors_df = df.select(
        F.col("vec_id").cast("long"),
        F.when(is_comparable, F.col("embedding")).alias("vector"),
    )
    # Use a 128-bit hash as the join key to the distinct vectors, so vectors are shuffled only once.
    digest = {f"digest_{salt}": F.xxhash64(F.lit(salt), "vector") for salt in range(2)}
    distinct_df = (
        vectors_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"key": F.monotonically_increasing_id(), **digest})
    )
    quantised_df, metrics = materialize_and_measure(
        expand_struct(distinct_df, quantise_vector(F.col("vector"))),
        count=F.count("*"),
        values=F.zeroifnull(F.sum(F.size("vector"))),
    )
    # Codes are replicated per block, so use the fewest blocks that fit in memory and use all cores.
    blocks_for_memory = max(
        metrics["count"] / block_size, metrics["values"] / _VALUES_PER_BLOCK
    )
    blocks_for_cores = sqrt(
        2 * _TILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    tile_links_df = materialize(
        _links_by_tile(
            quantised_df, ceil(max(blocks_for_memory, blocks_for_cores)), threshold
        )
    )

    link_counts_df = tile_links_df.groupBy("key").agg(F.sum("links").alias("links"))
    degrees_df = quantised_df.join(link_counts_df, "key", "left").selectExpr(
        *digest, "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    hashed_df = vectors_df.withColumns(digest).drop("vector")
    nodes_df = materialize(
        join_aggregated(hashed_df, degrees_df.filter("n_links > 0"), [*digest]).drop(
            *digest
        )
    )
    edges_df = (
        nodes_df.select("vec_id", "first_id")
        .dropna()
        .union(tile_links_df.select("first_id", "partner"))
    )
    components_df = connected_components(nodes_df, "vec_id", edges_df)
    delete_materialized(quantised_df, tile_links_df)
    return components_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component AS component_id",
        "vec_id <=> component AS kept",
    )


def quantise_vector(vector: Column) -> Column:
    """Quantise a vector's direction into a struct of int8 `codes`, `scale` and residual `error`."""

    def l2_norm(values: Column) -> Column:
        return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))

    def quantise(scaled: Column) -> Column:
        residual = F.transform(scaled, lambda x: x - F.rint(x))
        return F.struct(
            F.transform(scaled, lambda x: F.rint(x).cast("byte")).alias("codes"),
            (1 / l2_norm(scaled)).alias("scale"),
            (l2_norm(residual) / l2_norm(scaled)).alias("error"),
        )

    max_abs = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    return let(
        let(max_abs, lambda divisor: F.transform(vector, lambda x: x / divisor * 127)),
        quantise,
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _links_by_tile(
    quantised_df: DataFrame, num_blocks: int, threshold: float
) -> DataFrame:
    """Return the link count and a connected `partner` for each linked vector in each tile."""

    def select_candidates(key: tuple, tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, _ in _iter_candidate_pairs(key, tile, threshold):
            is_candidate[rows] = is_candidate[columns] = True
        return tile.select([*_TILE_KEYS, "key"]).filter(is_candidate)

    def verify_candidates(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(key, tile.sort_by("key"), threshold)

    blocked_df = quantised_df.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    )
    tiled_df = blocked_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    ).select(
        F.size("codes").alias("dimensions"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *["key", "block", "codes", "scale", "error"],
    )
    candidates_df = tiled_df.groupBy(_TILE_KEYS).applyInArrow(
        select_candidates, "dimensions int, low long, high long, key long"
    )
    return (
        candidates_df.join(blocked_df, "key")
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            verify_candidates, "key long, first_id long, links long, partner long"
        )
    )


def _to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(column), -1)
        .astype(dtype)
    )


def _iter_candidate_pairs(
    key: tuple, tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a mask of the pairs that may reach the threshold.

    Vectors are compared in strips of nearly equal scale. A row's maximum dot product, combined with
    the strip's maximum scale and error, gives a tight upper bound for all its pairs, so few rows
    need per-pair bounds.
    """
    dimensions, low, high = (scalar.as_py() for scalar in key)
    # Sums of int8 products are exact in a wide enough float type, and much faster to compute.
    codes = _to_matrix(
        tile["codes"], np.float32 if dimensions * 127**2 <= 2**24 else np.float64
    )
    scales = tile["scale"].to_numpy().astype(np.float32)
    slack = 1 + tile["error"].to_numpy().astype(np.float32)
    block_ids = tile["block"].to_numpy()
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE

    def split_block(block_id: int) -> list[tuple[np.ndarray, np.ndarray]]:
        indices = np.flatnonzero(block_ids == block_id)
        indices = indices[scales[indices].argsort(kind="stable")]
        chunks = np.split(indices, range(0, len(indices), _VECTORS_PER_STRIP))
        return [(chunk, codes[chunk]) for chunk in chunks if len(chunk)]

    row_strips = split_block(low)
    for i, (columns, column_codes) in enumerate(
        row_strips if low == high else split_block(high)
    ):
        max_scale = scales[columns].max()
        max_slack = slack[columns].max()
        for strip, row_codes in row_strips[: i + 1] if low == high else row_strips:
            dot_products = row_codes @ column_codes.T
            row_bounds = dot_products.max(axis=1, initial=0) * scales[strip] * max_scale
            if not (may_match := row_bounds + slack[strip] * max_slack >= cutoff).any():
                continue
            rows = strip[may_match]
            approx_cosines = dot_products[may_match] * np.outer(
                scales[rows], scales[columns]
            )
            is_candidate = (
                approx_cosines + np.outer(slack[rows], slack[columns]) >= cutoff
            )
            if strip is columns:
                is_candidate &= rows[:, None] < columns
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if row_mask.any():
                yield rows[row_mask], columns[column_mask], is_candidate[row_mask][
                    :, column_mask
                ]


def _verify_candidate_pairs(key: tuple, tile: pa.Table, threshold: float) -> pa.Table:
    vectors = _to_matrix(tile["vector"], np.float64)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, is_candidate in _iter_candidate_pairs(key, tile, threshold):
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = is_candidate & (cosines >= threshold)
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        src, dst = (is_linked & (roots[rows, None] != roots[columns])).nonzero()
        if len(src):
            roots = smallest_connected(
                len(tile), roots[rows[src]], roots[columns[dst]]
            )[roots]
    return (
        tile.select(["key", "first_id"])
        .append_column("links", pa.array(link_counts))
        .append_column("partner", tile["first_id"].take(roots))
        .filter(link_counts > 0)
    )
