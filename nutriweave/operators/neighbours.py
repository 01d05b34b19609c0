"""Approximate nearest neighbours by cosine similarity, with bounded error and work per task."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutriweave.operators.combine import join_aggregated, union_by_name
from nutriweave.operators.ranking import top_per_group
from nutriweave.runtime import (
    delete_materialized,
    materialize,
    materialize_and_measure,
    portable,
)

DEFAULT_TOLERANCE = 0.02
CELL_SIZE = 2_048

_MAX_PIVOTS = 1_000
_QUERIES_PER_GROUP = 2_048
# Negligible between distinct pivots, but large enough to break ties between identical ones.
_TIE_BREAK_EPSILON = 1e-9

# Takes the query points (`guests`), the candidate points (`hosts`) and their cosine similarity
# matrix, and returns the row and column indices of the selected pairs.
PairSelector = Callable[[pa.Table, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]


def nearest_neighbours(
    points: DataFrame,
    k: int,
    tolerance: float = DEFAULT_TOLERANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find `k` neighbours per point, as `neighbour`, exact cosine `similarity` and rank (`place`).

    `points` has two columns: a unique integer id and a non-zero array of doubles. At every rank,
    the similarity is at most `tolerance` below that of a brute-force search, for any input size.

    Cells with more than `cell_size` points are recursively split around randomly sampled pivots.
    Each point searches its own cell first. Those results give the radius within which another
    point could improve on them by more than the tolerance, and every cell within that radius is
    then searched.
    """
    indexed_points, pivots_by_level = _partition_into_cells(
        points.toDF("id", "vector")
        .withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr("id", "transform(vector, x -> x / norm) AS vector", "0L AS cell"),
        cell_size,
    )

    def search_cells(queries: DataFrame) -> DataFrame:
        pairs = _select_pairs_in_cells(
            queries, indexed_points, partial(_select_top_k, k=k + 1), ["id"]
        ).filter("id <> other")
        return pairs.selectExpr(
            "id", "other AS neighbour", "least(similarity, 1D) AS similarity"
        )

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        return top_per_group(pairs, "id", [F.desc("similarity"), "neighbour"], k)

    if not pivots_by_level:
        return keep_top_k(search_cells(indexed_points))
    local_neighbours = materialize(keep_top_k(search_cells(indexed_points)))
    min_similarity = F.coalesce(F.col("similarity") + tolerance, F.lit(-1.0))
    radius_queries = (
        indexed_points.join(
            local_neighbours.filter(local_neighbours.place == k), "id", "left"
        )
        .filter(min_similarity < 1)
        .withColumn("reach", F.sqrt(2 - 2 * min_similarity))
        .selectExpr("id", "vector", "reach", "cell AS home", "0L AS cell")
    )
    for pivots in pivots_by_level:
        radius_queries = materialize(
            _route_to_child_cells(radius_queries, pivots, _select_pivots_in_radius)
        )
    return keep_top_k(
        union_by_name(
            [
                local_neighbours.drop("place"),
                search_cells(radius_queries.filter("cell <> home")),
            ]
        )
    )


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to leaf cells and the pivots used for each level of splits."""
    indexed_points = materialize(points)
    pivots_by_level = []
    while True:
        oversized_cells, metrics = materialize_and_measure(
            indexed_points.groupBy("cell").count().filter(F.col("count") > cell_size),
            cells=F.count("*"),
        )
        if not metrics["cells"]:
            return indexed_points, pivots_by_level
        sample_hash = F.xxhash64(F.lit(len(pivots_by_level)), "id")
        sampled = top_per_group(
            indexed_points.join(oversized_cells, "cell"),
            "cell",
            [sample_hash, "id"],
            _MAX_PIVOTS,
        )
        pivots = sampled.filter(
            F.col("place") <= F.ceil(3 * F.col("count") / cell_size)
        )
        # Each pivot's id is also the id of its child cell.
        pivots_by_level.append(
            materialize(pivots.select(sample_hash.alias("id"), "vector", "cell"))
        )
        previous_points = indexed_points
        indexed_points = materialize(
            _route_to_child_cells(
                indexed_points, pivots_by_level[-1], _select_nearest_pivot
            )
        )
        delete_materialized(previous_points)


def _route_to_child_cells(
    queries: DataFrame, pivots: DataFrame, select_pairs: PairSelector
) -> DataFrame:
    """Route queries in split cells to the selected child cells, leaving the others unchanged."""
    routed = _select_pairs_in_cells(
        queries, pivots, select_pairs, queries.drop("cell").columns
    )
    leaf_queries = queries.join(pivots, "cell", "left_anti")
    return leaf_queries.unionByName(
        routed.withColumnRenamed("other", "cell").drop("similarity")
    )


def _select_pairs_in_cells(
    queries: DataFrame,
    hosts: DataFrame,
    select_pairs: PairSelector,
    passthrough_columns: list[str],
) -> DataFrame:
    """Select query-candidate pairs within each cell, returning the candidate id as `other`.

    Each cell's queries are salted into groups of bounded size, and its candidates (`hosts`) are
    replicated to every group.
    """
    num_groups = F.ceil(F.count("*") / _QUERIES_PER_GROUP).alias("groups")
    cells = materialize(
        queries.groupBy("cell").agg(num_groups).join(hosts, "cell", "left_semi")
    )
    salted_queries = queries.join(cells, "cell").withColumn(
        "part", F.pmod(F.xxhash64("id"), "groups")
    )
    # A cell's candidates may share one partition; repartition to parallelize their replication.
    candidates = hosts.repartition(
        hosts.sparkSession.sparkContext.defaultParallelism, "id"
    )
    replicated_candidates = join_aggregated(
        candidates, cells, "cell", "inner"
    ).selectExpr(
        "cell AS host_cell",
        "explode(sequence(0, groups - 1)) AS host_part",
        "id AS other",
        "vector AS other_vector",
    )
    schema = StructType(list(salted_queries.select(passthrough_columns).schema))
    schema.add("other", "long").add("similarity", "double")

    @portable
    def score_pairs(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        hosts = hosts.sort_by("other")
        query_indices = candidate_indices = np.empty(0, int)
        cosines = np.empty((0, 0))
        if len(guests):
            cosines = _to_matrix(guests["vector"]) @ _to_matrix(hosts["other_vector"]).T
            query_indices, candidate_indices = select_pairs(guests, hosts, cosines)
        return (
            guests.select(passthrough_columns)
            .take(query_indices)
            .append_column(
                "other", hosts["other"].take(candidate_indices).cast(pa.int64())
            )
            .append_column(
                "similarity", pa.array(cosines[query_indices, candidate_indices])
            )
        )

    cogrouped = salted_queries.groupBy("cell", "part").cogroup(
        replicated_candidates.groupBy("host_cell", "host_part")
    )
    return cogrouped.applyInArrow(score_pairs, schema)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _select_top_k(
    guests: pa.Table, hosts: pa.Table, cosines: np.ndarray, k: int
) -> tuple:
    k = min(k, len(hosts))
    return (
        np.repeat(np.arange(len(guests)), k),
        np.argpartition(cosines, -k)[:, -k:].ravel(),
    )


def _select_nearest_pivot(
    guests: pa.Table, pivots: pa.Table, cosines: np.ndarray
) -> tuple:
    """Select each query's nearest pivot, distributing duplicate vectors across tied pivots."""
    pair_seeds = np.add.outer(guests["id"].to_numpy(), pivots["other"].to_numpy())
    jitter = (pair_seeds * (pivots["other"].to_numpy() | 1)).view(np.uint64) / 2.0**64
    return np.arange(len(guests)), (cosines + _TIE_BREAK_EPSILON * jitter).argmax(
        axis=1
    )


def _select_pivots_in_radius(
    guests: pa.Table, pivots: pa.Table, cosines: np.ndarray
) -> tuple:
    """Select the pivots whose cell may contain a point within a query's search radius (`reach`).

    A cell lies entirely beyond the hyperplane midway between its pivot and the query's nearest
    pivot, which gives a lower bound on its distance from the query.
    """
    vectors = _to_matrix(pivots["other_vector"])
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * vectors @ vectors.T, 0) + _TIE_BREAK_EPSILON
    )[cosines.argmax(axis=1)]
    similarity_gaps = cosines.max(axis=1, keepdims=True) - cosines
    return (
        similarity_gaps
        <= guests["reach"].to_numpy()[:, None] * pivot_distances
        + 2 * _TIE_BREAK_EPSILON
    ).nonzero()
