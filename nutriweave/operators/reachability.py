"""Reachability of target nodes in a directed graph, supporting arbitrary depth and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.operators.combine import (
    flag_key_match,
    join_aggregated,
    union_by_name,
    anti_join,
)
from nutriweave.runtime import delete_materialized, materialize, materialize_and_measure

_MAX_GROWTH_FACTOR = 2


def find_reachable_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Traverse the two-column `edges`, stopping at the nodes in the single-column `targets`.

    Returns one row per `node` that reaches a target, with the number of reachable `targets`. If
    there is exactly one, the row also contains that `target` and the minimum number of `hops`.

    Most nodes have a single successor and inherit the result of the first downstream target or
    fork (a node with multiple successors). Target sets are computed only for forks, which avoids
    replicating a set to the many nodes that may be upstream of one fork.
    """
    targets = targets.toDF("node")
    edges = anti_join(edges.toDF("node", "end").filter("node <> end"), targets, "node")
    forks = (
        edges.groupBy("node").agg(F.expr("min(end) < max(end) AS fork")).filter("fork")
    )
    edges = flag_key_match(edges.distinct(), forks, "node", "from_fork")
    edges = flag_key_match(
        edges, forks.select(forks.node.alias("end")), "end", "at_fork"
    )
    edges = materialize(flag_key_match(edges, targets.toDF("end"), "end", "at_target"))
    edges = edges.withColumn("hops", F.lit(1).cast("long"))

    linear_paths = _find_shortest_paths(
        edges.filter("NOT from_fork"), until="at_target OR at_fork"
    )
    fork_edges = edges.filter("from_fork")
    contracted_edges = union_by_name(
        [
            fork_edges.filter("at_target OR at_fork"),
            _extend_paths(fork_edges, linear_paths),
        ]
    )
    fork_targets = (
        _find_shortest_paths(contracted_edges, until="at_target")
        .groupBy("node")
        .agg(F.count("*"), F.min("end"), F.min("hops"))
        .toDF("node", "targets", "target", "hops")
    )
    direct_targets = linear_paths.filter("at_target").selectExpr(
        "node", "1L AS targets", "end AS target", "hops"
    )
    targets_via_fork = join_aggregated(
        linear_paths.filter("at_fork"),
        fork_targets.toDF("end", "targets", "target", "more"),
        "end",
        "inner",
    ).selectExpr("node", "targets", "target", "hops + more AS hops")
    return union_by_name([fork_targets, direct_targets, targets_via_fork]).selectExpr(
        "node",
        "targets",
        "if(targets = 1, target, NULL) AS target",
        "if(targets = 1, hops, NULL) AS hops",
    )


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path with every path in `suffixes` that starts at its end node."""
    prefixes = paths.selectExpr("node AS start", "end AS node", "hops AS earlier")
    return prefixes.join(suffixes, "node").selectExpr(
        "start AS node", "end", "earlier + hops AS hops", "at_target", "at_fork"
    )


def _find_shortest_paths(paths: DataFrame, until: str) -> DataFrame:
    """Extend paths until the SQL predicate `until` holds, and return the shortest completed paths.

    Each iteration doubles the path length with a self-join. In a dense graph this would approach
    all pairs of nodes, so once the number of open paths exceeds a growth limit, they are retained
    as is and joined only to completed paths. When an iteration completes no new or shorter path,
    the search has converged: the remaining open paths only follow cycles.
    """
    previous_totals = None
    max_open_paths = None
    use_doubling = True
    previous_paths = None
    while True:
        completed_paths = paths.filter(until)
        open_paths = paths.filter(f"NOT ({until})")
        retained_paths, suffixes = (
            (completed_paths, paths) if use_doubling else (paths, completed_paths)
        )
        paths, metrics = materialize_and_measure(
            union_by_name([retained_paths, _extend_paths(open_paths, suffixes)])
            .groupBy("node", "end", "at_target", "at_fork")
            .agg(F.min("hops").alias("hops")),
            open=F.expr(f"count_if(NOT ({until}))"),
            paths=F.expr(f"count_if({until})"),
            hops=F.expr(f"sum(if({until}, hops, 0))"),
        )
        if previous_paths is not None:
            delete_materialized(previous_paths)
        previous_paths = paths
        if metrics["open"] == 0 or previous_totals == (
            metrics["paths"],
            metrics["hops"],
        ):
            return paths.filter(until)
        previous_totals = metrics["paths"], metrics["hops"]
        max_open_paths = max_open_paths or _MAX_GROWTH_FACTOR * metrics["open"]
        use_doubling = metrics["open"] <= max_open_paths
