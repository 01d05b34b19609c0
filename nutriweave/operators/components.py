"""Connected components of a graph with integer nodes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriweave.operators.combine import join_aggregated, union_by_name
from nutriweave.runtime import delete_materialized, materialize, portable

MAX_LINKS_IN_MEMORY = 2_000_000


def connected_components(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    links_in_memory: int = MAX_LINKS_IN_MEMORY,
) -> DataFrame:
    """Add `component` to `nodes`: the smallest node id reachable through the two-column `edges`.

    Links point from a larger node to a smaller parent. Each iteration merges links within
    partitions, before and after a shuffle by node, then applies pointer jumping. This at least
    halves every path, and the map-side merge avoids shuffling all the links of a high-degree node.
    """
    edge_cols = edges.columns
    links = edges.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("parent")
    )
    links = links.filter("node <> parent")
    merge = partial(portable(_merge_links), links_in_memory=links_in_memory)

    def merge_per_partition(df: DataFrame) -> DataFrame:
        # Sort the input so that task retries produce identical output.
        return df.sortWithinPartitions("node", "parent").mapInArrow(merge, df.schema)

    previous_links = None
    while True:
        links = materialize(
            merge_per_partition(merge_per_partition(links).repartition("node"))
        )
        if previous_links is not None:
            delete_materialized(previous_links)
        previous_links = links
        min_parents = links.groupBy("node").agg(F.min("parent"))
        if _all_point_to_roots(links):
            labelled_df = join_aggregated(
                nodes, min_parents.toDF(key, "component"), key
            )
            return labelled_df.withColumn("component", F.coalesce("component", key))
        ancestors = join_aggregated(
            links, min_parents.toDF("parent", "grandparent"), "parent"
        )
        links = ancestors.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _all_point_to_roots(links: DataFrame) -> bool:
    """Check convergence: after adding a self-link for each parent, no node may have two parents."""
    parents = union_by_name([links, links.selectExpr("parent AS node", "parent")])
    has_multiple_parents = F.min("parent") < F.max("parent")
    return (
        parents.groupBy("node")
        .agg(has_multiple_parents.alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _merge_links(
    batches: Iterable[pa.RecordBatch], links_in_memory: int
) -> Iterator[pa.RecordBatch]:
    """Merge links in chunks of bounded size.

    Consecutive chunks overlap by one link, so a node's parents stay connected when its links span
    a chunk boundary.
    """
    chunk, num_links = [], 0
    for batch in batches:
        chunk.append(batch)
        num_links += batch.num_rows
        if num_links >= links_in_memory:
            yield _link_to_min_node(chunk)
            chunk = [batch.slice(batch.num_rows - 1)]
            num_links = 0
    if num_links:
        yield _link_to_min_node(chunk)


def _link_to_min_node(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node in its component within the chunk."""
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    parents = ids[smallest_connected(len(ids), *np.split(indices, 2))]
    has_parent = ids != parents
    return pa.record_batch({"node": ids[has_parent], "parent": parents[has_parent]})


@portable
def smallest_connected(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `nodes - 1`."""
    root = np.arange(nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root
