"""Compare the iterative graph and similarity operators with brute-force implementations."""

from collections import defaultdict, deque
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from nutriweave.operators.components import connected_components
from nutriweave.operators.neighbours import nearest_neighbours
from nutriweave.operators.reachability import find_reachable_targets
from nutriweave.operators.set_similarity import set_similarity_join
from tests.support.sessions import configured
from tests.support.tables import assert_rows, make_df, collect_tuples


def distances_from(start, successors, terminal_nodes=()) -> dict:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for successor in (
            () if node in terminal_nodes else successors[node] - distances.keys()
        ):
            distances[successor] = distances[node] + 1
            queue.append(successor)
    return distances


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    rng = Random(5)
    nodes = rng.sample(range(-2000, 2000), 1500)
    edges = list(zip(nodes[:500], nodes[1:500]))
    edges += [(max(nodes[500:1000]), node) for node in nodes[500:1000]]
    edges += [tuple(rng.choices(nodes[1000:], k=2)) for _ in range(200)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    small_tasks_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with configured(spark, small_tasks_conf):
        actual = connected_components(
            make_df(spark, "id long", [(node,) for node in nodes]),
            "id",
            make_df(spark, "a long, b long", [*edges, (nodes[0], None)]).repartition(4),
            links_in_memory=100,
        )
    assert_rows(
        actual, [(node, min(distances_from(node, adjacency))) for node in nodes]
    )


@pytest.mark.parametrize("random_links", [220, 450], ids=["sparse", "dense"])
def test_finds_reachable_targets_through_long_chains_branches_and_cycles(
    spark, random_links
):
    rng = Random(11)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(random_links)]
    edges += [(node, node + step) for node in range(3000, 3040) for step in (1, 2)] + [
        (3040, 9)
    ]
    edges += [(node, node + 1) for node in range(1000, 1100)] + [
        (1100, 0),
        (1050, 1080),
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2000), (2004, 2004)]
    targets = set(range(0, 150, 9))
    successors = defaultdict(set)
    expected = []
    for node, successor in edges:
        successors[node].add(successor)
    for node in set(successors) - targets:
        distances = distances_from(node, successors, targets)
        reached = [(target, distances[target]) for target in targets & distances.keys()]
        if reached:
            unique_target = reached[0] if len(reached) == 1 else (None, None)
            expected.append((node, len(reached), *unique_target))
    actual = find_reachable_targets(
        make_df(spark, "a long, b long", [*edges, *edges[:20], (1000, None)]),
        make_df(spark, "id long", [(target,) for target in [*targets, 0, None]]),
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("threshold", [0.35, 0.7, 1])
def test_set_similarity_join_finds_all_pairs_across_set_sizes(spark, threshold):
    rng = Random(2)
    vocabulary = [f"w{n}" for n in range(300)]
    base_sets = [
        rng.sample(vocabulary, n) for n in (0, 1, 2, 3, 5, 7, 10, 14, 23, 40, 90, 200)
    ]

    def make_variants() -> list[tuple[int, list[str]]]:
        sets = [
            {word for word in base_set if rng.random() < 0.88}
            | set(rng.sample(vocabulary, rng.randrange(2 + len(base_set) // 6)))
            for base_set in base_sets * 15
        ]
        return [(key, list(words)) for key, words in enumerate(sets)]

    left, right = make_variants(), make_variants()
    expected = [
        (left_id, right_id, float(jaccard))
        for left_id, a in left
        for right_id, b in right
        if a and (jaccard := Fraction(len({*a} & {*b}), len({*a, *b})))
        if jaccard >= Fraction(str(threshold))
    ]
    dfs = [
        make_df(spark, "id int, w array<string>", [*s, (-1, None)])
        for s in (left, right)
    ]
    assert len(expected) > 50
    assert_rows(set_similarity_join(*dfs, threshold), expected)


def test_neighbours_stay_within_tolerance_with_multiple_levels_and_duplicates(spark):
    rng = np.random.default_rng(1)
    centres = rng.gamma(0.3, size=(25, 12))
    points = centres[rng.integers(25, size=3000)] * rng.lognormal(
        0, 0.4, size=(3000, 12)
    )
    points[:1000] = points[0]
    df = make_df(
        spark, "id long, vector array<double>", list(enumerate(points.tolist()))
    )
    actual = np.array(
        sorted(collect_tuples(nearest_neighbours(df, 5, cell_size=48))), dtype=object
    )
    normalised = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = normalised @ normalised.T
    np.fill_diagonal(cosines, -1)
    ids = actual[:, 0].astype(int)
    neighbours = actual[:, 1].astype(int)
    similarity = actual[:, 2]
    assert ids.tolist() == np.repeat(np.arange(3000), 5).tolist()
    assert len(set(zip(ids, neighbours))) == len(ids)
    assert similarity.tolist() == pytest.approx(
        cosines[ids, neighbours].tolist(), abs=1e-12
    )
    similarity_error = np.sort(cosines)[:, -5:] - np.sort(
        similarity.astype(float).reshape(-1, 5)
    )
    assert similarity_error.max() <= 0.02
