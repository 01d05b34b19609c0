import numpy as np
import pytest
from pyspark.sql import functions as F

from nutriweave.llm import embeddings
from nutriweave.llm.embeddings import group_similar_vectors, quantise_vector
from nutriweave.llm.queries import duplicate_embeddings
from tests.llm.support import reference_components, with_extra_columns
from tests.support.tables import assert_rows, make_df, read_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def clustered_vectors():
    """Generate clusters around 0.95 cosine similarity, an arc chain, duplicates and singletons."""
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(4, 32)), [3, 20, 60, 200], axis=0)
    angles = np.arange(12) * 0.3
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    noisy = centroids + rng.normal(scale=0.24, size=centroids.shape)
    vectors = np.vstack(
        [noisy, noisy[:30], noisy[:5] * 1000, arc, rng.normal(size=(100, 32))]
    )
    return rng.permutation(vectors).astype(np.float32).astype(float)


def reference_groups(vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    ]


@pytest.mark.parametrize("block_size", [40, 4096])
def test_similarity_groups_match_brute_force(spark, block_size):
    vectors = clustered_vectors()
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        group_similar_vectors(df, block_size=block_size), reference_groups(vectors)
    )


@pytest.mark.parametrize("threshold", [0.95, -0.2])
def test_finds_similar_pairs_across_strip_boundaries(spark, monkeypatch, threshold):
    monkeypatch.setattr(embeddings, "_VECTORS_PER_STRIP", 7)
    vectors = clustered_vectors()
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        group_similar_vectors(df, threshold), reference_groups(vectors, threshold)
    )


def test_duplicate_embeddings_matches_brute_force_on_sample_data(spark, corpus_dir):
    rows = sorted(read_table(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert_rows(duplicate_embeddings(spark, corpus_dir), reference_groups(vectors))


def test_quantisation_error_bound_holds_and_is_tight(spark):
    vectors = clustered_vectors()
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    quantised = [
        row[0] for row in df.select(quantise_vector(F.col("embedding"))).collect()
    ]
    dequantised = np.array([np.array(row.codes) * row.scale for row in quantised])
    error_factors = 1 + np.array([row.error for row in quantised])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    bounds = np.outer(error_factors, error_factors) - 1
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= bounds + 1e-12
    ).all()
    assert bounds.max() < 0.03


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    rows += [
        (4, [1e300, 1e300]),
        (6, [1e-300, 1e-300]),
        (7, [1.0, 1.0, 0.0]),
        (8, [-1.0, -1.0]),
    ]
    rows += [(10, [1.0] * 5000), (11, [1.0] * 4999 + [0.0])]
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None, 7, 8)]
    expected += [(4, 3, 4, True), (5, 3, 4, False), (5, 3, 4, False), (6, 3, 4, False)]
    expected += [(10, 1, 10, True), (11, 1, 10, False)]
    assert_rows(
        group_similar_vectors(with_extra_columns(df, "vector", "kept")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
