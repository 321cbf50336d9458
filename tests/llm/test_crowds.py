"""Test dense clusters of synthetic vectors against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starwake.llm import crowds
from starwake.llm.neighbour_descent import DescentConfig, near_duplicate_vectors
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    embeddings,
    find_connected_components,
    with_conflicting_columns,
)

VECTOR_DIM = 24


def generate_vector_cluster(
    degrees: float, noise: float, count: int, seed: int
) -> np.ndarray:
    """Generate vectors with Gaussian noise around a unit vector in the plane of the first two dimensions."""
    centroid = np.pad(
        [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], (0, VECTOR_DIM - 2)
    )
    return centroid + np.random.default_rng(seed).normal(
        0, noise / VECTOR_DIM**0.5, (count, VECTOR_DIM)
    )


def make_nodes_df(spark, vectors: np.ndarray):
    nodes_df = embeddings(spark, list(enumerate(vectors.tolist()))).toDF(
        "node", "vector"
    )
    return materialize(nodes_df.withColumn("copies", lit(1).cast("long")))


def test_dense_sparse_and_adjacent_clusters_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SIZE", 64)
    chain = [
        generate_vector_cluster(degrees, 0, 1, 0) for degrees in range(-15, -90, -15)
    ]
    clusters = [
        generate_vector_cluster(0, 0.05, 300, 1),
        generate_vector_cluster(22, 0.2, 300, 2),
        generate_vector_cluster(120, 0.24, 200, 3),
        generate_vector_cluster(0, 9, 100, 4),
    ]
    distinct_vectors = np.vstack(clusters + chain)
    vectors = np.random.default_rng(5).permutation(
        np.vstack([distinct_vectors, distinct_vectors[::7]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    unclustered_df, _ = crowds.split_dense_clusters(
        make_nodes_df(spark, distinct_vectors), 0.95, 32
    )
    assert 100 < unclustered_df.count() < 150
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist()))),
        DescentConfig(crowd_size=32),
    )
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result_df.collect()
    } == {
        node: (degree, components[node])
        for node, degree in enumerate(adjacency.sum(axis=1))
    }


def test_edge_row_count_is_linear_in_cluster_size(spark):
    cluster_size = 30_000
    vectors = np.vstack(
        [
            generate_vector_cluster(15, 0, 1, 0),
            generate_vector_cluster(0, 0.02, cluster_size, 1),
        ]
    )
    unclustered_df, edges_df = crowds.split_dense_clusters(
        make_nodes_df(spark, vectors), 0.95, 512
    )
    assert unclustered_df.isEmpty()
    assert edges_df.count() < 3 * cluster_size
    node_degrees_df = edges_df.groupBy("node").agg(F.sum("others").alias("others"))
    assert node_degrees_df.groupBy("others").count().collect() == [
        (cluster_size, cluster_size + 1)
    ]


def test_single_cluster_forms_one_component(spark):
    rows = [
        *enumerate(generate_vector_cluster(0, 0.02, 2_000, 1).tolist(), 5),
        (1, None),
    ]
    result_df = (
        near_duplicate_vectors(embeddings(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert sorted(result_df.collect()) == [(1, 0, 1), (5, 1_999, 2_000)]


def test_handles_edge_case_rows_in_and_near_cluster(spark):
    members = [
        *enumerate(generate_vector_cluster(0, 0.01, 40, 1).tolist()),
        (40, [1e300]),
        (41, [1e-300, 0.0]),
        (42, [1e300]),
    ]
    border_row, two_hop_row = (
        (node, generate_vector_cluster(degrees, 0, 1, 0)[0].tolist())
        for node, degrees in ((43, 15), (44, 30))
    )
    invalid_rows = [
        (45, [0.0]),
        (46, [1.0, None]),
        (47, [1.0, float("nan")]),
        (None, [1.0]),
    ]
    input_df = embeddings(
        spark, [*members, border_row, border_row, two_hop_row, *invalid_rows]
    )
    result_df = near_duplicate_vectors(
        with_conflicting_columns(input_df, "crowd", "ring", "copies"),
        DescentConfig(crowd_size=8),
    )
    assert Counter(row[:3] for row in result_df.collect()) == {
        **{(node, 43, 0): 1 for node, _ in members},
        (43, 44, 0): 2,
        (44, 1, 0): 1,
        **{(node, 0, node): 1 for node, _ in invalid_rows},
    }


def test_tiles_with_an_empty_side_add_no_edges(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SIZE", 1)
    vectors = np.vstack(
        [
            generate_vector_cluster(0, 0.01, 12, 1),
            generate_vector_cluster(16, 0.01, 4, 2),
        ]
    )
    _, edges_df = crowds.split_dense_clusters(make_nodes_df(spark, vectors), 0.95, 8)
    assert dict(edges_df.groupBy("node").sum("others").collect()) == dict.fromkeys(
        range(16), 15
    )
