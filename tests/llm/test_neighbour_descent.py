import numpy as np
import pytest

from starwake.llm.neighbour_descent import (
    DescentConfig,
    _NeighbourGraph,
    near_duplicate_vectors,
)
from tests.llm.corpus import (
    embeddings,
    find_connected_components,
    with_conflicting_columns,
)

NAN, INF = float("nan"), float("inf")


def test_edges_match_brute_force_when_clusters_exceed_neighbour_and_leaf_sizes(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((120, 16))
    vectors = np.concatenate(
        [centroids, centroids[:20], np.repeat(centroids[:1], 70, axis=0)]
    )
    vectors = rng.permutation(vectors + 0.05 * rng.standard_normal(vectors.shape))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    input_df = embeddings(spark, list(enumerate(vectors.tolist())))
    results = near_duplicate_vectors(
        input_df, DescentConfig(neighbours=4, explored=8, leaf_size=8)
    ).collect()
    assert sorted(map(tuple, results)) == [
        (n, adjacency[n].sum(), components[n], n == components[n], 1.0)
        for n in range(len(unit_vectors))
    ]


def test_audit_reports_low_recall_when_descent_does_not_converge(spark):
    vectors = 1 + 0.01 * np.random.default_rng(1).standard_normal((150, 8))
    low_recall_config = DescentConfig(
        neighbours=2, explored=1, leaf_size=2, seed_miss_rate=0.9, max_iterations=1
    )
    with pytest.warns(UserWarning, match="didn't settle"):
        result_df = near_duplicate_vectors(
            embeddings(spark, list(enumerate(vectors.tolist()))), low_recall_config
        )
    assert 0 < result_df.first().audited_recall < 0.5


def test_audit_expands_sample_when_edges_are_sparse(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 32))
    vectors[[1, 3]] = vectors[[0, 2]] + 0.01
    nodes_df = embeddings(spark, list(enumerate(vectors.tolist()))).toDF(
        "node", "vector"
    )
    partial_graph_df = nodes_df.selectExpr(
        "node", "array(node ^ 1) AS neighbours", "array(double(node < 2)) AS cosines"
    )
    assert (
        _NeighbourGraph(nodes_df, DescentConfig(audit_size=50)).audit(
            partial_graph_df, 0
        )
        == 0.5
    )


def test_recall_is_null_without_edges(spark):
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(np.eye(4).tolist())))
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert sorted(map(tuple, result_df.collect())) == [
        (n, 0, n, True, None) for n in range(4)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 0.0],
        [INF, 0.0],
        [0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((10 + n, [1.0, 0.0]) for n in range(3)),
        (13, [1e300]),
        (14, [0.96, 0.28]),
        (15, [0.94, -0.35]),
        *[(16, [0.0, 1e-300])] * 2,
        (None, [1.0, 0.0]),
    ]
    results = near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows), "node", "kept")
    ).collect()
    assert sorted(
        (row[:4] for row in results), key=lambda row: -1 if row[0] is None else row[0]
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((n, 4, 10, n == 10) for n in range(10, 15)),
        (15, 0, 15, True),
        *[(16, 0, 16, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).count() == 0


def test_neighbour_list_capacity_doubles_when_full():
    assert DescentConfig(neighbours=8).capacity(
        np.array([0, 7, 8, 15, 16, 100])
    ).tolist() == [8, 8, 16, 16, 32, 128]
