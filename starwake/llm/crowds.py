"""Similarity edges for dense clusters: groups of similar vectors too large for explicit neighbour lists.

Each cluster (the ``crowd`` column) has three rings around its centroid, defined by the similarity threshold's angle:

- ``CORE``, up to half that angle. All pairs match by the triangle inequality, so they are counted without comparison;
- ``RIM``, up to that angle. Core and rim vectors are the cluster's members;
- ``FRINGE``, up to twice that angle. No vector beyond it can match a member.

Members are compared with rim and fringe vectors in tiles, and each tile emits one row per vector rather than per pair.
Every edge of a member is therefore counted exactly, while row and task sizes stay independent of cluster size.
"""

from collections.abc import Iterator
from itertools import permutations
from math import acos, ceil, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starwake.llm.frames import lookup_join
from starwake.llm.vectors import to_unit_matrix
from starwake.sources.scratch import materialize

CORE, RIM, FRINGE = range(3)
# The maximum sample size for estimating centroids, and the minimum matches in the sample to detect a cluster.
MAX_SAMPLE, SIGHTINGS = 8_192, 8
TILE_SIZE = 2_048

_LINKS_SCHEMA = "node long, others long, low long"
_ROUNDING_TOLERANCE = 1e-9
_NO_NODE = np.iinfo(np.int64).max


def split_dense_clusters(
    nodes_df: DataFrame, threshold: float, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes outside clusters of roughly ``crowd_size`` or more, and a summary of all cluster members' edges.

    ``nodes_df`` must be materialized, with a ``node``, a non-zero ``vector`` and its number of ``copies``. Each summary
    row holds a ``node``, a neighbour count including duplicates (``others``) and a reachable node (``low``).
    Counts are partial and must be summed per node. Clusters missed by sampling remain among the returned nodes.
    """
    centroids = _estimate_centroids(nodes_df, threshold, crowd_size)
    if not centroids:
        return nodes_df, nodes_df.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(
            0
        )
    assignments_df = materialize(
        _assign_rings(nodes_df, np.stack(centroids), threshold)
    )
    members_df = assignments_df.filter(col("ring") != FRINGE).select("node")
    unclustered_df = materialize(
        lookup_join(nodes_df, members_df, ["node"], "left_anti")
    )
    edge_summary_df = _core_links(assignments_df).unionByName(
        _tile_links(assignments_df, len(centroids[0]), threshold)
    )
    return unclustered_df, materialize(edge_summary_df)


def _estimate_centroids(
    nodes_df: DataFrame, threshold: float, crowd_size: int
) -> list[np.ndarray]:
    """Estimate unit-length cluster centroids from a sample. Their quality affects performance, not correctness."""
    num_nodes, dim = nodes_df.agg(count("*"), F.max(size("vector"))).first()
    if num_nodes < crowd_size:
        return []
    sample_df = nodes_df.orderBy(xxhash64("node")).limit(
        min(ceil(SIGHTINGS * num_nodes / crowd_size), MAX_SAMPLE)
    )
    unit_vectors = to_unit_matrix(sample_df.toArrow()["vector"], dim)
    centroids = []
    unassigned = np.ones(len(unit_vectors), bool)
    for index, vector in enumerate(unit_vectors):
        if (
            unassigned[index]
            and (
                is_neighbour := unassigned & (unit_vectors @ vector >= threshold)
            ).sum()
            >= SIGHTINGS
        ):
            vector_sum = unit_vectors[is_neighbour].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~is_neighbour & (unit_vectors @ centroids[-1] < threshold)
    return centroids


def _assign_rings(
    nodes_df: DataFrame, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Assign each node a ``ring`` in every nearby cluster, up to and including the first one it is a member of."""
    core_threshold = cos(acos(threshold) / 2) + _ROUNDING_TOLERANCE
    fringe_threshold = cos(2 * acos(threshold)) - _ROUNDING_TOLERANCE

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, TILE_SIZE)
            for batch in batches
            for start in range(0, len(batch), TILE_SIZE)
        ):
            cosines = to_unit_matrix(chunk["vector"], centroids.shape[1]) @ centroids.T
            is_member = cosines >= threshold
            row_idx, cluster_idx = np.nonzero(
                (cosines >= fringe_threshold) & (is_member.cumsum(axis=1) == is_member)
            )
            ring = np.select(
                [
                    cosines[row_idx, cluster_idx] >= core_threshold,
                    is_member[row_idx, cluster_idx],
                ],
                [CORE, RIM],
                FRINGE,
            )
            yield chunk.take(row_idx).append_column(
                "crowd", pa.array(cluster_idx)
            ).append_column("ring", pa.array(ring))

    null_long = lit(None).cast("long")
    return nodes_df.mapInArrow(
        assign_batches,
        nodes_df.withColumns({"crowd": null_long, "ring": null_long}).schema,
    )


def _core_links(assignments_df: DataFrame) -> DataFrame:
    core_df = assignments_df.filter(col("ring") == CORE)
    totals_df = core_df.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("low")
    )
    return _join_cluster_stats(core_df, totals_df).select(
        "node", (col("total") - col("copies")).alias("others"), "low"
    )


def _tile_links(assignments_df: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Hash each cluster's members into grid rows and its rim and fringe into grid columns, then compare per tile."""

    def compare_tile(members: pa.Table, candidates: pa.Table) -> pa.Table:
        adjacency = (
            to_unit_matrix(members["vector"], dim)
            @ to_unit_matrix(candidates["vector"], dim).T
            >= threshold
        )
        return _summarize_tile_links(members, candidates, adjacency)

    axis_filters = {"row": col("ring") != FRINGE, "column": col("ring") != CORE}
    block_counts = (
        F.ceil(count_if(condition) / TILE_SIZE).alias(f"{axis}s")
        for axis, condition in axis_filters.items()
    )
    grid_df = _join_cluster_stats(
        assignments_df,
        assignments_df.groupBy("crowd")
        .agg(*block_counts)
        .filter(least("rows", "columns") > 0),
    )
    members, candidates = (
        _replicate_to_grid(grid_df.filter(axis_filters[axis]), axis, other_axis)
        for axis, other_axis in permutations(axis_filters)
    )
    return members.cogroup(candidates).applyInArrow(compare_tile, _LINKS_SCHEMA)


def _replicate_to_grid(grid_df: DataFrame, axis: str, other_axis: str) -> GroupedData:
    """Hash each node to one block along ``axis`` and replicate it across all blocks along ``other_axis``."""
    bucketed_df = grid_df.withColumn(axis, pmod(xxhash64("node"), col(f"{axis}s")))
    replicated_df = bucketed_df.withColumn(
        other_axis, explode(sequence(lit(0), col(f"{other_axis}s") - 1))
    ).drop("rows", "columns")
    # Both sides of the cogroup derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    return replicated_df.toDF(*replicated_df.columns).groupBy("crowd", "row", "column")


def _join_cluster_stats(rows: DataFrame, cluster_stats_df: DataFrame) -> DataFrame:
    """Broadcast join the per-cluster statistics, which have at most ``MAX_SAMPLE / SIGHTINGS`` rows."""
    return rows.join(broadcast(cluster_stats_df), "crowd")


def _summarize_tile_links(
    members: pa.Table, candidates: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    left = members["node"].to_numpy()
    right = candidates["node"].to_numpy()
    # Rim-to-rim pairs appear in both orders, so count only the one with the smaller node on the left.
    adjacency &= (
        members["ring"].to_numpy()[:, None] < candidates["ring"].to_numpy()
    ) | (left[:, None] < right)
    neighbour_counts = np.concatenate(
        [
            np.einsum("ij,j->i", adjacency, candidates["copies"].to_numpy()),
            np.einsum("ij,i->j", adjacency, members["copies"].to_numpy()),
        ]
    )
    min_nodes = np.concatenate(_min_reachable_nodes(left, right, adjacency))
    return pa.table(
        {
            "node": np.concatenate([left, right]),
            "others": neighbour_counts,
            "low": min_nodes,
        }
    ).filter(neighbour_counts > 0)


def _min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use label propagation to find the smallest node reachable within a tile from each node on either side."""

    def propagate_min(
        labels: np.ndarray, neighbour_labels: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            labels,
            np.broadcast_to(neighbour_labels, mask.shape).min(
                axis=1, where=mask, initial=_NO_NODE
            ),
        )

    while True:
        right = propagate_min(right, left, adjacency.T)
        previous_left = left
        left = propagate_min(left, right, adjacency)
        if np.array_equal(previous_left, left):
            return left, right
