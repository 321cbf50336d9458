"""Detect near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

1. Deduplicate identical vectors into one node. Dense clusters (see ``crowds``) have too many links for a neighbour
   list, so their links are counted separately. Initialize all other lists from the leaves of random-projection trees.
2. In each iteration, sample each node's forward and reverse neighbours and score their neighbours as candidates.
3. Double a list's capacity when all its entries meet the threshold, so that a discovered link is never evicted.
4. When an iteration adds almost no links, estimate recall by comparing a sample of nodes against all nodes. If recall
   is too low, merge in neighbours from new trees and continue.
5. Report the edges that meet the similarity threshold as links.

A node is a graph vertex with a vector. Its neighbour list consists of the parallel arrays ``neighbours`` and
``cosines``, sorted by descending similarity.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, log2, pi
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_min,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from starwake.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    flatten_lists,
    positions_in_runs,
)
from starwake.llm.components import find_component_roots
from starwake.llm.crowds import split_dense_clusters
from starwake.llm.frames import lookup_join
from starwake.llm.vectors import finite_vectors, to_unit_matrix
from starwake.operators import ordering, skew
from starwake.sources.scratch import materialize

_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, cosines array<double>"


@dataclass(frozen=True)
class DescentConfig:
    """Cosine similarity threshold and search settings for NN-descent."""

    threshold: float = 0.95
    # Initial neighbour list capacity, and the number of neighbours' lists that a node explores per iteration.
    neighbours: int = 8
    explored: int = 3
    # Trees are added until a pair exactly at the threshold shares no leaf with probability at most ``seed_miss_rate``.
    leaf_size: int = 512
    seed_miss_rate: float = 0.01
    # Approximate cluster size at which links are counted instead of enumerated.
    crowd_size: int = 512
    # The search has converged when an iteration adds at most this fraction of the links.
    tolerance: float = 0.001
    # The recall sample grows by ``audit_size`` nodes at a time until ``audit_linked`` of them have a true link.
    audit_size: int = 1_024
    audit_linked: int = 100
    min_recall: float = 0.99
    max_iterations: int = 50
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.neighbours,
            self.explored,
            self.leaf_size - 1,
            self.audit_size,
            self.max_iterations,
        )
        fractions = (self.threshold, self.seed_miss_rate)
        if min(*sizes, self.crowd_size, self.audit_linked) < 1 or not all(
            0 < fraction < 1 for fraction in fractions
        ):
            raise ValueError(
                f"{self} needs positive sizes, and a threshold and a miss rate between 0 and 1."
            )

    def capacity(self, link_counts: np.ndarray) -> np.ndarray:
        """Return the neighbour list capacity for each link count, doubling until it exceeds the count."""
        doublings = np.ceil(np.log2(np.maximum((link_counts + 1) / self.neighbours, 1)))
        return self.neighbours * 2 ** doublings.astype(np.int64)


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    config: DescentConfig = DescentConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall`` for each input row.

    Cosine similarities use double precision, and pairs below the threshold are never linked. Rows with a null id have
    no links, nor do vectors that are null, empty, zero, or contain a null or non-finite element. Identical vectors are
    all linked to each other. Short vectors are zero-padded. Rows with the same id are represented by their smallest
    vector and get the same result. Other columns are ignored, and empty input yields empty output.

    Recall covers only the NN-descent search; links between identical vectors and those of dense cluster members are
    exact. Recall is null if the search had no links to find, which the audit verifies by comparing all pairs.
    """
    valid_df = finite_vectors(embeddings_df, id_column, vector_column).filter(
        exists("vector", lambda value: value != 0)
    )
    members_df = materialize(
        skew.with_group_stats(
            valid_df, ["vector"], "id", node=F.min("id"), copies=count("*")
        )
    )
    nodes_df = members_df.filter(col("id") == col("node")).select(
        "node", "vector", "copies"
    )
    sparse_nodes_df, dense_counts_df = split_dense_clusters(
        nodes_df, config.threshold, config.crowd_size
    )
    neighbours_df, recall = _NeighbourGraph(
        sparse_nodes_df.drop("copies"), config
    ).descend()

    links_df = neighbours_df.select(
        "node", F.slice("neighbours", 1, _link_count(config)).alias("linked")
    )
    # Symmetrize the edges so that a link counts for both endpoints, even if only one of them found it.
    edges_df = links_df.select("node", explode("linked").alias("other"))
    symmetric_edges_df = edges_df.select(
        stack(lit(2), "node", "other", "other", "node").alias("other", "node")
    ).distinct()
    sparse_counts_df = (
        symmetric_edges_df.join(nodes_df.drop("vector"), "node")
        .select("other", "copies")
        .toDF("node", "others")
    )
    totals_df = (
        sparse_counts_df.unionByName(dense_counts_df.drop("low"))
        .groupBy("node")
        .agg(F.sum("others").alias("others"))
    )
    star_edges_df = _build_star_edges(links_df).unionByName(
        dense_counts_df.select(col("node").alias("high"), "low")
    )
    node_stats_df = totals_df.join(
        find_component_roots(
            materialize(star_edges_df.filter("high > low").distinct())
        ),
        "node",
        "left",
    )
    results_df = lookup_join(
        members_df.drop("vector"), materialize(node_stats_df), ["node"], "left"
    )

    component_id = coalesce("root", "node", "id")
    ids_df = embeddings_df.select(col(id_column).cast("long").alias("id"))
    return skew.split_join(ids_df, results_df, ["id"], "left").select(
        col("id").alias(id_column),
        (coalesce(col("copies") - 1, lit(0)) + coalesce("others", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _link_count(config: DescentConfig) -> Column:
    """Count the leading entries of a neighbour list that meet the similarity threshold."""
    return size(F.filter("cosines", lambda cosine: cosine >= config.threshold))


def _build_star_edges(links_df: DataFrame) -> DataFrame:
    """Connect each node and its ``linked`` nodes to the smallest id among them, preserving connected components.

    The neighbour lists in a dense cluster share the same smallest id, so the cluster reduces to one edge per member.
    """
    neighbourhood = array_append("linked", col("node"))
    stars_df = links_df.select(
        array_min(neighbourhood).alias("low"), neighbourhood.alias("nodes")
    )
    return stars_df.select(explode("nodes").alias("high"), "low")


class _NeighbourGraph:
    """NN-descent search over a materialized DataFrame with ``node`` and ``vector`` columns."""

    def __init__(self, nodes_df: DataFrame, config: DescentConfig):
        self.nodes, self.descent = nodes_df, config
        self.size, dim = nodes_df.agg(count("*"), F.max(size("vector"))).first()
        self.width = dim or 1

    def descend(self) -> tuple[DataFrame, float | None]:
        """Run NN-descent and return the final materialized neighbour lists and their estimated recall."""
        config = self.descent
        neighbours_df = self.best_of(self.seed_lists(0))
        num_links = self.count_links(neighbours_df)
        for iteration in range(1, config.max_iterations + 1):
            neighbours_df = self.best_of(
                neighbours_df.unionByName(
                    self.scored(self.neighbours_of_neighbours(neighbours_df, iteration))
                )
            )
            prev_num_links = num_links
            num_links = self.count_links(neighbours_df)
            if num_links - prev_num_links <= config.tolerance * num_links:
                if (
                    recall := self.audit(neighbours_df, iteration)
                ) is None or recall >= config.min_recall:
                    break
                neighbours_df = self.best_of(
                    neighbours_df.unionByName(self.seed_lists(iteration))
                )
        else:
            recall = self.audit(neighbours_df, 0)
            warnings.warn(
                f"The descent didn't settle in {iteration} iterations; its recall is about {recall:.3f}."
            )
        return neighbours_df, recall

    def seed_lists(self, attempt: int) -> DataFrame:
        """Find each node's nearest neighbours within its leaf of each tree. Oversized leaves are split randomly."""
        config = self.descent
        dim = self.width
        planes = self.hyperplanes(attempt)

        @arrow_udf("array<long>")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            unit_vectors = to_unit_matrix(vectors, dim)
            leaf_ids = np.stack(
                [
                    (unit_vectors @ tree.T > 0) @ (1 << np.arange(len(tree)))
                    for tree in planes
                ],
                axis=1,
            )
            return to_list_array(leaf_ids.ravel(), np.full(len(leaf_ids), len(planes)))

        def find_nearest(leaf: pa.Table) -> pa.Table:
            return _nearest_in_leaf(
                leaf["node"].to_numpy(), to_unit_matrix(leaf["vector"], dim), config
            )

        assignments_df = self.nodes.select(
            "*", posexplode(assign_leaves("vector")).alias("tree", "leaf")
        )
        splits_df = assignments_df.groupBy("tree", "leaf").agg(
            F.ceil(count("*") / (2 * config.leaf_size)).alias("parts")
        )
        with_splits_df = lookup_join(
            assignments_df,
            materialize(splits_df.filter(col("parts") > 1)),
            ["tree", "leaf"],
            "left",
        )
        salt = pmod(xxhash64("node", "tree", lit(attempt)), coalesce("parts", lit(1)))
        return (
            with_splits_df.withColumn("part", salt)
            .groupBy("tree", "leaf", "part")
            .applyInArrow(find_nearest, _NEIGHBOUR_LIST_SCHEMA)
        )

    def hyperplanes(self, attempt: int) -> np.ndarray:
        """Generate one random hyperplane per tree and level. Each separates two vectors with probability angle / pi."""
        config = self.descent
        depth = max(1, ceil(log2(max(self.size, 1) / config.leaf_size)))
        same_leaf_probability = (1 - acos(config.threshold) / pi) ** depth
        num_trees = ceil(log(config.seed_miss_rate) / log(1 - same_leaf_probability))
        return np.random.default_rng([config.seed, attempt]).standard_normal(
            (num_trees, depth, self.width)
        )

    def neighbours_of_neighbours(
        self, neighbours_df: DataFrame, iteration: int
    ) -> DataFrame:
        """Generate new (``node``, ``candidate``) pairs from each node's sampled neighbours and their neighbours.

        A sampled neighbour (``guide``) contributes entries beyond the initial capacity only if linked to the node.
        """
        symmetric_edges = stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "guide"
        )
        is_link = (col("cosine") >= self.descent.threshold).alias("is_link")
        sampling_key = xxhash64("node", "neighbour", lit(iteration)).alias("draw")
        edges_df = (
            _explode_edges(neighbours_df)
            .select("*", is_link, sampling_key)
            .select(symmetric_edges, "is_link", "draw")
        )
        sampled_edges_df = ordering.top_n_per_group(
            edges_df, ["node"], [desc("is_link"), "draw"], self.descent.explored
        )
        second_hop_df = neighbours_df.select(
            col("node").alias("guide"), col("neighbours").alias("known")
        )
        candidates = when(col("is_link"), col("known")).otherwise(
            F.slice("known", 1, self.descent.neighbours)
        )
        candidate_lists = collect_list(array_append(candidates, col("guide")))
        candidates_df = (
            sampled_edges_df.join(second_hop_df, "guide")
            .groupBy("node")
            .agg(candidate_lists.alias("offers"))
        )
        new_candidate = explode(
            array_except(flatten("offers"), array_append("neighbours", col("node")))
        )
        return candidates_df.join(neighbours_df, "node").select(
            "node", new_candidate.alias("candidate")
        )

    def scored(self, pairs_df: DataFrame) -> DataFrame:
        """Score each (node, candidate) pair by cosine similarity and return it as a single-entry neighbour list."""
        dim = self.width

        @arrow_udf("double")
        def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum(
                    "ij,ij->i", to_unit_matrix(left, dim), to_unit_matrix(right, dim)
                )
            )

        candidate_vectors_df = self.nodes.select(
            col("node").alias("candidate"), col("vector").alias("other")
        )
        return (
            pairs_df.join(candidate_vectors_df, "candidate")
            .join(self.nodes, "node")
            .select(
                "node",
                array("candidate").alias("neighbours"),
                array(cosine_similarity("vector", "other")).alias("cosines"),
            )
        )

    def best_of(self, neighbours_df: DataFrame) -> DataFrame:
        """Merge each node's neighbour lists, keep the top distinct neighbours, and materialize the result."""
        config = self.descent

        @arrow_udf("struct<neighbours: array<long>, cosines: array<double>>")
        def select_top(neighbours: pa.Array, cosines: pa.Array) -> pa.Array:
            return _select_top_neighbours(neighbours, cosines, config)

        grouped_df = neighbours_df.groupBy("node").agg(
            collect_list(struct("neighbours", "cosines")).alias("lists")
        )
        top_neighbours = select_top(
            flatten("lists.neighbours"), flatten("lists.cosines")
        )
        return materialize(
            grouped_df.select("node", top_neighbours.alias("merged")).select(
                "node", "merged.*"
            )
        )

    def link_counts(self, neighbours_df: DataFrame) -> DataFrame:
        return neighbours_df.select("node", _link_count(self.descent).alias("found"))

    def count_links(self, neighbours_df: DataFrame) -> int:
        return self.link_counts(neighbours_df).agg(F.sum("found")).first()[0] or 0

    def audit(self, neighbours_df: DataFrame, sample_seed: int) -> float | None:
        """Estimate the mean per-node recall from a sample. Return None if the graph has no true links.

        The sample grows one bucket at a time until enough of its nodes have a link or it covers every node.
        """
        num_buckets = ceil(self.size / self.descent.audit_size)
        recalls = []
        for bucket in range(num_buckets):
            sample = self.nodes.filter(
                pmod(xxhash64("node", lit(sample_seed)), lit(num_buckets)) == bucket
            ).toArrow()
            if len(sample):
                counts_df = self.link_counts(neighbours_df).join(
                    broadcast(self.true_link_counts(sample)), "node"
                )
                recalls += [row.found / row.links for row in counts_df.collect()]
            if len(recalls) >= self.descent.audit_linked:
                break
        return fmean(recalls) if recalls else None

    def true_link_counts(self, sample: pa.Table) -> DataFrame:
        """Count the true ``links`` of each sampled ``node`` by brute-force search, omitting nodes with none."""
        dim = self.width
        threshold = self.descent.threshold
        sample_ids = sample["node"].to_numpy()
        unit_vectors = to_unit_matrix(sample["vector"], dim)

        def count_true_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(sample_ids), np.int64)
            for batch in batches:
                for chunk in (
                    batch.slice(start, 1_024) for start in range(0, len(batch), 1_024)
                ):
                    is_link = (
                        unit_vectors @ to_unit_matrix(chunk["vector"], dim).T
                        >= threshold
                    )
                    counts += (
                        is_link & (sample_ids[:, None] != chunk["node"].to_numpy())
                    ).sum(axis=1)
            yield pa.record_batch(
                {"node": sample_ids[counts > 0], "links": counts[counts > 0]}
            )

        partial_counts_df = self.nodes.mapInArrow(
            count_true_links, "node long, links long"
        )
        return partial_counts_df.groupBy("node").agg(F.sum("links").alias("links"))


def _explode_edges(neighbours_df: DataFrame) -> DataFrame:
    return neighbours_df.select(
        "node", inline(arrays_zip("neighbours", "cosines")).alias("neighbour", "cosine")
    )


def _nearest_in_leaf(
    node_ids: np.ndarray, unit_vectors: np.ndarray, config: DescentConfig
) -> pa.Table:
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    lengths = np.minimum(
        config.capacity((cosines >= config.threshold).sum(axis=1)), len(node_ids) - 1
    )
    cutoffs = np.sort(cosines, axis=1)[
        np.arange(len(node_ids)), -np.maximum(lengths, 1)
    ]
    is_selected = (cosines >= cutoffs[:, None]) & np.isfinite(cosines)
    lengths = is_selected.sum(axis=1)
    neighbours = to_list_array(
        np.broadcast_to(node_ids, is_selected.shape)[is_selected], lengths
    )
    return pa.table(
        {
            "node": node_ids,
            "neighbours": neighbours,
            "cosines": to_list_array(cosines[is_selected], lengths),
        }
    )


def _select_top_neighbours(
    neighbour_lists: pa.Array, cosine_lists: pa.Array, config: DescentConfig
) -> pa.StructArray:
    (neighbours, lengths), (cosines, _) = flatten_lists(neighbour_lists), flatten_lists(
        cosine_lists
    )
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    sorted_indices = np.lexsort((-cosines, neighbours, row_ids))
    is_duplicate = np.zeros(len(row_ids), bool)
    is_duplicate[1:] = (np.diff(row_ids) == 0) & (
        np.diff(neighbours[sorted_indices]) == 0
    )
    distinct_indices = sorted_indices[~is_duplicate]
    ranked_indices = distinct_indices[
        np.lexsort((-cosines[distinct_indices], row_ids[distinct_indices]))
    ]

    distinct_counts = np.bincount(row_ids[ranked_indices], minlength=len(lengths))
    link_counts = np.bincount(
        row_ids[ranked_indices][cosines[ranked_indices] >= config.threshold],
        minlength=len(lengths),
    )
    top_counts = np.minimum(distinct_counts, config.capacity(link_counts))
    top_indices = ranked_indices[
        positions_in_runs(distinct_counts) < np.repeat(top_counts, distinct_counts)
    ]
    arrays = [
        to_list_array(neighbours[top_indices], top_counts),
        to_list_array(cosines[top_indices], top_counts),
    ]
    return pa.StructArray.from_arrays(arrays, ["neighbours", "cosines"])
