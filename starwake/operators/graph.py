"""Iterative algorithms on the bipartite graph of repositories and contributors.

Values propagate along repository-contributor edges, never between repository pairs, so the row count is linear
rather than quadratic in a contributor's degree. Iterations read materialized tables, which limits recomputation
after an executor failure.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from starwake.operators import skew
from starwake.operators.contributors import people
from starwake.sources import files, scratch
from starwake.sources.scratch import materialize

# Target number of edges per salt bucket (the ``lane`` column) for a repository or contributor.
LINKS_PER_LANE = 5_000
# Edge tables up to this many rows are broadcast. Larger ones are partitioned and cached.
MAX_BROADCAST_LINKS = 100_000
# Each task adds driver overhead in every iteration, so keep the partition count of the cached edges low.
LINKS_PER_PARTITION = 1_000_000


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast.

    Otherwise Spark would broadcast a node table based on its compressed size before replication across salt
    buckets, and collect it to the driver again for every join.
    """
    return rows.hint("merge")


def known_links(repositories: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return the materialized ``(repo_id, username)`` edges for people in stored repositories."""
    repo_ids = force_shuffle_join(repositories.select("repo_id"))
    # Materialize first, or Spark would push the join below the deduplication and shuffle every day's rows.
    links = materialize(people(contributors))
    return materialize(
        skew.salted_join(links, repo_ids, ["repo_id"], "username", "left_semi")
    )


def with_degrees(links: DataFrame, min_reach: int = 1) -> DataFrame:
    """Add the contributor degree (``reach``) and repository degree (``team_size``) to materialized edges.

    Contributors below ``min_reach`` are filtered out before ``team_size`` is computed.
    """
    with_reach = skew.with_group_stats(
        force_shuffle_join(links), ["username"], "repo_id", reach=F.count("*")
    )
    filtered = materialize(with_reach.filter(col("reach") >= min_reach))
    return materialize(
        skew.with_group_stats(
            force_shuffle_join(filtered),
            ["repo_id"],
            "username",
            team_size=F.count("*"),
        )
    )


@dataclass(frozen=True)
class PartitionedGraph:
    """Graph edges, partitioned once per direction so that an iteration shuffles only per-node values.

    ``lanes`` holds the number of salt buckets for a node's edges, and the node's row is replicated to each
    bucket. After a step, ``lanes`` holds the bucket count of the destination node.
    """

    by_repository: DataFrame
    by_person: DataFrame
    link_count: int

    @property
    def is_small(self) -> bool:
        return self.link_count <= MAX_BROADCAST_LINKS

    def for_join(self, nodes: DataFrame) -> DataFrame:
        """Prepare node rows for a join inside an iteration, allowing a broadcast only for small graphs."""
        return nodes if self.is_small else force_shuffle_join(nodes)

    def to_people(self, repositories: DataFrame) -> DataFrame:
        return self._step(repositories, self.by_repository, "repo_id")

    def to_repositories(self, contributors: DataFrame) -> DataFrame:
        return self._step(contributors, self.by_person, "username")

    def repositories(self, *columns: str) -> DataFrame:
        """Return each repository in the graph with its ``lanes`` and the given repository-level edge columns."""
        return self.by_person.select("repo_id", "lanes", *columns).distinct()

    def _step(self, nodes: DataFrame, links: DataFrame, key: str) -> DataFrame:
        salted_nodes = nodes.selectExpr(
            "* EXCEPT (lanes)", "explode(sequence(0, lanes - 1)) AS lane"
        )
        return salted_nodes.join(
            broadcast(links) if self.is_small else force_shuffle_join(links),
            [key, "lane"],
        )


@contextmanager
def routes_over(links: DataFrame) -> Iterator[PartitionedGraph]:
    """Yield a ``PartitionedGraph`` from materialized edges with degree columns, unpersisting its caches on exit."""
    link_count = links.count()
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(link_count / LINKS_PER_PARTITION),
    )

    def partition_edges(
        key: str, degree: str, dst_key: str, dst_degree: str
    ) -> DataFrame:
        salt = pmod(xxhash64(dst_key), ceil(col(degree) / LINKS_PER_LANE))
        salted_edges = links.withColumns(
            {"lane": salt, "lanes": ceil(col(dst_degree) / LINKS_PER_LANE)}
        )
        if link_count <= MAX_BROADCAST_LINKS:
            return salted_edges
        cached = (
            salted_edges.repartition(num_partitions, key, "lane")
            .sortWithinPartitions(key, "lane")
            .persist()
        )
        # The planner only uses a cache's partitioning and sort order once the cache is populated.
        cached.count()
        return cached

    graph = PartitionedGraph(
        partition_edges("repo_id", "team_size", "username", "reach"),
        partition_edges("username", "reach", "repo_id", "team_size"),
        link_count,
    )
    try:
        yield graph
    finally:
        graph.by_repository.unpersist()
        graph.by_person.unpersist()


def breadth_first_search(graph: PartitionedGraph, sources: DataFrame) -> DataFrame:
    """Return each reachable non-source repository with its ``hops`` and ``nearest_source_id`` (lowest on ties)."""
    spark = sources.sparkSession
    levels_dir = scratch.create_scratch_folder(spark, "levels")
    nearest_source = F.min("nearest_source_id").alias("nearest_source_id")
    frontier = previous_frontier = materialize(
        graph.repositories().join(sources, "repo_id")
    )
    for hops in count(1):
        contributors = (
            graph.to_people(frontier).groupBy("username", "lanes").agg(nearest_source)
        )
        neighbours = (
            graph.to_repositories(contributors)
            .groupBy("repo_id", "lanes")
            .agg(nearest_source)
        )
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        unvisited = neighbours.join(
            frontier.unionByName(previous_frontier), "repo_id", "left_anti"
        )
        path = files.join(levels_dir, f"hops={hops}")
        unvisited.write.parquet(path)
        previous_frontier = frontier
        frontier = spark.read.schema(unvisited.schema).parquet(path)
        if frontier.isEmpty():
            break
    return spark.read.schema(
        "repo_id bigint, nearest_source_id bigint, hops int"
    ).parquet(levels_dir)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(high, low)`` edges until all other nodes in each component point to its minimum node.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). The number of iterations is
    polylogarithmic in the node count, regardless of the graph's diameter.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")
    edges = materialize(edges)
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        adjacency = skew.with_group_stats(
            _symmetrize_edges(edges), ["node"], "neighbour", lowest=F.min(neighbour)
        )
        large_star = adjacency.filter(neighbour > node).select(
            neighbour.alias("high"), least(node, min_neighbour).alias("low")
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        lower_adjacency = skew.with_group_stats(
            materialize(large_star.distinct()), ["high"], "low", lowest=F.min("low")
        )
        child = when(col("low") == min_neighbour, col("high")).otherwise(col("low"))
        edges = materialize(
            lower_adjacency.select(
                child.alias("high"), min_neighbour.alias("low")
            ).distinct()
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()
