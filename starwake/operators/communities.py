"""Repository community detection by optimising the bipartite modularity of Barber (2007).

Modularity compares the edges within a community with the number expected by chance for its size. Individual nodes
are reassigned by label propagation, alternating between contributors and repositories. This gets stuck in local
optima with small communities, so whole communities are then merged, as in Liu and Murata (2010).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    sort_array,
    struct,
)

from starwake.operators import graph, skew
from starwake.sources.scratch import materialize


def repository_communities(
    repositories: DataFrame, contributors: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return each repository's community id (the lowest ``repo_id`` in the community) and community size.

    Merging and label propagation alternate until the modularity of the repository projection improves by no more
    than ``tolerance``. A repository with no shared contributors forms a singleton community.
    """
    edges = graph.with_degrees(
        graph.known_links(repositories, contributors), min_reach=2
    )
    with graph.routes_over(edges) as routes:
        size_penalty = 1 / max(routes.link_count, 1)
        initial_labels = routes.repositories("team_size").selectExpr(
            "*", "repo_id AS label"
        )
        best_labels = materialize(
            initial_labels.withColumnRenamed("team_size", "degree")
        )
        # Skip the size penalty on the first pass so that labels can start to propagate.
        _, current_labels = _propagate_labels(routes, best_labels, 0.0)
        modularity = -math.inf
        while True:
            user_labels, repo_labels = _propagate_labels(
                routes, current_labels, size_penalty
            )
            prev_modularity, modularity = modularity, _modularity(routes, repo_labels)
            if modularity > prev_modularity:
                best_labels = repo_labels
            if modularity <= prev_modularity + tolerance:
                break
            merges = _find_best_merges(
                routes,
                _count_links_between_labels(routes, user_labels, repo_labels),
                size_penalty,
            )
            current_labels = materialize(
                _apply_merges(routes.for_join(repo_labels), merges)
            )

    label = coalesce("label", "repo_id").alias("label")
    assignments = repositories.join(
        routes.for_join(best_labels), "repo_id", "left"
    ).select("repo_id", label)
    stats = {"community_id": F.min("repo_id"), "community_repos": count("*")}
    return skew.with_group_stats(
        routes.for_join(assignments), ["label"], "repo_id", **stats
    ).drop("label")


def _propagate_labels(
    routes: graph.PartitionedGraph, repositories: DataFrame, size_penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each contributor, and then each repository, the highest-scoring label among its neighbours."""

    def with_label_volume(nodes: DataFrame, key: str) -> DataFrame:
        return skew.with_group_stats(
            routes.for_join(nodes), ["label"], key, volume=F.sum("degree")
        ).drop("degree")

    def select_labels(candidates: DataFrame, key: str, degree_column: str) -> DataFrame:
        score = col("count") - col("degree") * col("volume") * size_penalty
        return materialize(
            candidates.groupBy(
                key, "lanes", col(degree_column).alias("degree"), "label", "volume"
            )
            .count()
            .groupBy(key, "lanes", "degree")
            .agg(
                min_by("label", struct(-score, -col("volume"), "label")).alias("label")
            )
        )

    users = select_labels(
        routes.to_people(with_label_volume(repositories, "repo_id")),
        "username",
        "reach",
    )
    return users, select_labels(
        routes.to_repositories(with_label_volume(users, "username")),
        "repo_id",
        "team_size",
    )


def _count_links_between_labels(
    routes: graph.PartitionedGraph, users: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Count the edges (``links``) between each repository ``label`` and each contributor label (``other``)."""
    messages = routes.to_repositories(users.withColumnRenamed("label", "other"))
    repo_labels = routes.for_join(repositories.select("repo_id", "label"))
    labelled_edges = skew.salted_join(messages, repo_labels, ["repo_id"], "username")
    return labelled_edges.groupBy("label", "other").agg(count("*").alias("links"))


def _modularity(routes: graph.PartitionedGraph, repositories: DataFrame) -> float:
    """Compute the modularity of the graph's weighted projection onto repositories.

    A contributor to n repositories connects each pair with weight 1 / (n - 1). If m of them are in one community,
    that gives m * (m - 1) intra-community edges, so the pairs never need to be enumerated.
    """
    edges = col("count").cast("double")
    total_edges = max(routes.link_count, 1)
    memberships = (
        routes.to_people(repositories).groupBy("label", "username", "reach").count()
    )
    score = F.sum(edges * (edges - 1) / (col("reach") - 1)) / total_edges - F.pow(
        F.sum(edges) / total_edges, 2
    )
    community_scores = memberships.groupBy("label").agg(score.alias("surplus"))
    return round(community_scores.agg(F.sum("surplus")).first()[0] or 0.0, 9)


def _find_best_merges(
    routes: graph.PartitionedGraph, edge_counts: DataFrame, size_penalty: float
) -> DataFrame:
    """Map each ``label`` involved in a merge to its ``merged`` label.

    Two communities merge if each is the other's best match by modularity gain, and communities whose best match is
    either of them join the merge. This allows many merges per iteration without chaining distant communities.
    """
    label_edges = materialize(
        edge_counts.selectExpr(
            "stack(2, label, other, links, 0L, other, label, 0L, links) AS (label, other, sent, got)"
        )
        .groupBy("label", "other")
        .agg(F.sum("sent").alias("sent"), F.sum("got").alias("got"))
    )
    out_degree = F.sum("sent")
    in_degree = F.sum("got")
    degrees = skew.with_group_stats(
        routes.for_join(label_edges),
        ["label"],
        "other",
        all_sent=out_degree,
        all_got=in_degree,
    )
    degrees = skew.with_group_stats(
        routes.for_join(degrees),
        ["other"],
        "label",
        other_sent=in_degree,
        other_got=out_degree,
    )
    expected_edges = (
        expr("double(all_sent) * other_got + double(other_sent) * all_got")
        * size_penalty
    )
    best_matches = materialize(
        degrees.withColumn("gain", col("sent") + col("got") - expected_edges)
        .filter((col("label") != col("other")) & (col("gain") > 0))
        .groupBy("label")
        .agg(min_by("other", struct(-col("gain"), "other")).alias("other"))
    )
    mutual_matches = (
        best_matches.groupBy(sort_array(array("label", "other")).alias("couple"))
        .count()
        .filter(col("count") == 2)
        .select(explode("couple").alias("other"), array_min("couple").alias("merged"))
    )
    return skew.salted_join(
        routes.for_join(best_matches), mutual_matches, ["other"], "label"
    ).select("label", "merged")


def _apply_merges(repositories: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew.salted_join(repositories, merges, ["label"], "repo_id", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")
