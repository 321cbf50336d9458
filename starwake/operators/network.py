"""Graph metrics for repositories linked by shared contributors: connected components, distances and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, when

from starwake.functions.text import owner
from starwake.operators import graph, skew
from starwake.operators.contributors import people
from starwake.operators.snapshots import last_known
from starwake.sources.scratch import materialize

# PageRank iterations between materializations on a small graph. Large graphs materialize after every iteration,
# because each task sends the driver metrics for the entire plan since the last materialized table.
_ITERATIONS_PER_TABLE = 5


def repository_ecosystems(
    repositories: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Return each repository's connected component, with the component's repository and contributor counts.

    A component is identified by its lowest repository id. Linking each contributor's repositories to the one
    with the lowest id yields the same components as linking all pairs.
    """
    contributor_edges = graph.known_links(repositories, contributors)
    with_min_repo = skew.with_group_stats(
        contributor_edges, ["username"], "repo_id", low=F.min("repo_id")
    )
    edges = (
        with_min_repo.select(col("repo_id").alias("high"), "low")
        .filter(col("high") > col("low"))
        .distinct()
    )
    components = graph.connected_components(edges).toDF("repo_id", "ecosystem_id")
    user_counts = (
        contributor_edges.groupBy("username")
        .agg(F.min("repo_id").alias("repo_id"))
        .groupBy("repo_id")
        .count()
    )
    labeled_repos = materialize(
        repositories.join(components, "repo_id", "left")
        .join(user_counts, "repo_id", "left")
        .select(
            "repo_id",
            coalesce("ecosystem_id", "repo_id").alias("ecosystem_id"),
            "count",
        )
    )
    return skew.with_group_stats(
        labeled_repos,
        ["ecosystem_id"],
        "repo_id",
        ecosystem_repos=count("*"),
        ecosystem_people=coalesce(F.sum("count"), lit(0)),
    ).drop("count")


def ecosystem_distance(repositories: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return each repository's distance, in shared-contributor hops, to the largest owner's nearest repository."""
    repo_owners = repositories.select("repo_id", owner().alias("owner"))
    largest_owner = (
        repo_owners.groupBy("owner")
        .count()
        .orderBy(desc("count"), "owner")
        .select("owner")
        .limit(1)
    )
    sources = materialize(
        repo_owners.filter(col("owner") == largest_owner.scalar()).select(
            "repo_id", col("repo_id").alias("nearest_source_id")
        )
    )
    shared_edges = graph.with_degrees(
        graph.known_links(repositories, contributors), min_reach=2
    )
    with graph.routes_over(shared_edges) as routes:
        reachable = graph.breadth_first_search(routes, sources)
    distances = reachable.unionByName(sources.withColumn("hops", lit(0)))
    return repositories.join(distances, "repo_id", "left").select(
        "repo_id", "hops", "nearest_source_id"
    )


def repository_influence(
    contributors: DataFrame,
    snapshots: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalized PageRank on the bipartite repository-contributor graph, with restarts weighted by stars."""
    edges = _build_weighted_edges(
        graph.with_degrees(materialize(people(contributors))), snapshots
    )
    incoming_rank = F.sum(col("received") / col("reach"))
    with graph.routes_over(edges) as routes:
        ranks = routes.repositories("team_size", "weight").withColumnRenamed(
            "weight", "influence"
        )
        for remaining in reversed(range(iterations)):
            contributor_ranks = (
                routes.to_people(ranks.select("repo_id", "lanes", "influence"))
                .groupBy("username", "lanes")
                .agg(
                    F.sum(col("influence") * col("persons") / col("team_size")).alias(
                        "received"
                    )
                )
            )
            ranks = (
                routes.to_repositories(contributor_ranks)
                .groupBy("repo_id", "lanes", "team_size")
                .agg(
                    (incoming_rank * damping + F.max("weight") * (1 - damping)).alias(
                        "influence"
                    )
                )
            )
            if remaining % _ITERATIONS_PER_TABLE == 0 or not routes.is_small:
                ranks = materialize(ranks)
    return ranks.select("repo_id", col("team_size").alias("people"), "influence")


def _build_weighted_edges(edges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return edges with their repository's restart ``weight`` and the number of ``persons`` each represents.

    Most contributors have a single repository, so all their rank flows back to it. Their edges are collapsed
    into one per repository.
    """
    collapsed_edges = materialize(
        edges.groupBy(
            "repo_id",
            "team_size",
            "reach",
            when(col("reach") > 1, col("username")).alias("own"),
        )
        .agg(F.min("username").alias("username"), count("*").alias("persons"))
        .drop("own")
    )
    smoothed_stars = materialize(
        collapsed_edges.select("repo_id")
        .distinct()
        .join(
            graph.force_shuffle_join(last_known(snapshots, "stars")), "repo_id", "left"
        )
        .select(
            "repo_id", (greatest("stars", lit(0)).cast("long") + 1).alias("standing")
        )
    )
    weight = col("standing") / smoothed_stars.agg(F.sum("standing")).scalar()
    weights = smoothed_stars.select("repo_id", weight.alias("weight"))
    return materialize(
        skew.salted_join(
            collapsed_edges, graph.force_shuffle_join(weights), ["repo_id"], "username"
        )
    )
