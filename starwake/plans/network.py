"""Queries on the graph of repositories linked by shared contributors. Bot accounts are excluded."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import communities, network, similarity
from starwake.plans import sql_parts as sql
from starwake.sources.tables import Tables

_OVERLAPS_CTE = f"""{sql.PEOPLE_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS size FROM people),
team_overlaps AS (
    SELECT a.repo_id, b.repo_id AS other_id, least(a.size, b.size) AS smaller_size, count(*) AS shared_people,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (username) WHERE a.repo_id <> b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.size, b.size
)"""

_LINKS_CTE = f"""{sql.PEOPLE_CTE},
known AS (FROM people SEMI JOIN repositories USING (repo_id)),
links AS (SELECT DISTINCT a.repo_id, b.repo_id AS other_id FROM known a JOIN known b USING (username))"""


def related_repositories(spark: SparkSession, location: str) -> DataFrame:
    """Return each repository's top five related repositories by Jaccard similarity of their contributors."""
    return similarity.related_repositories(Tables(spark, location).contributors)


RELATED_REPOSITORIES_SQL = f"""
WITH {_OVERLAPS_CTE}
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY jaccard DESC, shared_people DESC, other_id)::INT AS position,
       other_id AS related_repo_id, shared_people, jaccard
FROM team_overlaps QUALIFY position <= 5
"""


def approx_similar_repositories(spark: SparkSession, location: str) -> DataFrame:
    """Find repository pairs with near-identical contributors, such as forks and mirrors that would count twice."""
    return similarity.similar_repositories(Tables(spark, location).contributors)


APPROX_SIMILAR_REPOSITORIES_SQL = f"""
WITH {_OVERLAPS_CTE}
SELECT repo_id AS repo_id_a, other_id AS repo_id_b, shared_people, jaccard
FROM team_overlaps WHERE repo_id < other_id AND smaller_size >= 3 AND jaccard >= 0.7
"""


def repository_ecosystems(spark: SparkSession, location: str) -> DataFrame:
    """Group repositories into ecosystems, the connected components of the shared-contributor graph."""
    tables = Tables(spark, location)
    return network.repository_ecosystems(tables.repositories, tables.contributors)


REPOSITORY_ECOSYSTEMS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reachable(repo_id, root) AS (
    SELECT repo_id, repo_id FROM repositories
    UNION SELECT other_id, root FROM reachable JOIN links USING (repo_id) WHERE other_id > root
),
placed AS (SELECT repo_id, min(root) AS ecosystem_id FROM reachable GROUP BY repo_id),
sizes AS (
    SELECT ecosystem_id, count(DISTINCT repo_id) AS ecosystem_repos, count(DISTINCT username) AS ecosystem_people
    FROM placed LEFT JOIN known USING (repo_id) GROUP BY ecosystem_id
)
SELECT * FROM placed JOIN sizes USING (ecosystem_id)
"""


def ecosystem_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each repository's distance, in shared-contributor hops, from the largest owner's repositories."""
    tables = Tables(spark, location)
    return network.ecosystem_distance(tables.repositories, tables.contributors)


def repository_influence(spark: SparkSession, location: str) -> DataFrame:
    """Rank repositories by proximity to highly starred ones in the shared-contributor graph."""
    tables = Tables(spark, location)
    return network.repository_influence(tables.contributors, tables.snapshots)


def repository_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect densely connected communities of repositories, which are finer-grained than ecosystems."""
    tables = Tables(spark, location)
    return communities.repository_communities(tables.repositories, tables.contributors)
