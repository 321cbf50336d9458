"""Queries for repository contributor metrics."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import contributors
from starwake.plans import sql_parts as sql
from starwake.sources.tables import Tables


def contributor_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the distinct non-null usernames ever recorded for each repository, or 0 if there are none."""
    tables = Tables(spark, location)
    return contributors.with_contributor_count(
        tables.repositories.select("repo_id"), tables.contributors
    )


CONTRIBUTOR_COUNT_SQL = """
SELECT repo_id, count(DISTINCT username) AS contributor_count
FROM repositories LEFT JOIN contributors USING (repo_id) GROUP BY repo_id
"""


def contributor_growth(spark: SparkSession, location: str) -> DataFrame:
    """Count new contributors per repository and date, with a running total."""
    return contributors.contributor_growth(Tables(spark, location).contributors)


CONTRIBUTOR_GROWTH_SQL = """
SELECT *, sum(new_contributors) OVER (PARTITION BY repo_id ORDER BY snapshot_date)::BIGINT AS total_contributors
FROM (
    SELECT repo_id, snapshot_date, count(DISTINCT username) FILTER (is_first) AS new_contributors
    FROM (
        SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY repo_id, username) AS is_first
        FROM contributors WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
    ) GROUP BY ALL
)
"""


def top_contributors(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 most active contributors per repository, among all those ever recorded for it."""
    return contributors.top_contributors(Tables(spark, location).contributors)


TOP_CONTRIBUTORS_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE}
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, username)::INT AS position,
       username, contributions, snapshot_date AS last_seen
FROM increases WHERE is_latest QUALIFY position <= 50
"""


def contributor_activity(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate weekly contributions per repository, split between humans and bots."""
    return contributors.contributor_activity(Tables(spark, location).contributors)


CONTRIBUTOR_ACTIVITY_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE}
SELECT repo_id, date_trunc('week', snapshot_date)::DATE AS week_start,
       sum(if(is_bot, 0, increase))::BIGINT AS people_contributions,
       sum(if(is_bot, increase, 0))::BIGINT AS bot_contributions,
       count(DISTINCT username) FILTER (increase > 0 AND NOT is_bot) AS active_people
FROM increases GROUP BY ALL
"""


def contributor_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly retention for contributor cohorts, defined by the week they joined a repository."""
    return contributors.contributor_retention(Tables(spark, location).contributors)


CONTRIBUTOR_RETENTION_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE},
newcomer_rows AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY repo_id, username) AS joined_on,
           date_trunc('week', joined_on)::DATE AS cohort_week
    FROM increases QUALIFY NOT is_bot AND joined_on > min(snapshot_date) OVER (PARTITION BY repo_id)
),
weeks AS (
    SELECT cohort_week,
           unnest(generate_series(1, ((SELECT max(snapshot_date) FROM totals) - cohort_week) // 7)) AS weeks_since
    FROM (SELECT DISTINCT cohort_week FROM newcomer_rows)
)
SELECT cohort_week, weeks_since::INT AS weeks_since, count(DISTINCT (repo_id, username)) AS cohort_size,
       count(DISTINCT (repo_id, username))
           FILTER (increase > 0 AND (snapshot_date - cohort_week) // 7 = weeks_since) AS active,
       active / cohort_size AS retention
FROM weeks JOIN newcomer_rows USING (cohort_week) GROUP BY cohort_week, weeks_since
"""


def contributor_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Compute each repository's bus factor and its top contributor's share of contributions."""
    return contributors.contributor_concentration(Tables(spark, location).contributors)


CONTRIBUTOR_CONCENTRATION_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE},
shares AS (
    SELECT *, row_number() OVER by_work AS place, sum(contributions) OVER by_work AS so_far,
           sum(contributions) OVER (PARTITION BY repo_id) AS total
    FROM (FROM totals QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY repo_id))
    WHERE NOT is_bot AND contributions > 0
    WINDOW by_work AS (PARTITION BY repo_id ORDER BY contributions DESC, username)
)
SELECT repo_id, snapshot_date, count(*) AS people, max(total)::BIGINT AS total_contributions,
       arg_min(username, place) AS top_username, max(contributions / total) AS top_share,
       (min(place) FILTER (2 * so_far >= total))::INT AS bus_factor
FROM shares GROUP BY ALL
"""


def contributor_reach(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each contributor's repository and language counts, contributions and repository stars."""
    tables = Tables(spark, location)
    return contributors.contributor_reach(
        tables.contributors, tables.repositories, tables.snapshots
    )


CONTRIBUTOR_REACH_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE}
SELECT username, count(DISTINCT repo_id) AS repos, count(DISTINCT language) AS languages,
       (sum(contributions) FILTER (is_latest))::BIGINT AS total_contributions,
       first(repo_id ORDER BY contributions DESC, repo_id) FILTER (is_latest) AS main_repo_id,
       coalesce(sum(stars) FILTER (is_latest), 0)::BIGINT AS stars_reached,
       min(snapshot_date) AS first_seen, count(DISTINCT snapshot_date) AS days_seen
FROM increases
LEFT JOIN repositories USING (repo_id)
LEFT JOIN (SELECT repo_id, arg_max(stars, snapshot_date) AS stars FROM repo_snapshots GROUP BY ALL) USING (repo_id)
GROUP BY username
"""


def contributor_spells(spark: SparkSession, location: str) -> DataFrame:
    """Collapse daily contributor lists into contiguous periods (gaps and islands), marking dropouts and returns."""
    return contributors.contributor_spells(Tables(spark, location).contributors)


CONTRIBUTOR_SPELLS_SQL = """
WITH listings AS (
    SELECT *, dense_rank() OVER (PARTITION BY repo_id ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY repo_id, username ORDER BY snapshot_date) AS spell
    FROM (SELECT DISTINCT repo_id, username, snapshot_date FROM contributors)
    WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
),
spells AS (
    SELECT repo_id, username, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(*) AS dates_listed
    FROM listings WHERE username IS NOT NULL GROUP BY repo_id, username, spell
)
SELECT *, (
           SELECT min(snapshot_date) FROM listings
           WHERE listings.repo_id = spells.repo_id AND snapshot_date > last_date
       ) AS dropped_on,
       first_date > min(first_date) OVER (PARTITION BY repo_id, username) AS is_return
FROM spells
"""


def rolling_active_contributors(spark: SparkSession, location: str) -> DataFrame:
    """Count active human contributors per language over rolling 1-, 7- and 28-day windows."""
    tables = Tables(spark, location)
    return contributors.rolling_active_contributors(
        tables.contributors, tables.repositories
    )


ROLLING_ACTIVE_CONTRIBUTORS_SQL = f"""
WITH {sql.DAILY_TOTALS_CTE},
labelled AS (FROM increases JOIN repositories USING (repo_id) WHERE NOT is_bot)
SELECT day.language, day.snapshot_date,
       count(DISTINCT username) FILTER (day.snapshot_date = work.snapshot_date) AS active_1d,
       count(DISTINCT username) FILTER (day.snapshot_date - work.snapshot_date < 7) AS active_7d,
       count(DISTINCT username) AS active_28d
FROM (SELECT DISTINCT language, snapshot_date FROM labelled) day
LEFT JOIN (FROM labelled WHERE increase > 0) work
    ON work.language IS NOT DISTINCT FROM day.language AND day.snapshot_date - work.snapshot_date BETWEEN 0 AND 27
GROUP BY day.language, day.snapshot_date
"""
