"""Queries that rank repositories, languages and owners."""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs import publish
from starwake.operators import leaderboards, market, snapshots
from starwake.plans import sql_parts as sql
from starwake.sources import scratch
from starwake.sources.tables import Tables

_CURRENT_SNAPSHOTS_SQL = f"(FROM repo_snapshots JOIN repositories USING (repo_id) WHERE snapshot_date = {sql.LATEST_DATE_SUBQUERY})"


def latest_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return the snapshots for the latest date across the whole table."""
    return snapshots.latest_snapshots(Tables(spark, location).snapshots)


LATEST_SNAPSHOTS_SQL = (
    f"SELECT * FROM repo_snapshots WHERE snapshot_date = {sql.LATEST_DATE_SUBQUERY}"
)


def top_repos_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest date's leaderboard with contributor counts, sorted by adoption score descending."""
    tables = Tables(spark, location)
    return leaderboards.top_repos_summary(
        tables.snapshots, tables.repositories, tables.contributors
    )


TOP_REPOS_SUMMARY_SQL = (
    f"SELECT * FROM {sql.leaderboard('repositories', 'repo_snapshots', 'contributors')}"
)


def overview_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return the leaderboard's row count and maximum stars and forks, with formatted display labels."""
    return leaderboards.overview_kpis(top_repos_summary(spark, location))


OVERVIEW_KPIS_SQL = f"""
SELECT count(*) AS repos_tracked, max(stars) AS top_stars, max(forks) AS top_forks,
       format('{{:,}}', top_stars) AS top_stars_label, format('{{:,}}', top_forks) AS top_forks_label
FROM ({TOP_REPOS_SUMMARY_SQL})
"""


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Publish the dashboard's leaderboard, trends and experiment results, and return its KPIs."""
    return publish.refresh_dashboard(
        spark, location, scratch.create_scratch_folder(spark, "dashboard")
    ).headlines


DASHBOARD_REFRESH_SQL = f"""
SELECT * FROM ({OVERVIEW_KPIS_SQL}) POSITIONAL JOIN (
    SELECT count(*) AS trend_rows, count(DISTINCT full_name) AS selectable_names
    FROM repo_snapshots JOIN repositories USING (repo_id)
)
"""


def publish_daily_overviews(spark: SparkSession, location: str) -> DataFrame:
    """Publish the leaderboard (with top scores flagged) and KPIs as of each date, and return the KPIs."""
    return publish.publish_daily_overviews(
        spark, location, scratch.create_scratch_folder(spark, "overviews")
    )


PUBLISH_DAILY_OVERVIEWS_SQL = f"""
WITH boards AS (
    SELECT s.snapshot_date, full_name, language, stars, forks, open_issues, {sql.SCORE_EXPR} AS score,
           count(DISTINCT username) AS contributor_count
    FROM repo_snapshots s JOIN repositories USING (repo_id)
    LEFT JOIN contributors c ON c.repo_id = s.repo_id AND coalesce(c.snapshot_date, '-infinity') <= s.snapshot_date
    GROUP BY ALL
),
flagged AS (SELECT *, score = max(score) OVER (PARTITION BY snapshot_date) AS is_top FROM boards)
SELECT snapshot_date, count(full_name) AS repos_tracked, max(stars) AS top_stars, max(forks) AS top_forks,
       max(score)::DOUBLE AS top_score, count(*) FILTER (is_top) AS flagged_rows,
       min(full_name) FILTER (is_top) AS top_name, coalesce(sum(contributor_count), 0)::BIGINT AS contributor_total
FROM (SELECT DISTINCT snapshot_date FROM repo_snapshots) LEFT JOIN flagged USING (snapshot_date) GROUP BY ALL
"""


def top_score_flag(spark: SparkSession, location: str) -> DataFrame:
    """Number the latest date's repositories in display order and flag the top score, including ties."""
    tables = Tables(spark, location)
    return leaderboards.top_score_flag(tables.snapshots, tables.repositories)


TOP_SCORE_FLAG_SQL = f"""
SELECT repo_id, full_name, language, {sql.SCORE_EXPR}::DOUBLE AS penetration_score,
       row_number() OVER (ORDER BY {sql.SCORE_EXPR} DESC NULLS FIRST, full_name, repo_id) AS position,
       coalesce({sql.SCORE_EXPR} = max({sql.SCORE_EXPR}) OVER (), false) AS is_top
FROM {_CURRENT_SNAPSHOTS_SQL}
"""


def trending_repos(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten repositories by seven-day star gain for each date and language."""
    tables = Tables(spark, location)
    return leaderboards.trending_repos(tables.snapshots, tables.repositories)


TRENDING_REPOS_SQL = """
WITH gains AS (
    SELECT this.*, this.stars::BIGINT - earlier.stars AS stars_gained
    FROM repo_snapshots this
    JOIN repo_snapshots earlier ON earlier.repo_id = this.repo_id AND earlier.snapshot_date = this.snapshot_date - 7
)
SELECT snapshot_date, language,
       row_number() OVER (PARTITION BY snapshot_date, language ORDER BY stars_gained DESC, repo_id)::INT AS position,
       repo_id, full_name, stars, stars_gained
FROM gains JOIN repositories USING (repo_id) WHERE stars_gained > 0 QUALIFY position <= 10
"""


def leaderboard_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each repository's daily rank, week-over-week rank change and best rank to date."""
    tables = Tables(spark, location)
    return leaderboards.leaderboard_history(tables.snapshots, tables.repositories)


LEADERBOARD_HISTORY_SQL = f"""
WITH ranks AS (
    SELECT repo_id, snapshot_date, {sql.SCORE_EXPR}::DOUBLE AS penetration_score,
           rank() OVER (PARTITION BY snapshot_date ORDER BY {sql.SCORE_EXPR} DESC) AS score_rank
    FROM repo_snapshots JOIN repositories USING (repo_id) WHERE {sql.SCORE_EXPR} IS NOT NULL
)
SELECT this.*, earlier.score_rank - this.score_rank AS rank_change,
       min(this.score_rank) OVER (PARTITION BY this.repo_id ORDER BY this.snapshot_date) AS best_rank
FROM ranks this
LEFT JOIN ranks earlier ON earlier.repo_id = this.repo_id AND earlier.snapshot_date = this.snapshot_date - 7
"""


def latest_known_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    """Return a leaderboard that includes repositories missed by the last run, with their staleness in days."""
    tables = Tables(spark, location)
    return leaderboards.latest_known_leaderboard(tables.snapshots, tables.repositories)


LATEST_KNOWN_LEADERBOARD_SQL = f"""
WITH last_known AS (
    FROM repo_snapshots WHERE {sql.SCORE_EXPR} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_date DESC) = 1
)
SELECT repo_id, full_name, snapshot_date, stars, forks, ({sql.LATEST_DATE_SUBQUERY} - snapshot_date)::INT AS days_stale,
       {sql.SCORE_EXPR}::DOUBLE AS penetration_score,
       if(stars IS NULL, NULL, rank() OVER (ORDER BY {sql.SCORE_EXPR} DESC NULLS LAST)) AS score_rank
FROM repositories LEFT JOIN last_known USING (repo_id)
"""


def language_market_share(spark: SparkSession, location: str) -> DataFrame:
    """Compute each language's daily share of the total adoption score and its concentration across repositories."""
    tables = Tables(spark, location)
    return market.language_market_share(tables.snapshots, tables.repositories)


LANGUAGE_MARKET_SHARE_SQL = f"""
SELECT snapshot_date, language, count(*) AS repos, sum({sql.SCORE_EXPR})::DOUBLE AS total_score,
       total_score / nullif(sum(sum({sql.SCORE_EXPR})) OVER (PARTITION BY snapshot_date), 0) AS market_share,
       sum({sql.SCORE_EXPR} ^ 2) / nullif(total_score, 0) ^ 2 AS concentration
FROM repo_snapshots JOIN repositories USING (repo_id) WHERE {sql.SCORE_EXPR} IS NOT NULL
GROUP BY snapshot_date, language
"""


def owner_language_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate current stars, forks and distinct contributors by owner, by language, by both, and in total."""
    tables = Tables(spark, location)
    return market.owner_language_rollup(
        tables.snapshots, tables.repositories, tables.contributors
    )


OWNER_LANGUAGE_ROLLUP_SQL = f"""
SELECT ['owner_language', 'owner', 'language', 'total'][grouping(owner, language) + 1] AS grouping_level,
       owner, language, count(*) AS repos, sum(stars)::BIGINT AS stars, sum(forks)::BIGINT AS forks,
       len(list_distinct(flatten(list(coalesce(usernames, []))))) AS contributor_count
FROM (SELECT *, split_part(full_name, '/', 1) AS owner FROM {_CURRENT_SNAPSHOTS_SQL})
LEFT JOIN (SELECT repo_id, list(DISTINCT username) AS usernames FROM contributors GROUP BY ALL) USING (repo_id)
GROUP BY CUBE (owner, language) HAVING repos > 0
"""


def adoption_by_age(spark: SparkSession, location: str) -> DataFrame:
    """Compare each repository's stars with those of repositories with the same creation year and language."""
    tables = Tables(spark, location)
    return market.adoption_by_age(tables.snapshots, tables.repositories)


ADOPTION_BY_AGE_SQL = """
SELECT *, count(*) OVER cohort AS cohort_size, median(stars::DOUBLE) OVER cohort AS cohort_median,
       percent_rank() OVER (cohort ORDER BY stars) AS star_percentile
FROM (
    SELECT repo_id, year(created_at)::INT AS created_year, language, arg_max(stars, snapshot_date) AS stars
    FROM repositories JOIN repo_snapshots USING (repo_id)
    WHERE created_at IS NOT NULL AND stars IS NOT NULL GROUP BY ALL
)
WINDOW cohort AS (PARTITION BY created_year, language)
"""


def metric_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Compute correlations between stars, forks, open issues, watchers and contributor counts on the latest date."""
    tables = Tables(spark, location)
    return market.metric_correlations(tables.snapshots, tables.contributors)


METRIC_CORRELATIONS_SQL = f"""
WITH names AS (SELECT unnest(['contributor_count', 'forks', 'open_issues', 'stars', 'watchers']) AS metric),
readings AS (
    UNPIVOT (
        SELECT *, (
            SELECT count(DISTINCT username) FROM contributors WHERE contributors.repo_id = latest.repo_id
        ) AS contributor_count
        FROM ({LATEST_SNAPSHOTS_SQL}) latest
    ) ON contributor_count, forks, open_issues, stars, watchers INTO NAME metric VALUE reading
),
points AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.reading AS x, b.reading AS y,
           rank() OVER (pair ORDER BY a.reading) - rank() OVER (pair ORDER BY a.reading DESC) AS centred_rank_x,
           rank() OVER (pair ORDER BY b.reading) - rank() OVER (pair ORDER BY b.reading DESC) AS centred_rank_y
    FROM readings a JOIN readings b USING (repo_id) WINDOW pair AS (PARTITION BY a.metric, b.metric)
)
SELECT metric_a, metric_b, count(x) AS repos, round(nullif(corr(x, y), 'nan'), 6) AS pearson,
       round(nullif(corr(centred_rank_x, centred_rank_y), 'nan'), 6) AS spearman
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM names a JOIN names b ON a.metric < b.metric)
LEFT JOIN points USING (metric_a, metric_b) GROUP BY ALL
"""
