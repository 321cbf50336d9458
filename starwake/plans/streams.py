"""Queries that backfill the streaming jobs from the stored tables.

Each query writes its input as files in several batches. The job stops after each batch and resumes from its
checkpoint for the next. The query returns the final state of the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs import setup
from starwake.plans import sql_parts as sql
from starwake.sources import scratch
from starwake.sources.tables import Tables
from starwake.streaming import ingest, monitoring, releases, snapshots
from starwake.streaming.replay import Feed, replay


def incremental_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Incrementally load responses into copies of the four tables, then count the rows per repository."""
    tables = Tables(spark, location)
    job = ingest.IncrementalIngest(
        setup.create_scratch_copy(tables),
        _create_scratch_folder(spark),
        tables.watchlist,
    )
    return replay(job, [Feed.of_responses(tables.responses)])


INCREMENTAL_INGEST_SQL = f"""
WITH {sql.LOADED_TABLES_CTE}
SELECT repo_id, full_name, description, language,
       (SELECT count(*) FROM loaded_snapshots WHERE repo_id = r.repo_id) AS snapshot_rows,
       (SELECT count(*) FROM loaded_releases WHERE repo_id = r.repo_id) AS release_rows,
       (SELECT count(*) FROM loaded_contributors WHERE repo_id = r.repo_id) AS contributor_rows,
       (SELECT max(snapshot_date) FROM loaded_snapshots WHERE repo_id = r.repo_id) AS last_snapshot_date,
       (SELECT sum(stars)::BIGINT FROM loaded_snapshots WHERE repo_id = r.repo_id) AS star_sum
FROM loaded_repositories r
"""


def stream_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    """Maintain the top ten repositories per language as snapshots arrive."""
    tables = Tables(spark, location)
    job = snapshots.LiveLeaderboard(
        spark, _create_scratch_folder(spark), tables.repositories
    )
    return replay(job, [Feed.of_snapshots(tables.snapshots)])


STREAM_LEADERBOARD_SQL = f"""
SELECT language, row_number() OVER (PARTITION BY language ORDER BY {sql.SCORE_EXPR} DESC, repo_id)::INT AS position,
       repo_id, full_name, snapshot_date, {sql.SCORE_EXPR}::DOUBLE AS penetration_score
FROM (
    FROM repo_snapshots WHERE {sql.SCORE_EXPR} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_date DESC) = 1
)
JOIN repositories USING (repo_id) QUALIFY position <= 10
"""


def stream_star_momentum(spark: SparkSession, location: str) -> DataFrame:
    """Compute star growth and momentum for each incoming snapshot without rescanning the history."""
    job = snapshots.StarMomentum(spark, _create_scratch_folder(spark))
    return replay(job, [Feed.of_snapshots(Tables(spark, location).snapshots)])


STREAM_STAR_MOMENTUM_SQL = f"SELECT * FROM {sql.star_trend('repo_snapshots')}"


def stream_release_changes(spark: SparkSession, location: str) -> DataFrame:
    """Emit an event when a release first appears and whenever its note length or prerelease flag changes."""
    job = releases.ReleaseChanges(spark, _create_scratch_folder(spark))
    return replay(job, [Feed.of_releases(Tables(spark, location).releases)])


STREAM_RELEASE_CHANGES_SQL = """
SELECT id, repo_id, release_tag,
       CASE WHEN count(*) OVER earlier = 0 THEN 'new'
            WHEN last_value(is_prerelease IGNORE NULLS) OVER earlier AND NOT is_prerelease THEN 'promoted'
            WHEN last_value(is_prerelease IGNORE NULLS) OVER earlier <> is_prerelease THEN 'edited'
            WHEN last_value(body_length IGNORE NULLS) OVER earlier <> body_length THEN 'edited'
       END AS event_type,
       body_length, is_prerelease
FROM releases WHERE repo_id IS NOT NULL
WINDOW earlier AS (PARTITION BY repo_id, release_tag ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_type IS NOT NULL
"""


def stream_release_impact(spark: SparkSession, location: str) -> DataFrame:
    """Emit each release's star gain as soon as the release and both of its snapshots have arrived."""
    tables = Tables(spark, location)
    job = releases.ReleaseImpact(spark, _create_scratch_folder(spark))
    return replay(
        job, [Feed.of_releases(tables.releases), Feed.of_snapshots(tables.snapshots)]
    )


STREAM_RELEASE_IMPACT_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE}
SELECT id, repo_id, release_date, body_length, stars_gained FROM {sql.gains("first_copies")}
"""


def stream_new_contributors(spark: SparkSession, location: str) -> DataFrame:
    """Detect first-time contributors as contributor responses arrive and are joined to their repository id."""
    tables = Tables(spark, location)
    job = ingest.NewContributors(
        spark, _create_scratch_folder(spark), tables.contributors
    )
    return replay(job, [Feed.of_responses(tables.responses)])


STREAM_NEW_CONTRIBUTORS_SQL = f"""
WITH {sql.ITEMS_CTE}
SELECT repo_id, username, min(snapshot_date) AS first_seen
FROM contributor_items ANTI JOIN contributors USING (repo_id, username)
WHERE repo_id IS NOT NULL AND username IS NOT NULL GROUP BY ALL
"""


def stream_collection_health(spark: SparkSession, location: str) -> DataFrame:
    """Count successes, rate limits, other errors, timeouts and late arrivals per endpoint and 10-minute window."""
    job = monitoring.CollectionHealth(spark, _create_scratch_folder(spark))
    return replay(job, [Feed.of_responses(Tables(spark, location).responses)])


STREAM_COLLECTION_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, landed_at) AS window_start, endpoint, count(*) AS responses,
       count(*) FILTER (status < 400) AS succeeded, count(*) FILTER (status IN (403, 429)) AS rate_limited,
       count(*) FILTER (status >= 400 AND status NOT IN (403, 429)) AS other_errors,
       count(*) FILTER (status IS NULL) AS timed_out,
       count(*) FILTER (landed_at > collected_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses) GROUP BY ALL
"""


def stream_failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Open an incident when a requested name fails three consecutive runs, and close it on recovery."""
    job = monitoring.FailureStreaks(spark, _create_scratch_folder(spark))
    return replay(job, [Feed.of_responses(Tables(spark, location).responses)])


STREAM_FAILURE_STREAKS_SQL = """
WITH calls AS (
    SELECT *, min(collected_at) FILTER (status < 400) OVER (
        PARTITION BY requested_name ORDER BY collected_at DESC
    ) AS recovered_at
    FROM (SELECT DISTINCT requested_name, collected_at, status FROM api_responses WHERE endpoint = 'repo')
)
SELECT requested_name, min(collected_at) AS first_failed_at, max(collected_at) AS last_failed_at,
       count(*)::INT AS failures, last(status ORDER BY collected_at) AS last_status, recovered_at
FROM calls WHERE status IS NULL OR status >= 400 GROUP BY ALL HAVING failures >= 3
"""


def _create_scratch_folder(spark: SparkSession) -> str:
    return scratch.create_scratch_folder(spark, "stream")
