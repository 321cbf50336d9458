"""Trend queries over repository metrics."""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs import publish
from starwake.operators import trends
from starwake.plans import sql_parts as sql
from starwake.sources import scratch
from starwake.sources.schemas import STAR_TRENDS
from starwake.sources.tables import Tables


def adoption_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return star and fork growth, adoption score and star momentum for every snapshot, by name and date."""
    tables = Tables(spark, location)
    return trends.adoption_metrics(tables.snapshots, tables.repositories)


_GROWTH_SQL = """
SELECT *, stars::BIGINT - lag(stars) OVER history AS daily_star_growth,
       forks::BIGINT - lag(forks) OVER history AS daily_fork_growth
FROM repo_snapshots WINDOW history AS (PARTITION BY repo_id ORDER BY snapshot_date)
"""

ADOPTION_METRICS_SQL = f"""
SELECT repo_id, full_name, language, snapshot_date, stars, forks, open_issues,
       daily_star_growth, daily_fork_growth, {sql.SCORE_EXPR}::DOUBLE AS penetration_score,
       avg(daily_star_growth) OVER (
           PARTITION BY full_name ORDER BY snapshot_date, repo_id ROWS 6 PRECEDING
       ) AS star_momentum
FROM ({_GROWTH_SQL}) JOIN repositories USING (repo_id)
"""


def daily_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return every snapshot with its star and fork growth since the previous one, including unknown repositories."""
    return trends.with_growth(Tables(spark, location).snapshots)


DAILY_GROWTH_SQL = _GROWTH_SQL


def star_momentum(spark: SparkSession, location: str) -> DataFrame:
    """Return star growth and its seven-snapshot moving average, per repository ID rather than per name."""
    return trends.with_star_trend(Tables(spark, location).snapshots).select(
        *STAR_TRENDS.columns
    )


STAR_MOMENTUM_SQL = f"SELECT * FROM {sql.star_trend('repo_snapshots')}"


def weekly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each snapshot with the previous star count, and register the temp view ``weekly_growth``."""
    tables = Tables(spark, location)
    trends.weekly_growth(tables.snapshots, tables.repositories).createOrReplaceTempView(
        trends.GROWTH_VIEW
    )
    return spark.table(trends.GROWTH_VIEW)


WEEKLY_GROWTH_SQL = """
SELECT full_name, this.snapshot_date, this.stars, this.forks, previous.stars AS prev_stars,
       this.stars::BIGINT - previous.stars AS stars_growth
FROM repo_snapshots this
ASOF LEFT JOIN repo_snapshots previous
    ON this.repo_id = previous.repo_id AND this.snapshot_date > previous.snapshot_date
JOIN repositories ON repositories.repo_id = this.repo_id
"""


def distinct_repos(spark: SparkSession, location: str) -> DataFrame:
    """Return the repository names that a user can select for the trend charts."""
    tables = Tables(spark, location)
    return trends.selectable_names(tables.snapshots, tables.repositories)


DISTINCT_REPOS_SQL = (
    "SELECT DISTINCT full_name FROM repositories JOIN repo_snapshots USING (repo_id)"
)


def default_selection(spark: SparkSession, location: str) -> DataFrame:
    """Return the three repository names that the trend charts show by default."""
    tables = Tables(spark, location)
    return trends.default_selection(tables.snapshots, tables.repositories)


DEFAULT_SELECTION_SQL = f"{DISTINCT_REPOS_SQL} ORDER BY full_name LIMIT 3"


def selected_trends(spark: SparkSession, location: str) -> DataFrame:
    """Return star and momentum series for each user's selected repositories, or for the default three."""
    tables = Tables(spark, location)
    return trends.selected_trends(
        tables.selections, tables.snapshots, tables.repositories
    )


SELECTED_TRENDS_SQL = f"""
WITH picks AS (
    SELECT DISTINCT selection_id,
           unnest(coalesce(full_names, (SELECT list(full_name) FROM ({DEFAULT_SELECTION_SQL})))) AS full_name
    FROM trend_selections
)
SELECT selection_id, repo_id, full_name, snapshot_date, stars, star_momentum
FROM picks JOIN ({ADOPTION_METRICS_SQL}) USING (full_name)
"""


def calendar_week_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return star growth and growth rate per repository and calendar week."""
    tables = Tables(spark, location)
    return trends.calendar_week_growth(tables.snapshots, tables.repositories)


CALENDAR_WEEK_GROWTH_SQL = """
WITH weeks AS (
    SELECT repo_id, date_trunc('week', snapshot_date)::DATE AS week_start, full_name,
           count(*)::INT AS days_observed, arg_max(stars, snapshot_date) AS closing_stars
    FROM repo_snapshots JOIN repositories USING (repo_id) WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.closing_stars::BIGINT - previous.closing_stars AS star_growth,
       star_growth / nullif(previous.closing_stars, 0) AS growth_rate
FROM weeks this
LEFT JOIN weeks previous ON previous.repo_id = this.repo_id AND previous.week_start = this.week_start - 7
"""


def calendar_momentum(spark: SparkSession, location: str) -> DataFrame:
    """Return a forward-filled daily star series, with momentum over seven calendar days, not seven snapshots."""
    return trends.calendar_momentum(Tables(spark, location).snapshots)


CALENDAR_MOMENTUM_SQL = f"""
WITH readings AS (FROM repo_snapshots WHERE stars IS NOT NULL),
days AS (
    SELECT repo_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM readings GROUP BY repo_id
),
filled AS (
    SELECT days.*, stars, readings.snapshot_date < days.snapshot_date AS is_filled
    FROM days ASOF JOIN readings ON days.repo_id = readings.repo_id AND days.snapshot_date >= readings.snapshot_date
)
SELECT * FROM filled JOIN {sql.star_trend("filled")} USING (repo_id, snapshot_date, stars)
"""


def star_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Return days with unusually large star gains or losses, flagging those that follow a recent release."""
    tables = Tables(spark, location)
    return trends.star_spikes(tables.snapshots, tables.releases)


STAR_SPIKES_SQL = """
WITH changes AS (
    SELECT this.repo_id, this.snapshot_date, this.stars::BIGINT - previous.stars AS star_change
    FROM repo_snapshots this
    JOIN repo_snapshots previous
        ON previous.repo_id = this.repo_id AND previous.snapshot_date = this.snapshot_date - 1
    WHERE star_change IS NOT NULL
),
compared AS (
    SELECT this.*, median(earlier.star_change::DOUBLE) AS baseline
    FROM changes this
    JOIN changes earlier
        ON earlier.repo_id = this.repo_id AND this.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, if(star_change > baseline, 'up', 'down') AS direction,
       EXISTS (
           FROM releases
           WHERE releases.repo_id = compared.repo_id AND snapshot_date - published_at::DATE BETWEEN 0 AND 3
       ) AS after_release
FROM compared WHERE abs(star_change - baseline) >= greatest(20, 5 * abs(baseline))
"""


def star_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Return the date each repository first reached each star milestone (100, 500, 1,000, ...) while tracked."""
    return trends.star_milestones(Tables(spark, location).snapshots)


STAR_MILESTONES_SQL = """
SELECT repo_id, milestone, snapshot_date AS reached_on, (snapshot_date - tracked_since)::INT AS days_tracked
FROM (
    SELECT *, min(snapshot_date) OVER earlier AS tracked_since, max(stars) OVER earlier AS record,
           unnest([(if(n % 2, 5, 1) * 10 ** (n // 2))::INT FOR n IN range(4, 19)]) AS milestone
    FROM (
        FROM repo_snapshots WHERE stars IS NOT NULL WINDOW own AS (PARTITION BY repo_id ORDER BY snapshot_date)
        QUALIFY NOT (row_number() OVER own = 1 AND stars = 0 AND lead(stars, 1, 0) OVER own > 0)
    )
    WINDOW earlier AS (PARTITION BY repo_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE record < milestone AND stars >= milestone
"""


def repository_daily_facts(spark: SparkSession, location: str) -> DataFrame:
    """Build a wide fact table for reports and models: metrics, releases and contributors as of each snapshot."""
    return publish.publish_daily_facts(
        spark, location, scratch.create_scratch_folder(spark, "facts")
    )


REPOSITORY_DAILY_FACTS_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE},
released AS (
    SELECT repo_id, snapshot_date, count(*) AS releases, (snapshot_date - max(published_at)::DATE)::INT AS days,
           first(body_length ORDER BY published_at DESC, id) AS last_note_length
    FROM repo_snapshots JOIN first_copies USING (repo_id) WHERE published_at::DATE <= snapshot_date
    GROUP BY repo_id, snapshot_date
),
teams AS (
    SELECT repo_id, snapshot_date, count(*) AS people, sum(latest.total) AS work
    FROM (
        SELECT repo_id, s.snapshot_date, username,
               max({{'day': c.snapshot_date, 'total': contributions}}) FILTER (contributions IS NOT NULL) AS latest
        FROM repo_snapshots s JOIN contributors c USING (repo_id)
        WHERE c.snapshot_date <= s.snapshot_date AND username IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT repo_id, snapshot_date, full_name, language, stars, forks, open_issues,
       coalesce(releases, 0) AS releases_to_date, days AS days_since_release, last_note_length,
       coalesce(people, 0) AS contributors_to_date, coalesce(work, 0)::BIGINT AS contributions_to_date
FROM repo_snapshots JOIN repositories USING (repo_id)
LEFT JOIN released USING (repo_id, snapshot_date) LEFT JOIN teams USING (repo_id, snapshot_date)
"""


def issue_backlog_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return each repository's open issue trend and its backlog size relative to its star count."""
    return trends.issue_backlog_trend(Tables(spark, location).snapshots)


ISSUE_BACKLOG_TREND_SQL = """
SELECT * REPLACE (if(abs(issues_per_day) < 1e-9, 0, issues_per_day) AS issues_per_day)
FROM (
    SELECT repo_id, count(*) AS days_observed, arg_max(open_issues, snapshot_date) AS open_issues,
           max(open_issues) AS peak_issues,
           first(snapshot_date ORDER BY open_issues DESC, snapshot_date) AS peak_date,
           if(count(*) > 1, regr_slope(open_issues, snapshot_date - DATE '2000-01-01'), NULL) AS issues_per_day,
           last(1e3 * open_issues / nullif(stars, 0) ORDER BY snapshot_date) AS issues_per_1000_stars
    FROM repo_snapshots WHERE open_issues IS NOT NULL GROUP BY repo_id
)
"""
