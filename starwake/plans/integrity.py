"""Data quality checks for the stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import integrity
from starwake.plans import sql_parts as sql
from starwake.sources.schemas import STORED_TABLES
from starwake.sources.tables import Tables


def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read all four stored tables with their declared schemas, and report row counts and per-column null counts."""
    return integrity.profile_columns(Tables(spark, location).stored())


def build_profile_sql(table: str, columns: Iterable[str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS object_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count
        FROM {table}""" for column in columns)


SCAN_TABLES_SQL = " UNION ALL ".join(
    build_profile_sql(spec.name, spec.columns) for spec in STORED_TABLES
)


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign key violations: snapshots, releases and contributors that reference a missing repository."""
    return integrity.find_orphan_rows(Tables(spark, location).stored())


ORPHAN_ROWS_SQL = """
SELECT table_name, repo_id, count(*) AS row_count
FROM (
    SELECT 'repo_snapshots' AS table_name, repo_id FROM repo_snapshots
    UNION ALL SELECT 'releases', repo_id FROM releases
    UNION ALL SELECT 'contributors', repo_id FROM contributors
)
WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repositories) GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate natural keys and their row counts, since file storage does not enforce uniqueness."""
    return integrity.find_duplicate_keys(Tables(spark, location).stored())


DUPLICATE_KEYS_SQL = """
SELECT *, count(*) AS row_count
FROM (
    SELECT 'contributors' AS table_name, repo_id, username AS member, snapshot_date FROM contributors
    WHERE username IS NOT NULL AND snapshot_date IS NOT NULL
    UNION ALL SELECT 'releases', repo_id, release_tag, NULL FROM releases WHERE release_tag IS NOT NULL
    UNION ALL SELECT 'repo_snapshots', repo_id, NULL, snapshot_date FROM repo_snapshots
    UNION ALL SELECT 'repositories', repo_id, NULL, NULL FROM repositories
)
WHERE repo_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""


def snapshot_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find each repository's date ranges with missing snapshots, which distort growth and exclude releases."""
    return integrity.snapshot_gaps(Tables(spark, location).snapshots)


SNAPSHOT_GAPS_SQL = f"""
WITH days AS (
    SELECT repo_id,
           unnest(generate_series(min(snapshot_date), {sql.LATEST_DATE_SUBQUERY}, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM repo_snapshots GROUP BY repo_id
),
missed AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_date))::INT AS gap,
           snapshot_date NOT IN (SELECT snapshot_date FROM repo_snapshots) AS is_outage
    FROM days ANTI JOIN repo_snapshots USING (repo_id, snapshot_date)
)
SELECT repo_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS missing_days,
       max(snapshot_date) = {sql.LATEST_DATE_SUBQUERY} AS still_open, (count(*) FILTER (is_outage))::INT AS outage_days
FROM missed GROUP BY repo_id, gap
"""


def counter_glitches(spark: SparkSession, location: str) -> DataFrame:
    """Find counters that fell to 0 for a single snapshot, causing a spurious drop and then a growth spike."""
    return integrity.find_counter_glitches(Tables(spark, location).snapshots)


COUNTER_GLITCHES_SQL = """
SELECT repo_id, snapshot_date, counter, lag(reading) OVER history AS value_before,
       lead(reading) OVER history AS value_after
FROM repo_snapshots UNPIVOT INCLUDE NULLS (reading FOR counter IN (stars, forks, open_issues, watchers))
WINDOW history AS (PARTITION BY repo_id, counter ORDER BY snapshot_date)
QUALIFY reading = 0 AND value_before >= 10 AND value_after >= 10
"""
