"""Dry runs of the write jobs. Each writes to a scratch copy and returns the results read back from it."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starwake.functions.nulls import known
from starwake.jobs import daily, load, setup, upkeep
from starwake.operators import collection, integrity, merges, payloads
from starwake.operators.trends import GROWTH_VIEW
from starwake.plans import sql_parts as sql
from starwake.plans.integrity import SCAN_TABLES_SQL, build_profile_sql
from starwake.plans.trends import WEEKLY_GROWTH_SQL
from starwake.sources import landing, schemas, scratch
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse


def create_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create the four tables and the growth view, import historical data, rerun setup, and profile the result."""
    history = Tables(spark, location).stored()
    warehouse = Warehouse(spark, scratch.create_scratch_folder(spark, "warehouse"))
    database = f"starwake_trial_{uuid4().hex}"
    try:
        setup.create_tables(warehouse, database)
        setup.import_history(warehouse, history)
        setup.create_tables(warehouse, database)
        catalog_dfs = {
            name: spark.table(f"{database}.{name}").select(df.columns)
            for name, df in history.items()
        }
        catalog_dfs[GROWTH_VIEW] = spark.table(f"{database}.{GROWTH_VIEW}")
        return scratch.materialize(integrity.profile_columns(catalog_dfs))
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


_VIEW_COLUMNS = (
    "full_name",
    "snapshot_date",
    "stars",
    "forks",
    "prev_stars",
    "stars_growth",
)

CREATE_TABLES_SQL = f"""
WITH weekly_growth AS ({WEEKLY_GROWTH_SQL})
{SCAN_TABLES_SQL} UNION ALL {build_profile_sql("weekly_growth", _VIEW_COLUMNS)}
"""


def collection_run(spark: SparkSession, location: str) -> DataFrame:
    """Load the watchlist's API responses into all four tables, and report the outcome per run and requested name."""
    tables = Tables(spark, location)
    return load.load_responses(
        setup.create_scratch_copy(tables), tables.responses, tables.watchlist
    ).outcomes


COLLECTION_RUN_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, requested_name, failed_stage IS NULL AS ok, failed_stage,
       if(ok, stars, NULL) AS stars, if(ok, forks, NULL) AS forks
FROM outcomes
"""


def _run_load_step(
    step: load.Step,
    tables: Tables,
    spec: schemas.TableSpec,
    *endpoints: payloads.Endpoint,
) -> DataFrame:
    """Run one load step and return the target table with its lineage columns. Only the given endpoints are parsed."""
    warehouse = setup.create_scratch_copy(tables, [spec])
    visits_df = collection.validate_visits(
        tables.responses, tables.watchlist, endpoints
    )
    load.load_visits(warehouse, scratch.materialize(visits_df), [step])
    return warehouse.tables[spec.name].read()


def upsert_repositories(spark: SparkSession, location: str) -> DataFrame:
    """Return the repository table after inserting new IDs and updating description and language for existing ones."""
    loaded_df = _run_load_step(
        load.upsert_repositories,
        Tables(spark, location),
        schemas.REPOSITORIES,
        payloads.REPO_ENDPOINT,
    )
    return loaded_df.select(*schemas.REPOSITORIES.columns)


UPSERT_REPOSITORIES_SQL = (
    f"WITH {sql.LOADED_TABLES_CTE} SELECT * FROM loaded_repositories"
)


def upsert_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return the snapshot table after an upsert, with one row per repository and day despite reruns and late runs."""
    loaded_df = _run_load_step(
        load.upsert_snapshots,
        Tables(spark, location),
        schemas.REPO_SNAPSHOTS,
        payloads.REPO_ENDPOINT,
    )
    return loaded_df.select(*schemas.REPO_SNAPSHOTS.columns)


UPSERT_SNAPSHOTS_SQL = f"WITH {sql.LOADED_TABLES_CTE} SELECT * FROM loaded_snapshots"


def upsert_contributors(spark: SparkSession, location: str) -> DataFrame:
    """Return the contributor table after an upsert, keeping the latest count per repository, user and day."""
    loaded_df = _run_load_step(
        load.upsert_contributors,
        Tables(spark, location),
        schemas.CONTRIBUTORS,
        *payloads.ENDPOINTS,
    )
    return loaded_df.select(*schemas.CONTRIBUTORS.columns)


UPSERT_CONTRIBUTORS_SQL = (
    f"WITH {sql.LOADED_TABLES_CTE} SELECT * FROM loaded_contributors"
)


def append_releases_every_run(spark: SparkSession, location: str) -> DataFrame:
    """Return the release log after appending each run's releases, including those already stored."""
    tables = Tables(spark, location)
    loaded_df = _run_load_step(
        load.append_releases_every_run,
        tables,
        schemas.RELEASES,
        payloads.REPO_ENDPOINT,
        payloads.RELEASES_ENDPOINT,
    )
    return loaded_df.select(*schemas.RELEASES.columns).drop("id")


APPEND_RELEASES_EVERY_RUN_SQL = (
    f"WITH {sql.LOADED_TABLES_CTE} SELECT * FROM loaded_releases"
)


def append_new_releases(spark: SparkSession, location: str) -> DataFrame:
    """Append only releases that are not already stored, and return the appended rows."""
    tables = Tables(spark, location)
    loaded_df = _run_load_step(
        load.append_new_releases,
        tables,
        schemas.RELEASES,
        payloads.REPO_ENDPOINT,
        payloads.RELEASES_ENDPOINT,
    )
    return (
        loaded_df.filter(known("source")).select(*schemas.RELEASES.columns).drop("id")
    )


APPEND_NEW_RELEASES_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT {sql.RELEASE_COLUMNS} FROM release_writes fetched
WHERE NOT EXISTS (
    FROM releases
    WHERE releases.repo_id = fetched.repo_id AND releases.release_tag IS NOT DISTINCT FROM fetched.release_tag
)
QUALIFY row_number() OVER (PARTITION BY repo_id, release_tag ORDER BY collected_at, requested_name, position) = 1
"""


def collect_and_rank(spark: SparkSession, location: str) -> DataFrame:
    """Run the daily job end to end: set up storage, load the responses, and publish the updated leaderboard."""
    tables = Tables(spark, location)
    output_dir = scratch.create_scratch_folder(spark, "daily")
    return daily.collect_and_rank(
        setup.create_scratch_copy(tables),
        tables.responses,
        tables.watchlist,
        output_dir,
    ).drop("is_top")


COLLECT_AND_RANK_SQL = f"""
WITH {sql.LOADED_TABLES_CTE}
SELECT * FROM {sql.leaderboard("loaded_repositories", "loaded_snapshots", "loaded_contributors")}
"""


def daily_load_and_compact(spark: SparkSession, location: str) -> DataFrame:
    """Run three incremental loads from a landing folder, compact the release log after each, and count the changes.

    The first load processes responses that landed before the latest run started, the second picks up the
    remaining responses, and the third has no new data.
    """
    tables = Tables(spark, location)
    warehouse = setup.create_scratch_copy(tables)
    landing_dir = scratch.create_scratch_folder(spark, "landing")
    output_dir = scratch.create_scratch_folder(spark, "daily")
    latest_run = tables.responses.agg(F.max("collected_at")).scalar()
    landed_before_run = coalesce(col("landed_at") < latest_run, lit(False))
    reports = []
    for load_number, batch_filter in enumerate(
        [landed_before_run, ~landed_before_run, lit(False)], start=1
    ):
        landing.write_landing_files(tables.responses.filter(batch_filter), landing_dir)
        responses_df = landing.read_landing_files(
            spark, landing_dir, schemas.API_RESPONSES
        )
        report_df = daily.load_and_compact(
            warehouse, responses_df, tables.watchlist, output_dir
        )
        reports.append(report_df.select(lit(load_number).alias("load_number"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _build_load_counts_sql(condition: str) -> str:
    """Build SQL that counts applied visits, rows and compacted rows per table after loading matching responses."""
    return f"""(
    WITH api_responses AS (FROM all_responses WHERE {condition}), {sql.LOADED_TABLES_CTE}
    SELECT unnest(['repositories', 'repo_snapshots', 'releases', 'contributors']) AS table_name,
           unnest((SELECT [count(*) FILTER (reached > 1), count(*) FILTER (reached > 2),
                           count(*) FILTER (reached > 3), count(*) FILTER (reached > 4)] FROM progress)) AS visits,
           unnest([(SELECT count(*) FROM loaded_repositories), (SELECT count(*) FROM loaded_snapshots),
                   (SELECT count(*) FROM loaded_releases), (SELECT count(*) FROM loaded_contributors)]) AS size,
           unnest([NULL, NULL, (SELECT count(*) FILTER (repo_id IS NULL)
                   + count(DISTINCT (repo_id, release_tag)) FILTER (repo_id NOTNULL) FROM loaded_releases)]) AS compact
)"""


DAILY_LOAD_AND_COMPACT_SQL = f"""
WITH all_responses AS (FROM api_responses)
SELECT unnest([1, 2, 3]) AS load_number, table_name, unnest([b.visits, c.visits - b.visits, 0]) AS applied,
       unnest([a.size, coalesce(b.compact, b.size), coalesce(c.compact, c.size)]) AS rows_before,
       unnest([b.size, coalesce(b.compact, b.size) + c.size - b.size, coalesce(c.compact, c.size)]) AS rows_after
FROM {_build_load_counts_sql("false")} a
JOIN {_build_load_counts_sql("landed_at < (SELECT max(collected_at) FROM all_responses)")} b USING (table_name)
JOIN {_build_load_counts_sql("true")} c USING (table_name)
"""


def archive_responses(spark: SparkSession, location: str) -> DataFrame:
    """Stage the responses as JSON Lines, deduplicate and archive them by date, and return an archive summary."""
    landing_dir = scratch.create_scratch_folder(spark, "landing")
    landing.write_landing_files(Tables(spark, location).responses, landing_dir, "json")
    archive = ParquetTable(
        spark, scratch.create_scratch_folder(spark, "archive"), schemas.API_RESPONSES
    )
    upkeep.archive_responses(
        landing.read_landing_files(spark, landing_dir, schemas.API_RESPONSES, "json"),
        archive,
    )
    return upkeep.archive_summary(archive.read())


ARCHIVE_RESPONSES_SQL = """
SELECT snapshot_date, endpoint, count(*) AS responses, count(DISTINCT collected_at) AS runs,
       count(*) FILTER (body IS NULL) AS null_bodies, count(*) FILTER (body = '') AS empty_bodies,
       coalesce(sum(length(body)), 0)::BIGINT AS body_chars, max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""


def compact_releases(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite the release log without the duplicates appended by each run, and return the result."""
    return upkeep.compact_releases(
        Tables(spark, location), scratch.create_scratch_folder(spark, "compacted")
    )


COMPACT_RELEASES_SQL = """
SELECT *, count(*) OVER same_release AS copies,
       count(DISTINCT body_length) OVER same_release > 1 OR count(DISTINCT is_prerelease) OVER same_release > 1
           AS edited
FROM releases WINDOW same_release AS (PARTITION BY repo_id, release_tag, if(repo_id IS NULL, id, NULL))
QUALIFY id = min(id) OVER same_release
"""


def refresh_trends_after_merge(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a materialized trend table with new, corrected and late snapshots, and return the changed rows."""
    tables = Tables(spark, location)
    trends = ParquetTable(
        spark, scratch.create_scratch_folder(spark, "trends"), schemas.STAR_TRENDS
    )
    upkeep.build_trends(trends, tables.snapshots)
    updates_df = collection.snapshot_rows(
        collection.validate_visits(
            tables.responses, tables.watchlist, [payloads.REPO_ENDPOINT]
        )
    )
    return upkeep.refresh_trends(
        trends, merges.get_latest_writes(updates_df, merges.SNAPSHOT_KEY)
    )


REFRESH_TRENDS_AFTER_MERGE_SQL = f"""
WITH {sql.LOADED_TABLES_CTE}
SELECT repo_id, snapshot_date, if(was_stored, 'update', 'insert') AS change_type,
       stars, daily_star_growth, star_momentum
FROM (FROM {sql.star_trend("loaded_snapshots")} EXCEPT FROM {sql.star_trend("repo_snapshots")})
LEFT JOIN (SELECT repo_id, snapshot_date, true AS was_stored FROM repo_snapshots) USING (repo_id, snapshot_date)
"""
