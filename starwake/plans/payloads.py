"""Queries that inspect raw API responses without loading them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import audits, collection, merges, payloads
from starwake.plans import sql_parts as sql
from starwake.sources.parquet_table import build_partition_filter
from starwake.sources.scratch import materialize
from starwake.sources.tables import Tables


def read_repo_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Parse usable repo responses into typed metadata and counters, flagging names on the watchlist."""
    tables = Tables(spark, location)
    return payloads.read_repo_payloads(tables.responses, tables.watchlist)


READ_REPO_PAYLOADS_SQL = f"""
WITH {sql.ITEMS_CTE}
SELECT collected_at, requested_name, snapshot_date, requested_name IN (FROM watchlist) AS watched,
       repo_id, name, full_name, description, language, created_at, stars, forks, open_issues, watchers
FROM repo_items
"""


def read_release_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Parse the published releases among each response's first 30, adding repository id and note length."""
    return payloads.read_release_payloads(Tables(spark, location).responses)


READ_RELEASE_PAYLOADS_SQL = f"""
WITH {sql.ITEMS_CTE}
SELECT collected_at, requested_name, position, repo_id,
       release_tag, release_name, published_at, body_length, is_prerelease
FROM release_items WHERE is_object
"""


def read_contributor_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Parse the first 50 accounts of each usable contributors response, adding repository id and snapshot date."""
    return payloads.read_contributor_payloads(Tables(spark, location).responses)


READ_CONTRIBUTOR_PAYLOADS_SQL = f"""
WITH {sql.ITEMS_CTE}
SELECT collected_at, requested_name, position, snapshot_date, repo_id, username, contributions
FROM contributor_items WHERE is_object
"""


def column_violations(spark: SparkSession, location: str) -> DataFrame:
    """Report every payload value that violates a column constraint of the stored tables."""
    return payloads.column_violations(Tables(spark, location).responses)


COLUMN_VIOLATIONS_SQL = f"""
WITH {sql.ITEMS_CTE}
SELECT collected_at, requested_name, endpoint, position::INT AS position, json_key, rule
FROM cells WHERE is_object AND rule IS NOT NULL
"""


def _get_validated_visits(tables: Tables, *endpoints: payloads.Endpoint) -> DataFrame:
    return collection.validate_visits(tables.responses, tables.watchlist, endpoints)


def _flatten_source(writes: DataFrame) -> DataFrame:
    return writes.drop("collected_at").select("source.*", "*").drop("source")


def repo_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that a load would write to ``repositories``, each with its source response."""
    visits = _get_validated_visits(Tables(spark, location), payloads.REPO_ENDPOINT)
    return _flatten_source(collection.repository_rows(visits))


REPO_ROWS_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, requested_name, position, repo_id, name, full_name, description, language, created_at
FROM repository_writes
"""


def snapshot_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that a load would write to ``repo_snapshots``, each with its source response."""
    return _flatten_source(
        collection.snapshot_rows(
            _get_validated_visits(Tables(spark, location), payloads.REPO_ENDPOINT)
        )
    )


SNAPSHOT_ROWS_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, requested_name, position, repo_id, snapshot_date, stars, forks, open_issues, watchers
FROM snapshot_writes
"""


def release_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that a load would write to ``releases``, each with its source response."""
    visits = _get_validated_visits(
        Tables(spark, location), payloads.REPO_ENDPOINT, payloads.RELEASES_ENDPOINT
    )
    return _flatten_source(collection.release_rows(visits))


RELEASE_ROWS_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, requested_name, position, repo_id,
       release_tag, release_name, published_at, body_length, is_prerelease
FROM release_writes
"""


def contributor_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that a load would write to ``contributors``, each with its source response."""
    visits = _get_validated_visits(Tables(spark, location), *payloads.ENDPOINTS)
    return _flatten_source(collection.contributor_rows(visits))


CONTRIBUTOR_ROWS_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, requested_name, position, repo_id, username, contributions, snapshot_date
FROM contributor_writes
"""


def collection_run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count, per run, the watchlist names that were fully collected and those that failed at each stage."""
    tables = Tables(spark, location)
    progress = collection.progress(_get_validated_visits(tables, *payloads.ENDPOINTS))
    return collection.run_summary(progress, tables.watchlist, tables.responses)


COLLECTION_RUN_SUMMARY_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT collected_at, count(*) AS names, count(*) FILTER (failed_stage IS NULL) AS collected,
       count(*) FILTER (failed_stage = 'repo') AS failed_at_repo,
       count(*) FILTER (failed_stage = 'snapshot') AS failed_at_snapshot,
       count(*) FILTER (failed_stage = 'releases') AS failed_at_releases,
       count(*) FILTER (failed_stage = 'contributors') AS failed_at_contributors
FROM outcomes GROUP BY collected_at
"""


def collection_failure_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Classify failures per run and name: no response, timeout, HTTP status, invalid JSON, shape or constraint."""
    tables = Tables(spark, location)
    return collection.failure_reasons(tables.responses, tables.watchlist)


COLLECTION_FAILURE_REASONS_SQL = f"""
WITH {sql.WRITES_CTE},
failures AS (
    SELECT collected_at, requested_name, failed_stage, if(failed_stage = 'snapshot', 'repo', failed_stage) AS endpoint
    FROM outcomes WHERE failed_stage IS NOT NULL
),
shapely AS (
    SELECT collected_at, requested_name, endpoint, true AS has_shape
    FROM usable ANTI JOIN (FROM items WHERE NOT is_object) USING (collected_at, requested_name, endpoint)
),
causes AS (
    SELECT DISTINCT failures.*, status, CASE
        WHEN snapshot_date IS NULL THEN 'missing'
        WHEN status IS NULL THEN 'timeout'
        WHEN status >= 400 THEN 'http_status'
        WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
        WHEN has_shape IS NULL THEN 'wrong_shape'
        ELSE 'column_rule'
    END AS cause
    FROM failures
    LEFT JOIN api_responses USING (collected_at, requested_name, endpoint)
    LEFT JOIN shapely USING (collected_at, requested_name, endpoint)
),
first_violations AS (
    SELECT collected_at, requested_name, position::INT AS position, json_key, rule
    FROM causes JOIN cells USING (collected_at, requested_name, endpoint)
    WHERE cause = 'column_rule' AND rule IS NOT NULL AND NOT (failed_stage = 'repo' AND ends_with(json_key, '_count'))
    QUALIFY row_number() OVER (PARTITION BY collected_at, requested_name ORDER BY position, json_key) = 1
)
SELECT collected_at, requested_name, failed_stage, cause, status, position, json_key, rule
FROM causes LEFT JOIN first_violations USING (collected_at, requested_name)
"""


def collection_retry_list(spark: SparkSession, location: str) -> DataFrame:
    """List the watchlist names to retry after a failed or interrupted run, with the stage where each failed."""
    tables = Tables(spark, location)
    return collection.retry_list(tables.responses, tables.watchlist)


COLLECTION_RETRY_LIST_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT requested_name, arg_max(failed_stage, collected_at) AS failed_stage, last_ok_at, count(*) AS failed_runs
FROM (
    SELECT *, max(collected_at) FILTER (failed_stage IS NULL) OVER (PARTITION BY requested_name) AS last_ok_at
    FROM outcomes
)
WHERE last_ok_at IS NULL OR collected_at > last_ok_at GROUP BY ALL
"""


def snapshot_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Build the change feed of a snapshot load, marking each response's row as inserted, updated or unchanged."""
    tables = Tables(spark, location)
    writes = materialize(
        collection.snapshot_rows(_get_validated_visits(tables, payloads.REPO_ENDPOINT))
    )
    return merges.snapshot_change_feed(
        tables.snapshots.filter(build_partition_filter(writes, "snapshot_date")), writes
    )


SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {sql.WRITES_CTE},
versions AS (
    SELECT *, [stars, forks, open_issues, watchers] AS new_counters, lag(new_counters) OVER (
        PARTITION BY repo_id, snapshot_date ORDER BY collected_at NULLS FIRST, requested_name
    ) AS old_counters
    FROM (FROM repo_snapshots UNION ALL BY NAME FROM snapshot_writes)
)
SELECT collected_at, requested_name, repo_id, snapshot_date,
       CASE WHEN old_counters IS NULL THEN 'insert'
            WHEN old_counters IS NOT DISTINCT FROM new_counters THEN 'unchanged'
            ELSE 'update' END AS change_type,
       old_counters[1] AS old_stars, stars AS new_stars, old_counters[2] AS old_forks, forks AS new_forks
FROM versions WHERE collected_at IS NOT NULL
"""


def repository_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of names, descriptions and languages, which in-place updates discard."""
    return audits.repository_history(Tables(spark, location).responses)


REPOSITORY_HISTORY_SQL = f"""
WITH {sql.ITEMS_CTE},
sightings AS (
    SELECT *, [full_name, description, language] AS state FROM repo_items
    WHERE NOT list_has_any(bad_keys, ['id', 'full_name', 'description', 'language'])
    QUALIFY row_number() OVER (PARTITION BY repo_id, collected_at ORDER BY requested_name) = 1
),
changes AS (
    FROM sightings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY repo_id ORDER BY collected_at)
)
SELECT repo_id, (row_number() OVER history)::INT AS version, full_name, description, language,
       collected_at AS valid_from, lead(collected_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY repo_id ORDER BY collected_at)
"""


def repository_name_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find repositories that were renamed, share a stored name, or are collected under multiple names."""
    tables = Tables(spark, location)
    return audits.repository_name_conflicts(tables.repositories, tables.responses)


REPOSITORY_NAME_CONFLICTS_SQL = f"""
WITH {sql.ITEMS_CTE},
seen AS (
    SELECT repo_id, last(full_name ORDER BY collected_at, requested_name) AS current_name,
           count(DISTINCT requested_name) AS aliases
    FROM repo_items WHERE full_name IS NOT NULL GROUP BY repo_id
)
SELECT repo_id, full_name AS stored_name, current_name, coalesce(current_name <> full_name, false) AS renamed,
       count(*) OVER (PARTITION BY full_name) AS ids_with_name, coalesce(aliases, 0) AS requested_names
FROM repositories LEFT JOIN seen USING (repo_id) QUALIFY renamed OR ids_with_name > 1 OR requested_names > 1
"""


def watchlist_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the watchlist with requested and stored names to find duplicate, stale and untracked entries."""
    tables = Tables(spark, location)
    return audits.watchlist_coverage(
        tables.watchlist, tables.responses, tables.repositories
    )


WATCHLIST_COVERAGE_SQL = """
SELECT name, count(*) FILTER (origin = 'watchlist') AS watchlist_entries,
       count(*) FILTER (origin = 'stored') AS stored_ids, count(DISTINCT collected_at) AS runs_requested,
       count(DISTINCT collected_at) FILTER (origin = 'repo' AND status < 400) AS runs_answered,
       last(status ORDER BY collected_at) FILTER (origin = 'repo') AS last_status
FROM (
    SELECT requested_name AS name, endpoint AS origin, collected_at, status FROM api_responses
    UNION ALL SELECT requested_name, 'watchlist', NULL, NULL FROM watchlist
    UNION ALL SELECT full_name, 'stored', NULL, NULL FROM repositories
) GROUP BY name
"""


def payload_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile the JSON keys and value types in raw responses to detect schema drift."""
    return audits.payload_schema_drift(Tables(spark, location).responses)


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {sql.ELEMENTS_CTE},
entries AS (
    SELECT endpoint, collected_at, count(*) OVER (PARTITION BY endpoint) AS all_objects,
           unnest(map_entries(element::MAP(TEXT, JSON)), recursive := true)
    FROM elements WHERE is_object
)
SELECT endpoint, key AS json_key,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(coalesce(json_type(value), 'null')), 'varchar', 'string') END AS json_type,
       count(*) AS objects, count(*) / max(all_objects) AS share,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM entries GROUP BY ALL
"""
