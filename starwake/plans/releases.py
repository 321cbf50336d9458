"""Queries on individual releases and post-release star gains."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import notes, releases, robustness
from starwake.plans import sql_parts as sql
from starwake.sources.tables import Tables


def eligible_releases(spark: SparkSession, location: str) -> DataFrame:
    """Filter the release log to rows eligible for the experiment: stable releases with non-empty notes."""
    return releases.eligible_releases(Tables(spark, location).releases)


ELIGIBLE_RELEASES_SQL = """
SELECT *, published_at::DATE AS release_date FROM releases WHERE NOT is_prerelease AND body_length > 0
"""


def release_impact_asof(spark: SparkSession, location: str) -> DataFrame:
    """Compute each release's star gain with as-of joins, so that a missing daily snapshot doesn't drop it."""
    tables = Tables(spark, location)
    return releases.release_impact_asof(tables.releases, tables.snapshots)


RELEASE_IMPACT_ASOF_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE},
readings AS (FROM repo_snapshots WHERE stars IS NOT NULL)
SELECT id, r.repo_id, published_at::DATE AS release_date,
       earlier.snapshot_date AS before_date, later.snapshot_date AS after_date,
       later.stars::BIGINT - earlier.stars AS stars_gained,
       stars_gained * 7 / (after_date - before_date) AS gain_per_7_days
FROM first_copies r
LEFT JOIN readings earlier
    ON earlier.repo_id = r.repo_id AND published_at::DATE - earlier.snapshot_date BETWEEN 0 AND 3
LEFT JOIN readings later
    ON later.repo_id = r.repo_id AND later.snapshot_date - published_at::DATE BETWEEN 7 AND 10
WHERE NOT is_prerelease AND body_length > 0 AND published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY before_date DESC, after_date) = 1
"""


def release_event_study(spark: SparkSession, location: str) -> DataFrame:
    """Compute the average star change from 7 days before to 14 days after a release, by note-length cohort."""
    tables = Tables(spark, location)
    return robustness.release_event_study(tables.releases, tables.snapshots)


RELEASE_EVENT_STUDY_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE},
published AS (FROM {sql.gains("first_copies", days="0")} WHERE stars_before IS NOT NULL)
SELECT cohort, (snapshot_date - release_date)::INT AS day_offset, count(*) AS events,
       avg(stars::BIGINT - stars_before) AS mean_change, median(stars::DOUBLE - stars_before) AS median_change
FROM {sql.assign_cohorts("published")} JOIN repo_snapshots USING (repo_id)
WHERE stars IS NOT NULL AND day_offset BETWEEN -7 AND 14 GROUP BY ALL
"""


def release_lift_over_peers(spark: SparkSession, location: str) -> DataFrame:
    """Compute each release's lift in star gain over similar repositories with no release that week."""
    tables = Tables(spark, location)
    return robustness.release_lift_over_peers(
        tables.releases, tables.snapshots, tables.repositories
    )


RELEASE_LIFT_OVER_PEERS_SQL = f"""
WITH {sql.DISTINCT_OBSERVATIONS_CTE},
quiet_weeks AS (
    SELECT this.snapshot_date, this.stars, language, later.stars::BIGINT - this.stars AS gain
    FROM repo_snapshots this
    JOIN repo_snapshots later ON later.repo_id = this.repo_id AND later.snapshot_date = this.snapshot_date + 7
    JOIN repositories ON repositories.repo_id = this.repo_id
    WHERE NOT EXISTS (
        FROM releases WHERE releases.repo_id = this.repo_id AND abs(published_at::DATE - this.snapshot_date) <= 7
    )
)
SELECT id, repo_id, release_date, stars_gained, count(gain) AS peers, avg(gain) AS peer_mean_gain,
       stars_gained - avg(gain) AS lift
FROM observed JOIN repositories USING (repo_id)
LEFT JOIN quiet_weeks peer
    ON peer.snapshot_date = release_date AND peer.language IS NOT DISTINCT FROM repositories.language
    AND length(least(greatest(peer.stars, 10), 10000)::TEXT) = length(least(greatest(stars_before, 10), 10000)::TEXT)
GROUP BY id, repo_id, release_date, stars_gained
"""


def release_cadence(spark: SparkSession, location: str) -> DataFrame:
    """Summarize release frequency and mean note length per repository."""
    return releases.release_cadence(Tables(spark, location).releases)


RELEASE_CADENCE_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE},
spaced AS (
    SELECT *, (epoch_us(published_at) - lag(epoch_us(published_at)) OVER history) / 86400e6 AS gap
    FROM first_copies WHERE published_at IS NOT NULL
    WINDOW history AS (PARTITION BY repo_id ORDER BY published_at)
)
SELECT repo_id, count(*) AS release_count, count(*) FILTER (is_prerelease) AS prerelease_count,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       median(gap) AS median_gap_days, max(gap) AS longest_gap_days, avg(body_length) AS mean_body_length
FROM spaced GROUP BY repo_id
"""


def release_gain_by_version_kind(spark: SparkSession, location: str) -> DataFrame:
    """Stratify note length and star gain by major, minor and patch release, as larger releases have longer notes."""
    tables = Tables(spark, location)
    return robustness.release_gain_by_version_kind(tables.releases, tables.snapshots)


RELEASE_GAIN_BY_VERSION_KIND_SQL = rf"""
WITH {sql.DISTINCT_OBSERVATIONS_CTE}
SELECT CASE
           WHEN release_tag IS NULL OR NOT regexp_full_match(release_tag, '\D*\d+\.\d+\.\d+') THEN 'other'
           WHEN trim(string_split(release_tag, '.')[-1], '0') <> '' THEN 'patch'
           WHEN trim(string_split(release_tag, '.')[-2], '0') <> '' THEN 'minor'
           ELSE 'major'
       END AS version_kind,
       count(*) AS observations, median(body_length::DOUBLE) AS median_length,
       avg(stars_gained) AS mean_gain, median(stars_gained::DOUBLE) AS median_gain
FROM observed GROUP BY ALL
"""


def release_note_structure(spark: SparkSession, location: str) -> DataFrame:
    """Count lines, headings, list items and links in each release's notes, and flag mentions of breaking changes."""
    return notes.release_note_structure(Tables(spark, location).responses)


RELEASE_NOTE_STRUCTURE_SQL = f"""
WITH {sql.ELEMENTS_CTE},
notes AS (
    SELECT requested_name, element ->> 'tag_name' AS release_tag,
           if(json_type(element, '$.body') = 'VARCHAR', element ->> 'body', '') AS note,
           [trim(line, ' ' || chr(9) || chr(13)) FOR line IN string_split(note, chr(10))] AS lines
    FROM elements
    WHERE endpoint = 'releases' AND NOT is_draft AND json_type(element, '$.tag_name') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY requested_name, release_tag ORDER BY collected_at DESC, position) = 1
)
SELECT requested_name, release_tag, length(note)::INT AS body_length,
       len([line FOR line IN lines IF line <> ''])::INT AS text_lines,
       len([line FOR line IN lines IF regexp_matches(line, '^#{{1,6}} ')])::INT AS headings,
       len([line FOR line IN lines IF line[:2] IN ('- ', '* ')])::INT AS list_items,
       len(regexp_extract_all(note, 'https?://'))::INT AS links,
       contains(translate(note, 'BREAKING', 'breaking'), 'breaking') AS mentions_breaking
FROM notes
"""
