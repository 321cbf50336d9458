"""Approximate queries backed by sketches of the largest tables."""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.publish import publish
from starwake.operators import sketches
from starwake.sources import scratch
from starwake.sources.tables import Tables


def approx_contributor_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct contributors per language and week, with totals, from persisted mergeable sketches."""
    tables = Tables(spark, location)
    weekly_sketches = sketches.contributor_sketches(
        tables.contributors, tables.repositories
    )
    published_sketches = publish(
        weekly_sketches,
        scratch.create_scratch_folder(spark, "sketches"),
        "contributor_sketches",
    )
    return sketches.approx_contributor_counts(published_sketches)


def approx_frequent_contributors(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy hitters: accounts, mostly bots, that each make up at least 0.1% of the contributor rows."""
    return sketches.approx_frequent_contributors(Tables(spark, location).contributors)


def approx_note_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate note-length percentiles per language, for choosing the experiment's cohort threshold."""
    tables = Tables(spark, location)
    return sketches.note_length_quantiles(tables.releases, tables.repositories)


APPROX_NOTE_LENGTH_QUANTILES_SQL = """
SELECT language, percentile, len(lengths) AS row_count,
       lengths[(len(lengths) * percentile + 99) // 100] AS approx_length
FROM (
    SELECT language, list(body_length ORDER BY body_length) AS lengths,
           unnest([10, 25, 50, 75, 90, 99]) AS percentile
    FROM releases JOIN repositories USING (repo_id) WHERE NOT is_prerelease AND body_length > 0 GROUP BY language
)
"""
