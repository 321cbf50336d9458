"""Publish results as Parquet tables for the dashboard."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc_nulls_first, lit

from starwake.operators import experiment, facts, leaderboards, trends
from starwake.operators.grids import create_literal_df
from starwake.session import run_concurrently
from starwake.sources import files, scratch
from starwake.sources.tables import Tables

logger = logging.getLogger(__name__)

SECTIONS: Mapping[str, Callable[[Tables], DataFrame]] = {
    "leaderboard": lambda t: leaderboards.build_flagged_leaderboard(
        t.snapshots, t.repositories, t.contributors
    ),
    "trends": lambda t: trends.adoption_metrics(t.snapshots, t.repositories),
    "experiment": lambda t: experiment.release_notes_ab_test(t.releases, t.snapshots),
}

_HEADLINE_COLUMNS = {
    "repos_tracked": "bigint",
    "top_stars": "int",
    "top_forks": "int",
    "top_stars_label": "string",
    "top_forks_label": "string",
    "trend_rows": "bigint",
    "selectable_names": "bigint",
}


@dataclass(frozen=True)
class RefreshResult:
    """A single row of headline metrics (null for failed sections) and the error message for each failed section."""

    headlines: DataFrame
    failures: Mapping[str, str]


def publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish a single DataFrame. See ``publish_together``."""
    return publish_together({name: df}, output_dir)[name]


def publish_together(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each result to ``<output_dir>/<name>.parquet``, replacing any previous version, and read it back.

    All results are fully staged before any is moved into place, so a failed write leaves the existing output intact.
    Previous versions are archived under ``_earlier``. Sorted results keep their order when files are read by name.
    """
    spark, output_dir = next(
        iter(results.values())
    ).sparkSession, files.require_location(output_dir, "the output")
    paths = {
        name: files.reserve_table_path(spark, files.join(output_dir, f"{name}.parquet"))
        for name in results
    }
    staging_dir = files.ManagedFolder(
        spark, files.join(output_dir, "_staging"), "results"
    )
    staging_paths = {name: files.join(staging_dir.path, name) for name in results}
    try:
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, staging_paths[name])
                for name, df in results.items()
            ),
        )
        version = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        for name, path in paths.items():
            if files.exists(spark, path):
                files.move(
                    spark, path, files.join(output_dir, "_earlier", name, version)
                )
            files.move(spark, staging_paths[name], path)
    finally:
        staging_dir.remove()
    return {
        name: spark.read.schema(results[name].schema).parquet(path)
        for name, path in paths.items()
    }


def publish_section(tables: Tables, output_dir: str, section: str) -> DataFrame:
    with scratch.scope():
        return publish(SECTIONS[section](tables), output_dir, section)


def refresh_dashboard(
    spark: SparkSession, location: str, output_dir: str
) -> RefreshResult:
    """Publish every section from the tables at ``location``. A failed section doesn't stop the others.

    A failed section keeps its previous output, as does ``headlines`` if it depends on that section. The ``status``
    table records which sections were refreshed and the errors for those that failed.
    """
    tables = Tables(spark, location)
    files.require_location(output_dir, "the dashboard's output")
    published, failures = {}, {}

    def try_publish_section(section: str) -> None:
        try:
            published[section] = publish_section(tables, output_dir, section)
        except Exception as error:
            logger.exception("The dashboard's %s could not be refreshed", section)
            failures[section] = f"{type(error).__name__}: {error}".splitlines()[0]

    run_concurrently(
        spark, (partial(try_publish_section, section) for section in SECTIONS)
    )
    headlines_df = _build_headlines(spark, published)
    summaries = {"status": _status(spark, failures)}
    if {"leaderboard", "trends"} <= published.keys():
        summaries["headlines"] = headlines_df
    return RefreshResult(
        publish_together(summaries, output_dir).get("headlines", headlines_df), failures
    )


def publish_daily_overviews(
    spark: SparkSession, location: str, output_dir: str
) -> DataFrame:
    """Publish ``daily_leaderboards`` and ``daily_headlines``, the dashboard overview as of each date.

    Returns the published headlines.
    """
    tables = Tables(spark, location)
    with scratch.scope():
        leaderboards_df = leaderboards.daily_leaderboards(
            tables.snapshots, tables.repositories, tables.contributors
        )
        sorted_df = leaderboards_df.orderBy(
            "snapshot_date",
            desc_nulls_first("penetration_score"),
            *leaderboards.DISPLAY_COLUMNS,
        )
        headlines_df = leaderboards.daily_headlines(leaderboards_df, tables.snapshots)
        published = publish_together(
            {"daily_leaderboards": sorted_df, "daily_headlines": headlines_df},
            output_dir,
        )
    return published["daily_headlines"]


def publish_daily_facts(
    spark: SparkSession, location: str, output_dir: str
) -> DataFrame:
    """Publish and return ``repository_daily_facts``, the wide fact table for reports and models."""
    tables = Tables(spark, location)
    with scratch.scope():
        facts_df = facts.repository_daily_facts(
            tables.snapshots, tables.repositories, tables.releases, tables.contributors
        )
        return publish(facts_df, output_dir, "repository_daily_facts")


def _status(spark: SparkSession, failures: Mapping[str, str]) -> DataFrame:
    rows = [
        {"section": name, "ok": name not in failures, "error": failures.get(name)}
        for name in SECTIONS
    ]
    return create_literal_df(spark, rows, {"error": "string"})


def _build_headlines(
    spark: SparkSession, published: Mapping[str, DataFrame]
) -> DataFrame:
    """Combine the headline metrics of the published sections into a single row."""
    metrics_df = spark.range(0).select(
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in _HEADLINE_COLUMNS.items()
        )
    )
    if "leaderboard" in published:
        metrics_df = metrics_df.unionByName(
            leaderboards.overview_kpis(published["leaderboard"]),
            allowMissingColumns=True,
        )
    if "trends" in published:
        trend_counts_df = published["trends"].agg(
            count("*").alias("trend_rows"),
            count_distinct("full_name").alias("selectable_names"),
        )
        metrics_df = metrics_df.unionByName(trend_counts_df, allowMissingColumns=True)
    return metrics_df.agg(*(F.max(name).alias(name) for name in _HEADLINE_COLUMNS))
