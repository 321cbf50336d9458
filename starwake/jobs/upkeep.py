"""Maintenance jobs: archive responses, compact storage and refresh derived tables."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starwake.functions.nulls import known
from starwake.jobs import setup
from starwake.operators import payloads, releases
from starwake.operators.merges import SNAPSHOT_KEY
from starwake.operators.trends import MOMENTUM_ROWS, with_star_trend
from starwake.sources import schemas
from starwake.sources.parquet_table import (
    ParquetTable,
    build_partition_filter,
    align_to_schema,
    upsert_by_key,
)
from starwake.sources.schemas import RESPONSE_KEY, STAR_TRENDS, VISIT_KEY
from starwake.sources.scratch import materialize, scope
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse

_COMPACTION_COLUMNS = {"copies": "bigint", "edited": "boolean"}
# More buckets balance the tasks better, but produce smaller files.
_BUCKETS_PER_PARTITION = 4


def archive_responses(landed_df: DataFrame, archive: ParquetTable) -> None:
    """Deduplicate landed responses and append those not yet archived. Landed files are left in place.

    Response bodies are shuffled once, by run and hash bucket, which co-locates them with their duplicates and the
    archived keys. Each task gets only a few buckets, so it writes to few partition directories.
    """
    with scope():
        sizes_df = materialize(payloads.estimate_row_sizes(landed_df))
        archived_df = (
            archive.open()
            .read()
            .filter(build_partition_filter(sizes_df, "snapshot_date"))
        )
        responses_df, num_partitions = payloads.deduplicate_and_estimate_partitions(
            landed_df, sizes_df
        )
        max_run_bytes = (
            sizes_df.groupBy("collected_at")
            .agg(F.sum("bytes").alias("total"))
            .agg(F.max("total"))
            .first()[0]
        )
    num_buckets = math.ceil(
        (max_run_bytes or 1) * _BUCKETS_PER_PARTITION / payloads.PARTITION_BYTES
    )
    value_aggs = [
        first(column).alias(column)
        for column in archive.spec.columns
        if column not in RESPONSE_KEY
    ]
    unarchived_df = (
        responses_df.unionByName(
            archived_df.select(*RESPONSE_KEY, lit(True).alias("archived")),
            allowMissingColumns=True,
        )
        .withColumn("lane", pmod(xxhash64("requested_name"), lit(num_buckets)))
        .repartition(num_partitions, "collected_at", "lane")
        .groupBy(*RESPONSE_KEY, "lane")
        .agg(*value_aggs, count("archived").alias("times_archived"))
        .filter(col("times_archived") == 0)
    )
    archive.append(unarchived_df.select(*archive.spec.columns), clustered=True)


def archive_summary(archived_df: DataFrame) -> DataFrame:
    """Summarize archived responses by date and endpoint."""
    return archived_df.groupBy("snapshot_date", "endpoint").agg(
        count("*").alias("responses"),
        count_distinct("collected_at").alias("runs"),
        count_if(col("body").isNull()).alias("null_bodies"),
        count_if(col("body") == "").alias("empty_bodies"),
        coalesce(F.sum(length("body")), lit(0)).alias("body_chars"),
        F.max("landed_at").alias("last_landed_at"),
    )


def compact_releases(tables: Tables, destination: str) -> DataFrame:
    """Deduplicate the release log, write it to the ``releases`` table at ``destination`` and return it.

    The result is fully staged first, so ``destination`` may be the source location.
    Before any rows are removed, the log's visit keys and ids are recorded in the destination ledger, so later loads
    neither reload a visit nor reuse an id.
    """
    target = Warehouse(tables.spark, destination)
    compacted_table = ParquetTable(
        tables.spark, destination, target.releases.spec.extended(**_COMPACTION_COLUMNS)
    ).open()
    releases_df = Warehouse(tables.spark, tables.location).releases.read()
    loaded_visits_df = releases_df.filter(known("run_date")).select(
        "run_date", *(f"source.{column}" for column in VISIT_KEY)
    )
    target.ledger.compacted_visits.append(loaded_visits_df.distinct())
    setup.record_release_ids(target, releases_df)
    compacted_table.replace(
        align_to_schema(releases.compact(releases_df), compacted_table.spec),
        whole_table=True,
    )
    return compacted_table.read().select(
        *schemas.RELEASES.columns, *_COMPACTION_COLUMNS
    )


def build_trends(trends_table: ParquetTable, snapshots_df: DataFrame) -> None:
    """Rebuild the entire trend table from the snapshots."""
    trends_table.overwrite(with_star_trend(snapshots_df).select(*STAR_TRENDS.columns))


def refresh_trends(
    trends_table: ParquetTable, changed_snapshots_df: DataFrame
) -> DataFrame:
    """Incrementally update the trend table from new, corrected and late-arriving snapshots (one row per key).

    Returns the upserted trend rows. Only their date partitions are rewritten.
    """
    trends_table.open()
    updates_df = materialize(
        changed_snapshots_df.select(*SNAPSHOT_KEY, struct("stars").alias("written"))
    )
    start_date = updates_df.agg(F.min("snapshot_date")).first()[0] or date.max
    metrics = struct("stars", "daily_star_growth", "star_momentum")
    existing_df = _read_lookback_history(
        trends_table.read(), updates_df, start_date
    ).select(*SNAPSHOT_KEY, metrics.alias("before"))
    stars = when(col("written").isNull(), col("before.stars")).otherwise(
        col("written.stars")
    )
    changes_df = materialize(
        with_star_trend(
            existing_df.join(updates_df, SNAPSHOT_KEY, "full").withColumn(
                "stars", stars
            )
        )
        .filter(
            (col("snapshot_date") >= start_date) & ~metrics.eqNullSafe(col("before"))
        )
        .select(
            *SNAPSHOT_KEY,
            when(col("before").isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            "stars",
            "daily_star_growth",
            "star_momentum",
        )
    )
    trends_table.merge(changes_df.drop("change_type"), upsert_by_key(SNAPSHOT_KEY))
    return changes_df


def _read_lookback_history(
    trends_df: DataFrame, updates_df: DataFrame, start_date: date
) -> DataFrame:
    """Return the updated repositories' rows from ``start_date`` on, plus at least one momentum window of lookback.

    Recent dates cover most repositories. Older rows are shuffled only for repositories that are new or have gaps.
    """
    snapshot_date = col("snapshot_date")
    lookback_start = start_date - timedelta(days=2 * MOMENTUM_ROWS)
    updated_repos_df = updates_df.select("repo_id").distinct()
    recent_df = trends_df.filter(snapshot_date >= lookback_start)
    full_window_repos_df = (
        recent_df.filter(snapshot_date < start_date)
        .groupBy("repo_id")
        .count()
        .filter(col("count") >= MOMENTUM_ROWS)
    )
    partial_window_repos_df = updated_repos_df.join(
        full_window_repos_df, "repo_id", "left_anti"
    )
    older_df = trends_df.filter(snapshot_date < lookback_start).join(
        materialize(partial_window_repos_df), "repo_id", "left_semi"
    )
    return recent_df.join(updated_repos_df, "repo_id", "left_semi").unionByName(
        older_df
    )
