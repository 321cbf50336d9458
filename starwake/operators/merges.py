"""Merge incoming writes into the stored tables.

Every loaded row records its ``source``: the run, name and array position it came from. Imported history has a
null source, which sorts first. Precedence is determined by source rather than load order, so these merges are
idempotent and give the same result for late-arriving runs or any batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from starwake.functions.nulls import known
from starwake.operators import ordering
from starwake.operators.payloads import VISIT_KEY
from starwake.operators.releases import RELEASE_KEY

SNAPSHOT_KEY = ["repo_id", "snapshot_date"]
CONTRIBUTOR_KEY = ["repo_id", "username", "snapshot_date"]
COUNTER_COLUMNS = ["stars", "forks", "open_issues", "watchers"]


def _null_safe_order_key(source_column: str = "source") -> Column:
    """Wrap the source column in a struct so that ``min_by`` and ``max_by`` don't skip nulls."""
    return struct(source_column)


def get_latest_writes(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``source``."""
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*df.columns), _null_safe_order_key()).alias("row"))
        .select("row.*")
    )


def merge_repositories(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert repositories, keeping the earliest names and timestamps and the latest description and language."""
    immutable_fields = struct(
        "name", "full_name", "created_at", "collected_at", "first_source"
    )
    mutable_fields = struct("description", "language", "source")
    return (
        stored.unionByName(
            writes.withColumn("first_source", col("source")), allowMissingColumns=True
        )
        .groupBy("repo_id")
        .agg(
            min_by(immutable_fields, _null_safe_order_key("first_source")).alias(
                "fixed"
            ),
            max_by(mutable_fields, _null_safe_order_key()).alias("refreshed"),
        )
        .select("repo_id", "fixed.*", "refreshed.*")
    )


def merge_snapshots(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert snapshots by repository and date. The latest write overwrites all four counters, even with nulls."""
    return get_latest_writes(
        stored.unionByName(writes, allowMissingColumns=True), SNAPSHOT_KEY
    )


def merge_contributors(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert named contributors, replacing all earlier rows with the same key, and append anonymous writes once.

    Imported rows that aren't replaced are preserved, including duplicates. A single shuffle range-partitions the
    rows by date and repository, so they compress well and can be written without another repartition.
    """
    combined = stored.unionByName(writes, allowMissingColumns=True)
    keys = ["snapshot_date", "repo_id", "username", "anonymous_source"]
    latest_first = (
        Window.partitionBy(*keys)
        .orderBy(desc("source"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_replaced = known(*CONTRIBUTOR_KEY) & first(known("source")).over(latest_first)
    return (
        combined.withColumn("anonymous_source", when(~known("username"), col("source")))
        .repartitionByRange(*keys)
        .withColumn(
            "stays",
            when(known("source"), row_number().over(latest_first) == 1).otherwise(
                ~is_replaced
            ),
        )
        .filter("stays")
        .select(combined.columns)
    )


def get_stored_sources(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the ``source`` of each stored row written by one of the given visits."""
    sources = stored.filter(known("source")).select(
        "source", *(f"source.{column}" for column in VISIT_KEY)
    )
    return sources.join(
        visits.select(VISIT_KEY).hint("merge"), VISIT_KEY, "left_semi"
    ).select("source")


def find_new_release_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the release writes not appended by an earlier load, even if the release itself is already stored."""
    return writes.join(
        stored.filter(known("source")).select("source"), "source", "left_anti"
    )


def find_new_releases(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the earliest write of each release that is not yet stored."""
    release_key = struct(*RELEASE_KEY).alias("release")
    first_writes = writes.groupBy(release_key).agg(
        min_by(struct(*writes.columns), "source").alias("row")
    )
    stored_releases = stored.select(RELEASE_KEY).distinct().select(release_key)
    return first_writes.join(stored_releases, "release", "left_anti").select("row.*")


def snapshot_change_feed(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Classify each write as insert, update or unchanged against the previous stored or incoming version.

    Any number of names can resolve to one repository, so a key's writes are compared in blocks to handle skew.
    """
    overwritten = stored.join(
        writes.select(SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_semi"
    )
    versions = overwritten.unionByName(writes, allowMissingColumns=True).select(
        *SNAPSHOT_KEY, "source", struct(*COUNTER_COLUMNS).alias("new")
    )
    with_previous = ordering.with_lookback_window(
        versions,
        SNAPSHOT_KEY,
        ["source"],
        1,
        lambda window: {"old": lag("new").over(window)},
    )
    old, new = col("old"), col("new")
    return with_previous.filter(known("source")).select(
        *(f"source.{column}" for column in VISIT_KEY),
        *SNAPSHOT_KEY,
        when(old.isNull(), "insert")
        .when(old == new, "unchanged")
        .otherwise("update")
        .alias("change_type"),
        old.stars.alias("old_stars"),
        new.stars.alias("new_stars"),
        old.forks.alias("old_forks"),
        new.forks.alias("new_forks"),
    )
