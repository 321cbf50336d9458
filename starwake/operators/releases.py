"""Deduplicate the release log and look up star counts around each release.

Every collection run stores the latest releases again, so the log contains many duplicates. Operators deduplicate
with a map-side aggregation before any join or sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    try_divide,
    when,
)

from starwake.functions.dates import MICROS_PER_DAY, epoch_micros
from starwake.functions.nulls import known
from starwake.operators import ordering
from starwake.operators.grids import cross_join_values

# Rows with the same non-null repo_id and the same tag are duplicates of one release. Null tags compare equal.
RELEASE_KEY = ["repo_id", "release_tag"]
HORIZON_DAYS = 7


def release_date() -> Column:
    return to_date("published_at").alias("release_date")


def eligible_releases(releases: DataFrame) -> DataFrame:
    """Filter to stable releases with notes and add ``release_date``. Rows with a null flag or length are dropped."""
    return releases.filter(~col("is_prerelease") & (col("body_length") > 0)).select(
        "*", release_date()
    )


def first_copies(releases: DataFrame) -> DataFrame:
    """Deduplicate releases, keeping the first stored row of each. Rows with a null ``repo_id`` are dropped."""
    return (
        releases.filter(known("repo_id"))
        .groupBy(*RELEASE_KEY)
        .agg(*_first_copy_aggregates("published_at", "body_length", "is_prerelease"))
    )


def compact(releases: DataFrame) -> DataFrame:
    """Deduplicate the log, returning each release's first row, its row count and whether its duplicates differ.

    A row with a null ``repo_id`` can't be matched to any other, so it is kept as a separate release.
    """
    orphan_id = when(col("repo_id").isNull(), col("id")).alias("own_release")
    content_columns = ["release_name", "published_at", "body_length", "is_prerelease"]
    # Grouping by the strings allows a hash aggregation over the full log; aggregating them would force a sort.
    versions = releases.groupBy(*RELEASE_KEY, orphan_id, *content_columns).agg(
        *_first_copy_aggregates("collected_at"), count("*").alias("copies")
    )
    change_flags = [
        F.min(column) != F.max(column) for column in ("body_length", "is_prerelease")
    ]
    return (
        versions.groupBy(*RELEASE_KEY, "own_release")
        .agg(
            *_first_copy_aggregates(*content_columns, "collected_at"),
            F.sum("copies").alias("copies"),
            coalesce(change_flags[0] | change_flags[1], lit(False)).alias("edited"),
        )
        .select(
            "id", *RELEASE_KEY, *content_columns, "collected_at", "copies", "edited"
        )
    )


def _first_copy_aggregates(*columns: str) -> list[Column]:
    return [
        F.min("id").alias("id"),
        *(min_by(column, "id").alias(column) for column in columns),
    ]


def get_dates_near_releases(
    releases: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return distinct ``(repo_id, snapshot_date)`` pairs from ``min_offset`` to ``max_offset`` days after a release."""
    release_dates = (
        releases.filter(known("repo_id", "published_at"))
        .select("repo_id", release_date())
        .distinct()
    )
    with_offsets = cross_join_values(
        release_dates, "offset", range(min_offset, max_offset + 1)
    )
    return with_offsets.select(
        "repo_id", date_add("release_date", "offset").alias("snapshot_date")
    ).distinct()


def with_stars_at_offset(
    releases: DataFrame,
    snapshots: DataFrame,
    name: str,
    days_after: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Add the star count from the snapshot exactly ``days_after`` the release date as ``name``.

    ``has_<name>`` distinguishes a null star count from a missing snapshot, which only a left join keeps.
    Multiple calls in one query share a single shuffle of the snapshots.
    """
    star_counts = snapshots.select(
        "repo_id",
        "snapshot_date",
        col("stars").alias(name),
        lit(True).alias(f"has_{name}"),
    )
    return (
        releases.withColumn("snapshot_date", date_add("release_date", days_after))
        .join(star_counts, ["repo_id", "snapshot_date"], how)
        .drop("snapshot_date")
    )


def with_star_gain(
    releases: DataFrame, snapshots: DataFrame, days_after: Column | int = HORIZON_DAYS
) -> DataFrame:
    """Keep releases with snapshots on the release date and ``days_after`` it; add both star counts and the gain."""
    baseline = with_stars_at_offset(releases, snapshots, "stars_before", 0)
    return with_stars_at_offset(
        baseline, snapshots, "stars_after", days_after
    ).withColumn("stars_gained", stars_gained())


def stars_gained() -> Column:
    return col("stars_after").cast("long") - col("stars_before")


def release_impact_asof(
    releases: DataFrame,
    snapshots: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    tolerance_days: int = 3,
) -> DataFrame:
    """Compute each release's star gain between the nearest snapshots up to ``tolerance_days`` outside its horizon.

    The tolerance is small, so the as-of join is implemented as an equi-join on each candidate date.
    """
    offsets = [
        *range(-tolerance_days, 1),
        *range(horizon_days, horizon_days + tolerance_days + 1),
    ]
    candidates = cross_join_values(
        eligible_releases(first_copies(releases)).filter(known("release_date")),
        "offset",
        offsets,
    )
    offset = col("offset")
    before_offset = when(known("stars") & (offset <= 0), offset)
    after_offset = when(known("stars") & (offset > 0), offset)
    return (
        with_stars_at_offset(candidates, snapshots, "stars", offset, "left")
        .groupBy("id", "repo_id", "release_date")
        .agg(
            date_add("release_date", F.max(before_offset)).alias("before_date"),
            date_add("release_date", F.min(after_offset)).alias("after_date"),
            (
                min_by("stars", after_offset).cast("long")
                - max_by("stars", before_offset)
            ).alias("stars_gained"),
        )
        .withColumn(
            "gain_per_7_days",
            col("stars_gained") * 7 / datediff("after_date", "before_date"),
        )
    )


def release_cadence(releases: DataFrame) -> DataFrame:
    """Summarize release frequency and release note length per repository.

    The number of releases per repository is unbounded, so the gaps and their median are computed in blocks.
    """
    timestamp_stats = (
        first_copies(releases)
        .filter(known("published_at"))
        .groupBy("repo_id", "published_at")
        .agg(
            count("*").alias("releases"),
            count_if("is_prerelease").alias("prereleases"),
            count("body_length").alias("notes"),
            F.sum("body_length").alias("note_length"),
        )
        .withColumn("micros", epoch_micros(col("published_at")))
    )
    partitioned_stats = ordering.range_partition(timestamp_stats, ["repo_id", "micros"])
    totals = partitioned_stats.groupBy("repo_id").agg(
        F.sum("releases").alias("release_count"),
        F.sum("prereleases").alias("prerelease_count"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        try_divide(F.sum("note_length"), F.sum("notes")).alias("mean_body_length"),
    )
    gaps = ordering.build_sparse_cumulative_histogram(
        _count_release_gaps(partitioned_stats), ["repo_id"], "gap", weight="gaps"
    )
    gap_stats = gaps.groupBy("repo_id").agg(
        (ordering.median("gap") / MICROS_PER_DAY).alias("median_gap_days"),
        (F.max("gap") / MICROS_PER_DAY).alias("longest_gap_days"),
    )
    return totals.join(gap_stats, "repo_id", "left").select(
        "repo_id",
        "release_count",
        "prerelease_count",
        "first_published_at",
        "last_published_at",
        "median_gap_days",
        "longest_gap_days",
        "mean_body_length",
    )


def _count_release_gaps(partitioned_stats: DataFrame) -> DataFrame:
    """Return the gaps between consecutive releases in microseconds, with counts. Tied timestamps have a gap of 0."""
    max_timestamp = ordering.Fold.max("micros")
    with_previous = ordering.with_running(
        partitioned_stats, ["repo_id"], "micros", col("_range"), last=max_timestamp
    )
    gap_to_previous = struct(
        (col("micros") - col("last_before")).alias("gap"), lit(1).alias("gaps")
    )
    zero_gaps = struct(lit(0).alias("gap"), (col("releases") - 1).alias("gaps"))
    return with_previous.select(
        "repo_id", inline(array(gap_to_previous, zero_gaps))
    ).filter(col("gaps") > 0)
