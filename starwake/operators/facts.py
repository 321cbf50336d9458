"""Denormalize the four stored tables into one fact table for reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    to_date,
)

from starwake.functions.nulls import known
from starwake.operators.contributors import MEMBER_KEY, with_previous_total
from starwake.operators.releases import first_copies
from starwake.operators.snapshots import with_totals_as_of, join_repositories


def repository_daily_facts(
    snapshots: DataFrame,
    repositories: DataFrame,
    releases: DataFrame,
    contributors: DataFrame,
) -> DataFrame:
    """Enrich each snapshot of a stored repository with release, contributor and contribution totals to date.

    Releases and contributors are pre-aggregated into daily deltas per repository. This avoids joining each
    snapshot to all earlier rows of its repository.
    """
    counters = snapshots.select(
        "repo_id", "snapshot_date", "stars", "forks", "open_issues"
    )
    totals = with_totals_as_of(
        counters,
        [
            _daily_releases(releases),
            _daily_new_contributors(contributors),
            _daily_contribution_deltas(contributors),
        ],
        releases_to_date=F.sum("releases"),
        last_release=F.max("latest"),
        contributors_to_date=F.sum("arrivals"),
        contributions_to_date=F.sum("work"),
    ).fillna(
        0, subset=["releases_to_date", "contributors_to_date", "contributions_to_date"]
    )
    return join_repositories(totals, repositories).select(
        "repo_id",
        "snapshot_date",
        "full_name",
        "language",
        "stars",
        "forks",
        "open_issues",
        "releases_to_date",
        datediff("snapshot_date", to_date("last_release.published_at")).alias(
            "days_since_release"
        ),
        col("last_release.body_length").alias("last_note_length"),
        "contributors_to_date",
        "contributions_to_date",
    )


def _daily_releases(releases: DataFrame) -> DataFrame:
    """Return the release count and ``latest`` release per repository and day. Timestamp ties go to the lowest id."""
    published = first_copies(releases).filter(known("published_at"))
    return published.groupBy(
        "repo_id", to_date("published_at").alias("snapshot_date")
    ).agg(
        count("*").alias("releases"),
        F.max(struct("published_at", bitwise_not("id"), "body_length")).alias("latest"),
    )


def _daily_new_contributors(contributors: DataFrame) -> DataFrame:
    valid_contributors = contributors.filter(known(*MEMBER_KEY, "snapshot_date"))
    first_seen = valid_contributors.groupBy(*MEMBER_KEY).agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    return first_seen.groupBy("repo_id", "snapshot_date").agg(
        count("*").alias("arrivals")
    )


def _daily_contribution_deltas(contributors: DataFrame) -> DataFrame:
    """Sum the changes in users' contribution totals per repository and day, including decreases."""
    delta = col("contributions") - coalesce("previous", lit(0))
    return (
        with_previous_total(contributors)
        .groupBy("repo_id", "snapshot_date")
        .agg(F.sum(delta).alias("work"))
    )
