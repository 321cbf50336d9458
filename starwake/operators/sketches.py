"""Sketches and other low-cost summaries of the two largest tables, contributors and releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from starwake.functions.dates import week_start
from starwake.functions.nulls import known
from starwake.functions.text import is_bot
from starwake.operators import ordering, skew
from starwake.operators.market import grouping_level
from starwake.operators.releases import eligible_releases
from starwake.sources.scratch import materialize

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# Per-task sketches are first merged into this many groups to avoid sending them all to a single task.
_MERGE_GROUPS = 256


def contributor_sketches(contributors: DataFrame, repositories: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of usernames per language and week."""
    weekly_users = (
        contributors.filter(known("repo_id", "username", "snapshot_date"))
        .select(
            "repo_id",
            week_start("snapshot_date").alias("week_start"),
            xxhash64("username").alias("user"),
        )
        .distinct()
    )
    return (
        skew.salted_join(
            weekly_users,
            repositories.select("repo_id", "language"),
            ["repo_id"],
            "user",
        )
        .groupBy("language", "week_start")
        .agg(hll_sketch_agg("user", HLL_PRECISION).alias("sketch"))
    )


def approx_contributor_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct usernames by language and week, by each separately, and overall."""
    return (
        sketches.cube("language", "week_start")
        .agg(
            grouping_level(language="language", week_start="week"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_contributors"),
        )
        .select("grouping_level", "language", "week_start", "approx_contributors")
    )


def approx_frequent_contributors(
    contributors: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find accounts with at least ``min_share`` of the rows that have a non-null username.

    Runs in one pass and shuffles only frequent-items sketches, sized so that their combined error is under a
    quarter of ``min_share``. A cutoff at three quarters of ``min_share`` therefore gives no false negatives,
    and no false positives below half of ``min_share``.
    """
    frequent_items = expr(
        f"approx_top_k(username, {round(8 / min_share)}, {round(40 / min_share)})"
    )
    partial_counts = materialize(
        contributors.filter(known("username"))
        .select("username", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), frequent_items.alias("frequent"))
    )
    return (
        partial_counts.select(inline("frequent").alias("username", "rows"))
        .groupBy("username")
        .agg(F.sum("rows").alias("approx_rows"))
        .filter(
            col("approx_rows")
            >= partial_counts.agg(F.sum("rows")).scalar() * min_share * 0.75
        )
        .withColumn("is_bot", is_bot())
    )


def note_length_quantiles(
    releases: DataFrame,
    repositories: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute note length percentiles per language over all eligible release rows, including duplicates.

    Rows are pre-aggregated into counts per repository and length before the join. The histogram is already
    about as small as a quantile sketch and gives exact nearest-rank percentiles.
    """
    length_counts = (
        eligible_releases(releases).groupBy("repo_id", "body_length").count()
    )
    histogram = (
        skew.salted_join(
            length_counts,
            repositories.select("repo_id", "language"),
            ["repo_id"],
            "body_length",
        )
        .groupBy("language", "body_length")
        .agg(F.sum("count").alias("rows"))
    )
    rank = ceil(col("rows_total") * col("percentile") / 100)
    return (
        ordering.with_cumulative_counts(
            materialize(histogram), ["language"], "body_length"
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .groupBy("language", "percentile")
        .agg(
            F.sum("rows").alias("row_count"),
            ordering.nth_smallest("body_length", rank).alias("approx_length"),
        )
    )
