"""Repository adoption metrics by language, owner and age cohort."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    covar_pop,
    greatest,
    grouping,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from starwake.functions.nulls import known
from starwake.functions.scores import DEFAULT_WEIGHTS, ScoreWeights
from starwake.functions.statistics import round_half_even
from starwake.functions.text import owner
from starwake.operators import ordering, skew
from starwake.operators.contributors import with_contributor_count, with_member_rows
from starwake.operators.grids import left_join_to_grid
from starwake.operators.snapshots import last_known, latest_snapshots, join_repositories
from starwake.sources.scratch import materialize

CORRELATION_METRICS = ("contributor_count", "forks", "open_issues", "stars", "watchers")


def language_market_share(
    snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each language's daily share of the total score and the Herfindahl index across its repositories."""
    language_totals = materialize(
        join_repositories(snapshots.filter(known("stars", "forks")), repositories)
        .groupBy("snapshot_date", "language")
        .agg(
            count("*").alias("repos"),
            F.sum(weights.points()).alias("points"),
            F.sum(F.pow(weights.points(), 2)).alias("squared_points"),
        )
    )
    return skew.with_group_stats(
        language_totals, ["snapshot_date"], "language", all_points=F.sum("points")
    ).select(
        "snapshot_date",
        "language",
        "repos",
        (col("points") / weights.divisor).alias("total_score"),
        try_divide("points", "all_points").alias("market_share"),
        try_divide("squared_points", F.pow("points", 2)).alias("concentration"),
    )


def grouping_level(**labels: str) -> Column:
    """Label a cube's grouping set by joining its column labels with '_', or 'total' for the grand total."""
    level_name = concat_ws(
        "_", *(when(grouping(column) == 0, label) for column, label in labels.items())
    )
    return when(level_name == "", "total").otherwise(level_name).alias("grouping_level")


def owner_language_rollup(
    snapshots: DataFrame, repositories: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Aggregate the latest date's stars, forks and distinct contributors over a cube of owner and language."""
    current_repos = join_repositories(latest_snapshots(snapshots), repositories).select(
        "repo_id", owner().alias("owner"), "language", "stars", "forks"
    )
    return (
        with_member_rows(current_repos, contributors, ["owner", "language"])
        .cube("owner", "language")
        .agg(
            grouping_level(owner="owner", language="language"),
            count("repo_id").alias("repos"),
            F.sum("stars").alias("stars"),
            F.sum("forks").alias("forks"),
            count_distinct("username").alias("contributor_count"),
        )
        .select(
            "grouping_level",
            "owner",
            "language",
            "repos",
            "stars",
            "forks",
            "contributor_count",
        )
    )


def adoption_by_age(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Compare each repository's latest star count with its cohort, defined by creation year and language."""
    cohort_keys = ["created_year", "language"]
    repo_stars = materialize(
        repositories.filter(known("created_at"))
        .join(last_known(snapshots, "stars"), "repo_id")
        .select(
            "repo_id", year("created_at").alias("created_year"), "language", "stars"
        )
    )
    rank_counts = materialize(
        ordering.with_rank_counts(repo_stars, cohort_keys, "stars", "repo_id")
    )
    return skew.with_group_stats(
        rank_counts, cohort_keys, "repo_id", cohort_median=ordering.median("stars")
    ).select(
        "repo_id",
        *cohort_keys,
        "stars",
        col("rows_total").alias("cohort_size"),
        "cohort_median",
        (col("rows_before") / greatest(col("rows_total") - 1, lit(1))).alias(
            "star_percentile"
        ),
    )


def metric_correlations(snapshots: DataFrame, contributors: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between metrics on the latest date.

    Ranks are computed per pair, over the snapshots in which both metrics are non-null.
    """
    pairs = list(combinations(CORRELATION_METRICS, 2))
    keys = ["metric_a", "metric_b"]
    latest_metrics = materialize(
        with_contributor_count(latest_snapshots(snapshots), contributors)
    )
    pair_structs = [
        struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            col(a).cast("long").alias("a"),
            col(b).cast("long").alias("b"),
        ).alias(f"{a}_{b}")
        for a, b in pairs
    ]
    pair_values = (
        latest_metrics.unpivot("repo_id", pair_structs, "pair", "point")
        .select("repo_id", "point.*")
        .filter(known("a", "b"))
    )
    for column in ("a", "b"):
        rank_counts = ordering.with_rank_counts(pair_values, keys, column, "repo_id")
        pair_values = rank_counts.select(
            *pair_values.columns, ordering.mid_rank().alias(f"rank_{column}")
        )
    correlations = pair_values.groupBy(*keys).agg(
        count("*").alias("repos"),
        _safe_correlation("a", "b").alias("pearson"),
        _safe_correlation("rank_a", "rank_b").alias("spearman"),
    )
    return left_join_to_grid(
        correlations, [dict(zip(keys, pair)) for pair in pairs]
    ).fillna(0, subset="repos")


def _safe_correlation(a: str, b: str) -> Column:
    """Return Pearson's coefficient to six decimal places, or null instead of an error if either column is constant."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(both_vary, round_half_even(coefficient, 6))
