"""Current, historical and per-language repository leaderboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    every,
    lit,
    when,
)

from starwake.functions.nulls import known
from starwake.functions.scores import DEFAULT_WEIGHTS, ScoreWeights
from starwake.functions.text import with_thousands_separators
from starwake.operators import ordering, skew
from starwake.operators.contributors import MEMBER_KEY, members, with_contributor_count
from starwake.operators.snapshots import (
    with_totals_as_of,
    snapshot_window,
    lag_by_days,
    last_known,
    latest_date,
    latest_snapshots,
    join_repositories,
)
from starwake.sources.scratch import materialize

TOP_N_PER_LANGUAGE = 10
# Repository ids that match on all of these columns are merged into one leaderboard row.
DISPLAY_COLUMNS = ["full_name", "language", "stars", "forks", "open_issues"]


def top_repos_summary(
    snapshots: DataFrame,
    repositories: DataFrame,
    contributors: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the leaderboard for the latest date, sorted by descending score with nulls first.

    Ids that match on all display columns are merged. ``contributor_count`` includes everyone ever recorded. It is
    aggregated per id before any join, and recomputed only for the rare merged rows.
    """
    leaderboard = join_repositories(latest_snapshots(snapshots), repositories).select(
        "repo_id", *DISPLAY_COLUMNS
    )
    deduped, id_mapping = _merge_duplicate_repos(leaderboard, DISPLAY_COLUMNS)
    with_counts = _recount_merged_members(
        with_contributor_count(deduped, contributors),
        members(contributors).join(id_mapping, "repo_id"),
        [],
    )
    return with_counts.select(
        *DISPLAY_COLUMNS, "contributor_count", weights.score()
    ).orderBy(desc_nulls_first("penetration_score"), *DISPLAY_COLUMNS)


def build_flagged_leaderboard(
    snapshots: DataFrame,
    repositories: DataFrame,
    contributors: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return ``top_repos_summary`` with ``is_top`` set on every row tied for the highest score."""
    scores = join_repositories(latest_snapshots(snapshots), repositories).select(
        weights.score()
    )
    top_score = scores.agg(F.max("penetration_score")).scalar()
    return top_repos_summary(snapshots, repositories, contributors, weights).withColumn(
        "is_top", _is_top_score(top_score)
    )


def daily_leaderboards(
    snapshots: DataFrame,
    repositories: DataFrame,
    contributors: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the ``build_flagged_leaderboard`` result as of each date. Contributors with a null date always count."""
    first_seen_date = when(every(known("snapshot_date")), F.min("snapshot_date")).alias(
        "since"
    )
    first_seen = materialize(
        contributors.filter(known(*MEMBER_KEY))
        .groupBy(*MEMBER_KEY)
        .agg(first_seen_date)
    )
    new_member_counts = first_seen.groupBy(
        "repo_id", col("since").alias("snapshot_date")
    ).agg(count("*").alias("arrivals"))
    with_counts = with_totals_as_of(
        snapshots, [new_member_counts], contributor_count=F.sum("arrivals")
    ).fillna(0, subset="contributor_count")

    keys = ["snapshot_date", *DISPLAY_COLUMNS]
    leaderboard = materialize(
        join_repositories(with_counts, repositories).select(
            "repo_id", *keys, "contributor_count"
        )
    )
    deduped, id_mapping = _merge_duplicate_repos(
        leaderboard, keys, F.max("contributor_count").alias("contributor_count")
    )
    members_to_date = first_seen.join(id_mapping, "repo_id").filter(
        ~known("since") | (col("since") <= col("snapshot_date"))
    )
    recounted = _recount_merged_members(deduped, members_to_date, ["snapshot_date"])
    scored = materialize(recounted.select(*keys, "contributor_count", weights.score()))
    top_scores = scored.groupBy("snapshot_date").agg(
        F.max("penetration_score").alias("top_score")
    )
    # Safe to broadcast: there is only one row per date.
    flagged = scored.join(broadcast(top_scores), "snapshot_date").withColumn(
        "is_top", _is_top_score(col("top_score"))
    )
    return flagged.drop("top_score")


def daily_headlines(leaderboards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate ``daily_leaderboards`` into KPIs per snapshot date, including dates with an empty leaderboard."""
    dates = snapshots.select("snapshot_date").distinct()
    return (
        leaderboards.unionByName(dates, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            count("is_top").alias("repos_tracked"),
            F.max("stars").alias("top_stars"),
            F.max("forks").alias("top_forks"),
            F.max("penetration_score").alias("top_score"),
            count_if("is_top").alias("flagged_rows"),
            F.min(when(col("is_top"), col("full_name"))).alias("top_name"),
            coalesce(F.sum("contributor_count"), lit(0)).alias("contributor_total"),
        )
    )


def _merge_duplicate_repos(
    leaderboard: DataFrame, keys: list[str], *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on ``keys``, keeping the lowest ``repo_id`` of each group.

    Also returns a mapping from each id in a duplicate group to that lowest id, as ``row_id``.
    """
    deduped = leaderboard.groupBy(*keys).agg(
        F.min("repo_id").alias("repo_id"), count("*").alias("ids"), *agg_exprs
    )
    duplicate_groups = deduped.filter(col("ids") > 1).select(
        *keys, col("repo_id").alias("row_id")
    )
    return deduped, skew.split_join(
        leaderboard.select("repo_id", *keys), duplicate_groups, keys
    )


def _recount_merged_members(
    leaderboard: DataFrame, merged_members: DataFrame, keys: list[str]
) -> DataFrame:
    """Recompute ``contributor_count`` for merged rows as the distinct count across all of their ids."""
    grouped = merged_members.groupBy(*keys, col("row_id").alias("repo_id"))
    joined = leaderboard.join(
        grouped.agg(count_distinct("username").alias("together")),
        [*keys, "repo_id"],
        "left",
    )
    return joined.withColumn(
        "contributor_count", coalesce("together", "contributor_count")
    )


def _is_top_score(top_score: Column) -> Column:
    return coalesce(col("penetration_score") == top_score, lit(False))


def overview_kpis(leaderboard: DataFrame) -> DataFrame:
    """Return the leaderboard's row count and its maximum stars and forks, which may come from different rows."""
    kpis = leaderboard.agg(
        count("*").alias("repos_tracked"),
        F.max("stars").alias("top_stars"),
        F.max("forks").alias("top_forks"),
    )
    return kpis.withColumns(
        {
            f"{name}_label": with_thousands_separators(name)
            for name in ("top_stars", "top_forks")
        }
    )


def top_score_flag(
    snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Number the latest date's repositories in display order and flag all that tie for the top score."""
    leaderboard = join_repositories(latest_snapshots(snapshots), repositories).select(
        "repo_id", "full_name", "language", weights.score()
    )
    numbered = ordering.with_global_row_number(
        leaderboard, [desc_nulls_first("penetration_score"), "full_name", "repo_id"]
    )
    top_score = numbered.agg(F.max("penetration_score")).scalar()
    return numbered.withColumn("is_top", _is_top_score(top_score))


def trending_repos(
    snapshots: DataFrame,
    repositories: DataFrame,
    days: int = 7,
    limit: int = TOP_N_PER_LANGUAGE,
) -> DataFrame:
    """Return the repositories that gained the most stars over the past ``days``, per date and language."""
    gains = snapshots.withColumn(
        "stars_gained", col("stars").cast("long") - lag_by_days("stars", days)
    )
    growing_repos = join_repositories(
        gains.filter(col("stars_gained") > 0), repositories
    )
    top_repos = ordering.top_n_per_group(
        growing_repos,
        ["snapshot_date", "language"],
        [desc("stars_gained"), "repo_id"],
        limit,
    )
    return top_repos.select(
        "snapshot_date",
        "language",
        "position",
        "repo_id",
        "full_name",
        "stars",
        "stars_gained",
    )


def language_leaders(
    repo_snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    limit: int = TOP_N_PER_LANGUAGE,
) -> DataFrame:
    """Return the highest-scoring repositories per language. Expects one snapshot per repository."""
    scored = join_repositories(repo_snapshots, repositories).select(
        "*", weights.score()
    )
    top_repos = ordering.top_n_per_group(
        scored, ["language"], [desc("penetration_score"), "repo_id"], limit
    )
    return top_repos.select(
        "language",
        "position",
        "repo_id",
        "full_name",
        "snapshot_date",
        "penetration_score",
    )


def leaderboard_history(
    snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    days: int = 7,
) -> DataFrame:
    """Return each repository's daily rank, rank improvement over the past ``days``, and best rank to date."""
    valid_snapshots = snapshots.filter(known("stars", "forks")).join(
        repositories, "repo_id", "left_semi"
    )
    cumulative_window = snapshot_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _with_score_rank(valid_snapshots, ["snapshot_date"], weights).select(
        "repo_id",
        "snapshot_date",
        weights.score(),
        "score_rank",
        (lag_by_days("score_rank", days) - col("score_rank")).alias("rank_change"),
        F.min("score_rank").over(cumulative_window).alias("best_rank"),
    )


def latest_known_leaderboard(
    snapshots: DataFrame,
    repositories: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank all repositories by their latest non-null counters and report how stale those counters are."""
    counters = last_known(snapshots, "stars", "forks").join(
        repositories, "repo_id", "left_semi"
    )
    ranked = _with_score_rank(materialize(counters), [], weights)
    return repositories.join(ranked, "repo_id", "left").select(
        "repo_id",
        "full_name",
        "snapshot_date",
        "stars",
        "forks",
        datediff(latest_date(snapshots), "snapshot_date").alias("days_stale"),
        weights.score(),
        "score_rank",
    )


def _with_score_rank(
    df: DataFrame, keys: list[str], weights: ScoreWeights
) -> DataFrame:
    """Add ``score_rank``: 1 plus the number of rows in the group with a higher score."""
    rank_counts = ordering.with_rank_counts(
        df.withColumn("deficit", -weights.points()), keys, "deficit", "repo_id"
    )
    return rank_counts.withColumn("score_rank", col("rows_before") + 1)
