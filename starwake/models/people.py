"""Predict contributor churn and recommend repositories to join.

By default the last two weeks of history are held out. Pass the latest date as ``cutoff`` to use the full history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    log1p,
    when,
)

from starwake.functions.nulls import known
from starwake.functions.statistics import asinh
from starwake.functions.text import is_bot
from starwake.models.fitting import (
    Backtest,
    at_age,
    cutoff_date,
    fit_probability,
    within,
)
from starwake.operators import ordering, skew
from starwake.operators.contributors import (
    MEMBER_KEY,
    daily_increases,
    daily_totals,
    people,
)
from starwake.operators.graph import with_degrees
from starwake.operators.grids import cross_join_values
from starwake.operators.similarity import find_nearest_teams
from starwake.sources.scratch import materialize

HELD_OUT_DAYS = 14


def contributor_lapse_prediction(
    contributors: DataFrame,
    horizon_days: int = HELD_OUT_DAYS,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that each contributor active in the last ``horizon_days`` is inactive in the next."""
    valid_rows = contributors.filter(
        known(*MEMBER_KEY, "contributions", "snapshot_date") & ~is_bot()
    )
    backtest = Backtest(cutoff or cutoff_date(valid_rows, horizon_days), horizon_days)
    active_age = when(col("increase") > 0, col("age"))
    window_days = sorted({7, horizon_days, backtest.lookback_days})
    train_df, test_df = backtest.split(
        backtest.at_origins(daily_increases(backtest.visible(valid_rows)))
        .groupBy(*MEMBER_KEY, "origin")
        .agg(
            at_age("contributions", 0).cast("long").alias("total"),
            at_age("contributions", horizon_days).alias("earlier_total"),
            at_age("contributions", -horizon_days).alias("later_total"),
            F.min(within(horizon_days, active_age)).alias("idle_days"),
            *(
                count(within(days, active_age)).alias(f"active_in_{days}")
                for days in window_days
            ),
        )
        .filter(col("total") > col("earlier_total"))
    )
    lapsed = col("later_total") <= col("total")
    features = {
        "idle_days": log1p("idle_days"),
        "recent_work": asinh(col("total") - col("earlier_total")),
        "all_work": asinh("total"),
        **{f"active_in_{days}": log1p(f"active_in_{days}") for days in window_days},
    }
    outcomes = daily_totals(
        valid_rows.filter(col("snapshot_date") == backtest.outcome_date)
    ).select(*MEMBER_KEY, col("contributions").alias("later_total"))
    probability = fit_probability(train_df, features, lapsed)
    with_outcomes = test_df.drop("later_total").join(outcomes, MEMBER_KEY, "left")
    return with_outcomes.select(
        *MEMBER_KEY, probability.alias("probability"), lapsed.alias("lapsed")
    )


def repository_recommendations(
    contributors: DataFrame,
    limit: int = 10,
    neighbours: int = 10,
    cutoff: date | None = None,
) -> DataFrame:
    """Recommend the top ``limit`` new repositories for each user who contributes to at least two.

    This is an item-based nearest-neighbour model (Sarwar et al., 2001). Candidates are the most similar ``neighbours``
    of each of a user's repositories, scored by summed Jaccard index. The largest teams fill any remaining slots.
    """
    valid_rows = contributors.filter(known(*MEMBER_KEY, "snapshot_date") & ~is_bot())
    cutoff = cutoff or cutoff_date(valid_rows, HELD_OUT_DAYS)
    links = with_degrees(
        materialize(people(valid_rows.filter(col("snapshot_date") <= cutoff)))
    )
    eligible_links = links.filter(col("reach") >= 2)

    similar_repos = find_nearest_teams(links, neighbours).select(
        "repo_id", "related_repo_id", "jaccard"
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    scores = skew.salted_join(
        eligible_links, similar_repos, ["repo_id"], "username"
    ).select(
        "username",
        col("related_repo_id").alias("repo_id"),
        col("jaccard").cast("decimal(10, 9)").alias("vote"),
    )
    candidates = (
        scores.unionByName(
            _largest_team_candidates(links, eligible_links, limit),
            allowMissingColumns=True,
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("vote").alias("votes"), F.min("size_rank").alias("size_rank"))
        .join(eligible_links, MEMBER_KEY, "left_anti")
    )
    order = [desc_nulls_last("votes"), asc_nulls_last("size_rank"), "repo_id"]
    return ordering.top_n_per_group(candidates, ["username"], order, limit).select(
        "username", "position", "repo_id"
    )


def _largest_team_candidates(
    links: DataFrame, eligible_links: DataFrame, limit: int
) -> DataFrame:
    """Return fallback candidates for each eligible user, including the ``limit`` largest teams they are not in.

    These teams rank either in the top ``limit`` or within ``limit`` ranks after one of the user's own high-ranking teams.
    """
    teams = links.select("repo_id", "team_size").distinct()
    ranked = ordering.with_global_row_number(
        teams, [desc("team_size"), "repo_id"], "size_rank"
    )
    max_rank = eligible_links.agg(F.max("reach") + limit).scalar()
    largest_teams = materialize(
        ranked.filter(col("size_rank") <= max_rank).drop("team_size")
    )

    rank = col("size_rank")
    user_teams = skew.salted_join(
        eligible_links, largest_teams, ["repo_id"], "username", "left"
    )
    start_rank = when(rank < col("reach") + limit, rank).otherwise(0)
    start_ranks = user_teams.select(
        "username", explode(array(lit(0), start_rank)).alias("size_rank")
    ).distinct()
    candidate_ranks = cross_join_values(
        start_ranks, "step", range(1, limit + 1)
    ).selectExpr("username", "size_rank + step AS size_rank")
    return skew.salted_join(candidate_ranks, largest_teams, ["size_rank"], "username")
