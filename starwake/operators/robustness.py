"""Robustness checks for the release-notes experiment: alternative horizons, strata, tests and control groups.

Duplicate release rows inflate the main experiment's sample size, so all checks here deduplicate releases.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starwake.functions.nulls import known
from starwake.functions.statistics import normal_p_value, round_half_even
from starwake.functions.text import version_kind
from starwake.operators import ordering, skew
from starwake.operators.experiment import (
    DEFAULT_DESIGN,
    ExperimentDesign,
    cohort_gains,
    distinct_observations,
    null_unless,
    t_test,
    verdict,
    with_cohort,
)
from starwake.operators.grids import cross_join_values, left_join_to_grid
from starwake.operators.ordering import Fold
from starwake.operators.releases import (
    get_dates_near_releases,
    eligible_releases,
    first_copies,
    stars_gained,
    with_stars_at_offset,
)
from starwake.operators.snapshots import date_range_window, join_repositories
from starwake.sources.scratch import materialize

HORIZONS = (1, 3, 7, 14, 28)
# Star count thresholds between repository size classes.
SIZE_CLASS_BOUNDS = (100, 1_000, 10_000)

_COHORT_COLUMNS = ["group_a_n", "group_b_n", "group_a_mean", "group_b_mean"]


def _events(releases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return deduplicated eligible releases with a non-null star count on the publication date."""
    baseline = with_stars_at_offset(
        eligible_releases(first_copies(releases)), snapshots, "stars_before", 0
    )
    return baseline.filter(known("stars_before")).withColumn("copies", lit(1))


def _compute_gains_at_offsets(
    events: DataFrame, snapshots: DataFrame, offset_col: str, offsets: Sequence[int]
) -> DataFrame:
    """Return one row per event and day offset with a non-null ``stars_gained``."""
    offset_stars = with_stars_at_offset(
        cross_join_values(events, offset_col, offsets),
        snapshots,
        "stars_after",
        col(offset_col),
    )
    return offset_stars.withColumn("stars_gained", stars_gained()).filter(
        known("stars_gained")
    )


def ab_test_by_horizon(
    releases: DataFrame,
    snapshots: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run Student's t-test at several horizons in one pass, each with its own observations and median."""
    gains = _compute_gains_at_offsets(
        _events(releases, snapshots), snapshots, "horizon_days", horizons
    )
    test_results = t_test(gains, ["horizon_days"])
    finite_results = null_unless(
        test_results, F.abs("t_statistic") < math.inf, ["t_statistic", "p_value"]
    )
    metric_cols = ["median_length", *_COHORT_COLUMNS, "t_statistic"]
    masked_results = null_unless(
        finite_results, design.has_enough_data(), [*metric_cols, "p_value"]
    )
    return (
        left_join_to_grid(masked_results, [{"horizon_days": days} for days in horizons])
        .fillna(0, subset="observations")
        .select(
            "horizon_days", "observations", *metric_cols, *verdict("p_value", design)
        )
    )


def ab_test_placebo(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Run Welch's t-test on the same releases' gains 'before' and 'after' publication, and on the 'change'.

    Release notes can't affect the week before publication, so a cohort difference in that period is pre-existing.
    In that case, only the test of the change (difference-in-differences) is evidence that the notes had an effect.
    """
    observations = distinct_observations(releases, snapshots, design)
    gain_before = col("stars_before").cast("long") - col("stars_earlier")
    period_gains = (
        with_stars_at_offset(
            observations, snapshots, "stars_earlier", -design.horizon_days
        )
        .filter(known("stars_earlier"))
        .withColumns(
            {
                "before": gain_before,
                "after": col("stars_gained"),
                "change": col("stars_gained") - gain_before,
            }
        )
        .unpivot(
            ["id", "body_length", "copies"],
            ["before", "after", "change"],
            "period",
            "stars_gained",
        )
    )
    test_results = t_test(period_gains, ["period"], equal_variance=False)
    masked_results = null_unless(
        test_results, design.has_enough_data(), ["t_statistic", "p_value"]
    )
    return masked_results.select(
        "period", *_COHORT_COLUMNS, "t_statistic", *verdict("p_value", design)
    )


def ab_test_by_language(
    releases: DataFrame,
    snapshots: DataFrame,
    repositories: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run Welch's t-test per language, controlling the false discovery rate."""
    observations = _with_language(
        distinct_observations(releases, snapshots, design), repositories
    )
    test_results = t_test(observations, ["language"], equal_variance=False)
    masked_results = null_unless(
        test_results, design.has_enough_data(), ["t_statistic", "p_value"]
    )
    return with_q_value(materialize(masked_results), "language").select(
        "language",
        *_COHORT_COLUMNS,
        "t_statistic",
        round_half_even(col("p_value"), 4).alias("p_value"),
        *verdict("q_value", design),
    )


def with_q_value(test_results: DataFrame, key: str) -> DataFrame:
    """Add the Benjamini-Hochberg (1995) ``q_value`` for each non-null ``p_value``; ``key`` identifies each test."""
    p_value = col("p_value")
    rank = col("tests_before") + 1
    ranked = ordering.with_running(
        test_results,
        keys=[],
        order=struct(p_value, key),
        block=floor(p_value * ordering.BLOCK_SIZE),
        tests=Fold.sum(p_value.isNotNull().cast("int")),
    ).withColumn("scaled", p_value * col("tests_total") / rank)
    with_running_min = ordering.with_running(
        ranked,
        keys=[],
        order=struct(-p_value, -rank, key),
        block=floor(-p_value * ordering.BLOCK_SIZE),
        lowest=Fold.min("scaled"),
    )
    return with_running_min.select(
        *test_results.columns,
        when(p_value.isNotNull(), least("scaled", "lowest_before")).alias("q_value"),
    )


def ab_test_rank_sum(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Run the tie-corrected Mann-Whitney U test, using a histogram of gains to avoid pairwise comparisons."""
    histogram = (
        with_cohort(distinct_observations(releases, snapshots, design))
        .groupBy("stars_gained")
        .agg(
            F.count("*").alias("rows"),
            F.count(cohort_gains("A")).alias("a"),
            F.count(cohort_gains("B")).alias("b"),
        )
    )
    gains = ordering.with_cumulative_counts(
        materialize(histogram), [], "stars_gained", a=Fold.sum("a"), b=Fold.sum("b")
    )
    totals = gains.agg(
        F.sum("rows").alias("observations"),
        F.count("*").alias("distinct_gains"),
        coalesce(F.sum("a"), lit(0)).alias("group_a_n"),
        coalesce(F.sum("b"), lit(0)).alias("group_b_n"),
        ordering.median("stars_gained", "a").alias("group_a_median"),
        ordering.median("stars_gained", "b").alias("group_b_median"),
        F.sum(col("a") * (col("b_before") + col("b") / 2)).alias("u_statistic"),
        F.sum(F.pow("rows", 3) - col("rows")).alias("ties"),
    )
    n = col("observations").cast("double")
    pair_count = col("group_a_n").cast("double") * col("group_b_n")
    is_testable = (
        design.has_enough_data() & (pair_count > 0) & (col("distinct_gains") > 1)
    )
    variance = pair_count / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    z_score = try_divide(col("u_statistic") - pair_count / 2, sqrt(variance))
    return (
        null_unless(totals, is_testable, ["u_statistic"])
        .withColumn("z_score", z_score)
        .withColumn("p_value", round_half_even(normal_p_value(col("z_score")), 4))
        .drop("observations", "distinct_gains", "ties")
    )


def ab_test_bootstrap(
    releases: DataFrame,
    snapshots: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    num_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the difference in mean gain (B - A), with a percentile confidence interval clustered by repository.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each repository gets an independent weight in each
    resample, so all resamples are aggregated map-side in one pass. Draws are hashes of the repository id,
    which makes the interval deterministic regardless of partitioning and task retries.
    """
    aggregates = {
        "a_n": F.count(cohort_gains("A")),
        "b_n": F.count(cohort_gains("B")),
        "a_gain": F.sum(cohort_gains("A")),
        "b_gain": F.sum(cohort_gains("B")),
    }
    repo_totals = (
        with_cohort(distinct_observations(releases, snapshots, design))
        .groupBy("repo_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .repartition(releases.sparkSession.sparkContext.defaultParallelism)
    )
    is_original = col("resample") == 0
    replicates = (
        repo_totals.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("draw", xxhash64("repo_id", "resample", lit(seed)) / 2.0**64 + 0.5)
        .withColumn(
            "weight", when(is_original, 1).otherwise(_poisson_inverse_cdf(col("draw")))
        )
        .groupBy("resample")
        .agg(
            F.count("*").alias("repos"),
            *(F.sum(col(name) * col("weight")).alias(name) for name in aggregates),
        )
    )
    difference = try_divide("b_gain", "b_n") - try_divide("a_gain", "a_n")
    resampled_difference = when(~is_original, difference)
    interval = replicates.agg(
        coalesce(F.max("repos"), lit(0)).alias("repos"),
        F.max(when(is_original, col("a_n") + col("b_n"))).alias("observations"),
        F.max(when(is_original, difference)).alias("difference"),
        percentile(resampled_difference, design.alpha / 2).alias("ci_low"),
        percentile(resampled_difference, 1 - design.alpha / 2).alias("ci_high"),
    )
    masked_results = null_unless(
        interval, design.has_enough_data(), ["difference", "ci_low", "ci_high"]
    )
    return masked_results.drop("observations")


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Map a uniform draw to a Poisson(1) count, capped at 16 because the remaining tail probability is negligible."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
    count = when(uniform < cdf[0], 0)
    for k, bound in enumerate(cdf[1:], start=1):
        count = count.when(uniform < bound, k)
    return count.otherwise(len(cdf))


def release_event_study(
    releases: DataFrame,
    snapshots: DataFrame,
    days_before: int = 7,
    days_after: int = 14,
) -> DataFrame:
    """Compute the mean and median star change relative to the publication date, per cohort and day offset."""
    events = with_cohort(_events(releases, snapshots))
    changes = _compute_gains_at_offsets(
        events, snapshots, "day_offset", range(-days_before, days_after + 1)
    )
    keys = ["cohort", "day_offset"]
    histogram = materialize(
        changes.groupBy(*keys, "stars_gained").agg(F.count("*").alias("rows"))
    )
    return (
        ordering.with_cumulative_counts(histogram, keys, "stars_gained")
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("events"),
            ordering.mean("stars_gained").alias("mean_change"),
            ordering.median("stars_gained").alias("median_change"),
        )
    )


def release_lift_over_peers(
    releases: DataFrame,
    snapshots: DataFrame,
    repositories: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute each release's lift over repositories of the same language and size class with no nearby release.

    Peer gains are pre-aggregated by language, size class and date to avoid joining releases to individual peers.
    """
    days = design.horizon_days
    keys = ["language", "size_class", "release_date"]
    stars_at_horizon = F.max("stars").over(date_range_window(days, days))
    peer_groups = (
        join_repositories(snapshots, repositories)
        .withColumn("gain", stars_at_horizon.cast("long") - col("stars"))
        .filter(known("gain"))
        .join(
            get_dates_near_releases(releases, -days, days),
            ["repo_id", "snapshot_date"],
            "left_anti",
        )
        .withColumns(
            {"size_class": _size_class("stars"), "release_date": col("snapshot_date")}
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("peers"), avg("gain").alias("peer_mean_gain"))
    )
    observations = _with_language(
        distinct_observations(releases, snapshots, design), repositories
    )
    with_size_class = observations.withColumn("size_class", _size_class("stars_before"))
    return skew.salted_join(with_size_class, peer_groups, keys, "id", "left").select(
        "id",
        "repo_id",
        "release_date",
        "stars_gained",
        coalesce("peers", lit(0)).alias("peers"),
        "peer_mean_gain",
        (col("stars_gained") - col("peer_mean_gain")).alias("lift"),
    )


def release_gain_by_version_kind(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Summarize note length and star gain for major, minor, patch and other releases."""
    unpivoted = (
        distinct_observations(releases, snapshots, design)
        .withColumn("version_kind", version_kind(col("release_tag")))
        .unpivot("version_kind", ["body_length", "stars_gained"], "measure", "value")
    )
    keys = ["version_kind", "measure"]
    return (
        ordering.build_cumulative_histogram(unpivoted, keys, "value")
        .groupBy("version_kind")
        .pivot("measure", ["body_length", "stars_gained"])
        .agg(
            F.sum("rows").alias("rows"),
            ordering.mean("value").alias("mean"),
            ordering.median("value").alias("median"),
        )
        .select(
            "version_kind",
            col("stars_gained_rows").alias("observations"),
            col("body_length_median").alias("median_length"),
            col("stars_gained_mean").alias("mean_gain"),
            col("stars_gained_median").alias("median_gain"),
        )
    )


def _with_language(observations: DataFrame, repositories: DataFrame) -> DataFrame:
    return skew.salted_join(
        observations, repositories.select("repo_id", "language"), ["repo_id"], "id"
    )


def _size_class(stars_col: str) -> Column:
    return sum((col(stars_col) >= bound).cast("int") for bound in SIZE_CLASS_BOUNDS)
