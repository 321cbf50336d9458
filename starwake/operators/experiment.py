"""The release-notes experiment: do releases with long notes gain more stars than those with short ones?

Cohort A contains the releases whose notes are shorter than the median, and cohort B the rest. The cohorts are
observational rather than randomized, so a difference between them shows association, not causation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from starwake.functions import statistics
from starwake.functions.nulls import known
from starwake.functions.statistics import Sample, round_half_even
from starwake.operators import ordering, skew
from starwake.operators.grids import left_join_to_grid
from starwake.operators.releases import (
    HORIZON_DAYS,
    RELEASE_KEY,
    eligible_releases,
    first_copies,
    release_date,
    stars_gained,
    with_star_gain,
    with_stars_at_offset,
)
from starwake.sources.scratch import materialize

ATTRITION_STAGES = (
    "stored",
    "stable",
    "has_notes",
    "has_baseline",
    "has_follow_up",
    "has_gain",
)


@dataclass(frozen=True)
class ExperimentDesign:
    """Experiment parameters: the post-release measurement horizon, minimum sample size and significance level."""

    horizon_days: int = HORIZON_DAYS
    min_observations: int = 10
    alpha: float = 0.05

    def has_enough_data(self) -> Column:
        return col("observations") >= self.min_observations


DEFAULT_DESIGN = ExperimentDesign()


def observations(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute star gains for all eligible release rows, pre-aggregating equivalent rows into a ``copies`` count."""
    grouped = eligible_releases(releases).groupBy(
        "repo_id", "release_date", "body_length"
    )
    return with_star_gain(
        grouped.agg(count("*").alias("copies")), snapshots, design.horizon_days
    )


def distinct_observations(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return non-null star gains for eligible releases, deduplicated to the first stored row of each."""
    gains = with_star_gain(
        eligible_releases(first_copies(releases)), snapshots, design.horizon_days
    )
    return gains.filter(known("stars_gained")).withColumn("copies", lit(1))


def median_note_length(
    observations_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median_length`` of the release notes in each group of observations."""
    histogram = ordering.build_cumulative_histogram(
        observations_df, keys, "body_length", weight="copies"
    )
    return histogram.groupBy(*keys).agg(
        ordering.median("body_length").alias("median_length")
    )


def with_cohort(observations_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the group's ``median_length`` and the row's ``cohort``. Notes of exactly the median length go to B.

    When ``keys`` is given, the input must include the release ``id``, which is used to salt the join.
    """
    observations_df = materialize(observations_df)
    medians = median_note_length(observations_df, keys)
    if keys:
        with_median = skew.salted_join(observations_df, medians, keys, "id")
    else:
        with_median = observations_df.withColumn("median_length", medians.scalar())
    return with_median.withColumn(
        "cohort", when(col("body_length") < col("median_length"), "A").otherwise("B")
    )


def cohort_gains(cohort: str) -> Column:
    """Return ``stars_gained`` for rows in the given cohort, and null otherwise."""
    return when(col("cohort") == cohort, col("stars_gained"))


def cohort_stats(observations_df: DataFrame) -> DataFrame:
    """Return the count, mean and variance of the non-null star gains in each cohort."""
    sample = Sample.of_integers(col("stars_gained"), col("copies"))
    return (
        with_cohort(observations_df)
        .groupBy("cohort")
        .agg(
            sample.n.alias("n"),
            sample.mean.alias("mean"),
            sample.variance.alias("variance"),
        )
    )


def t_test(
    observations_df: DataFrame, keys: Sequence[str] = (), equal_variance: bool = True
) -> DataFrame:
    """Return cohort statistics and an unrounded Student's or Welch's t-test of A minus B for each group.

    Rows with a null gain count towards ``observations`` and the median, but not the cohort statistics.
    """
    samples = (
        with_cohort(observations_df, keys)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("observations"),
            F.max("median_length").alias("median_length"),
            *Sample.of_integers(cohort_gains("A"), col("copies")).as_columns("group_a"),
            *Sample.of_integers(cohort_gains("B"), col("copies")).as_columns("group_b"),
        )
    )
    test_fn = statistics.student_t if equal_variance else statistics.welch_t
    t_statistic, degrees_of_freedom = test_fn(
        Sample.in_columns("group_a"), Sample.in_columns("group_b")
    )
    results = samples.withColumns(
        {"t_statistic": t_statistic, "degrees_of_freedom": degrees_of_freedom}
    )
    return results.withColumn(
        "p_value", statistics.t_p_value(col("t_statistic"), col("degrees_of_freedom"))
    )


def null_unless(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null in rows that don't meet ``condition``."""
    return df.withColumns({column: when(condition, col(column)) for column in columns})


def release_notes_ab_test(
    releases: DataFrame,
    snapshots: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    equal_variance: bool = True,
) -> DataFrame:
    """Summarize the experiment in one row for display. If the sample is too small, only ``error`` is set."""
    median = rint("median_length").cast("long")
    is_significant = statistics.is_significant(col("p_value"), design.alpha)
    display_columns = {
        "hypothesis": lit(
            f"Releases with long notes gain more stars within {design.horizon_days} days"
        ),
        "group_a_label": format_string("Short notes (< %d chars)", median),
        "group_b_label": format_string("Long notes (>= %d chars)", median),
        "group_a_mean": round_half_even(col("group_a_mean"), 2),
        "group_b_mean": round_half_even(col("group_b_mean"), 2),
        "group_a_n": col("group_a_n"),
        "group_b_n": col("group_b_n"),
        "t_statistic": round_half_even(col("t_statistic"), 4),
        "p_value": round_half_even(col("p_value"), 4),
        "significant": is_significant,
        "conclusion": when(
            is_significant, "The groups' gains differ by more than chance explains."
        ).otherwise("The groups' gains are within chance of each other."),
    }
    has_enough_data = design.has_enough_data()
    error_template = f"The test needs {design.min_observations} observations and has %d; collect more days."
    return t_test(
        observations(releases, snapshots, design), equal_variance=equal_variance
    ).select(
        *(
            when(has_enough_data, value).alias(name)
            for name, value in display_columns.items()
        ),
        when(~has_enough_data, format_string(error_template, "observations")).alias(
            "error"
        ),
    )


def t_test_report(
    releases: DataFrame,
    snapshots: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    equal_variance: bool = True,
) -> DataFrame:
    """Return one row of test statistics, including variances and degrees of freedom. Only the p-value is rounded."""
    stat_columns = [
        "median_length",
        "group_a_n",
        "group_b_n",
        "group_a_mean",
        "group_b_mean",
        "group_a_variance",
        "group_b_variance",
        "t_statistic",
        "degrees_of_freedom",
    ]
    results = t_test(
        observations(releases, snapshots, design), equal_variance=equal_variance
    )
    masked_results = null_unless(
        results, design.has_enough_data(), [*stat_columns, "p_value"]
    )
    return masked_results.select(
        "observations", *stat_columns, *verdict("p_value", design)
    )


def verdict(p_value_column: str, design: ExperimentDesign) -> list[Column]:
    """Return the p-value rounded for display and a ``significant`` flag based on the unrounded value."""
    return [
        round_half_even(col(p_value_column), 4).alias(p_value_column),
        statistics.is_significant(col(p_value_column), design.alpha).alias(
            "significant"
        ),
    ]


def release_impact(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the experiment's input: eligible release rows that have both snapshots, with star gain and cohort."""
    join_keys = ["repo_id", "release_date", "body_length"]
    cohorts = with_cohort(observations(releases, snapshots, design))
    return skew.split_join(eligible_releases(releases), cohorts, join_keys).select(
        "id", *join_keys, "stars_before", "stars_after", "stars_gained", "cohort"
    )


def experiment_attrition(
    releases: DataFrame, snapshots: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count the rows, releases and repositories remaining after each of the experiment's filters."""
    release_counts = releases.groupBy(
        *RELEASE_KEY,
        release_date(),
        (~col("is_prerelease")).alias("stable"),
        (col("body_length") > 0).alias("has_notes"),
    ).agg(count("*").alias("copies"))
    with_baseline = with_stars_at_offset(
        release_counts, snapshots, "stars_before", 0, "left"
    )
    with_follow_up = with_stars_at_offset(
        with_baseline, snapshots, "stars_after", design.horizon_days, "left"
    )

    conditions = array(
        lit(True),
        "stable",
        "has_notes",
        "has_stars_before",
        "has_stars_after",
        stars_gained().isNotNull(),
    )
    pass_flags = transform(conditions, lambda condition: condition.eqNullSafe(True))
    steps_passed = (
        array_position(array_append(pass_flags, False), False).cast("int") - 1
    )
    step_counts = (
        with_follow_up.withColumn("step", explode(sequence(lit(1), steps_passed)))
        .groupBy("step", "repo_id")
        .agg(
            F.sum("copies").alias("rows"),
            count_distinct(struct("release_tag")).alias("releases"),
        )
        .groupBy("step")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("repo_id").isNotNull(), col("releases"))).alias(
                "release_count"
            ),
            count("repo_id").alias("repo_count"),
        )
    )
    steps = [
        {"step": step, "stage": stage}
        for step, stage in enumerate(ATTRITION_STAGES, start=1)
    ]
    return left_join_to_grid(step_counts, steps).fillna(0)
