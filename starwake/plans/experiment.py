"""Queries that test whether releases with long notes gain more stars than those with short notes."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import experiment, robustness
from starwake.plans import sql_parts as sql
from starwake.sources.tables import Tables

_COHORTS_SQL = sql.assign_cohorts(sql.gains("releases"))


def release_notes_ab_test(spark: SparkSession, location: str) -> DataFrame:
    """Run Student's t-test on seven-day star gains for short vs. long notes, returning one row for display."""
    tables = Tables(spark, location)
    return experiment.release_notes_ab_test(tables.releases, tables.snapshots)


RELEASE_NOTES_AB_TEST_SQL = f"""
WITH tested AS (
    SELECT *, {sql.t_p_value("student_t", "student_freedom")} AS p, round_even(median_length, 0)::BIGINT AS split
    FROM (SELECT {sql.T_STATISTICS} FROM {_COHORTS_SQL})
),
shown AS (
    SELECT 'Releases with long notes gain more stars within 7 days' AS hypothesis,
           'Short notes (< ' || split || ' chars)' AS group_a_label,
           'Long notes (>= ' || split || ' chars)' AS group_b_label,
           {sql.rounded("group_a_mean", 2)} AS group_a_mean, {sql.rounded("group_b_mean", 2)} AS group_b_mean,
           group_a_n, group_b_n, {sql.rounded("student_t", 4)} AS t_statistic, {sql.rounded("p", 4)} AS p_value,
           coalesce(p < 0.05, false) AS significant,
           if(significant, 'The groups'' gains differ by more than chance explains.',
              'The groups'' gains are within chance of each other.') AS conclusion
    FROM tested WHERE observations >= 10
)
FROM shown UNION ALL BY NAME
SELECT 'The test needs 10 observations and has ' || observations || '; collect more days.' AS error
FROM tested WHERE observations < 10
"""


def _build_t_test_sql(variant: str) -> str:
    return f"""
WITH tested AS (
    SELECT *, {variant}_t AS t_statistic, {variant}_freedom AS degrees_of_freedom,
           {sql.t_p_value(f"{variant}_t", f"{variant}_freedom")} AS p
    FROM (SELECT {sql.T_STATISTICS} FROM {_COHORTS_SQL})
)
SELECT observations, median_length, group_a_n, group_b_n, group_a_mean, group_b_mean,
       group_a_variance, group_b_variance, t_statistic, degrees_of_freedom,
       {sql.rounded("p", 4)} AS p_value, coalesce(p < 0.05, false) AS significant
FROM (SELECT observations FROM tested) LEFT JOIN (FROM tested WHERE observations >= 10) USING (observations)
"""


def student_t_test(spark: SparkSession, location: str) -> DataFrame:
    """Run the pooled-variance t-test and report sample sizes, means, variances and degrees of freedom."""
    tables = Tables(spark, location)
    return experiment.t_test_report(tables.releases, tables.snapshots)


STUDENT_T_TEST_SQL = _build_t_test_sql("student")


def welch_t_test(spark: SparkSession, location: str) -> DataFrame:
    """Run the experiment with Welch's t-test, which does not assume equal variances."""
    tables = Tables(spark, location)
    return experiment.t_test_report(
        tables.releases, tables.snapshots, equal_variance=False
    )


WELCH_T_TEST_SQL = _build_t_test_sql("welch")


def release_impact(spark: SparkSession, location: str) -> DataFrame:
    """Return the seven-day star gain and cohort (short or long notes) for each stored stable release."""
    tables = Tables(spark, location)
    return experiment.release_impact(tables.releases, tables.snapshots)


RELEASE_IMPACT_SQL = f"""
SELECT id, repo_id, release_date, body_length, stars_before, stars_after, stars_gained, cohort FROM {_COHORTS_SQL}
"""


def median_note_length(spark: SparkSession, location: str) -> DataFrame:
    """Return the median release note length used to split observations into cohorts."""
    tables = Tables(spark, location)
    return experiment.median_note_length(
        experiment.observations(tables.releases, tables.snapshots)
    )


MEDIAN_NOTE_LENGTH_SQL = (
    f"SELECT median(body_length::DOUBLE) AS median_length FROM {sql.gains('releases')}"
)


def cohort_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute sample size, mean star gain and variance per cohort for the experiment's bar chart."""
    tables = Tables(spark, location)
    return experiment.cohort_stats(
        experiment.observations(tables.releases, tables.snapshots)
    )


COHORT_STATS_SQL = f"""
SELECT cohort, count(stars_gained) AS n, avg(stars_gained) AS mean, var_samp(stars_gained) AS variance
FROM {_COHORTS_SQL} GROUP BY cohort
"""


def experiment_attrition(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows, releases and repositories remaining after each of the experiment's filters."""
    tables = Tables(spark, location)
    return experiment.experiment_attrition(tables.releases, tables.snapshots)


EXPERIMENT_ATTRITION_SQL = f"""
WITH survivors AS (
    SELECT 1 AS step, repo_id, release_tag FROM releases
    UNION ALL SELECT 2, repo_id, release_tag FROM releases WHERE NOT is_prerelease
    UNION ALL SELECT 3, repo_id, release_tag FROM releases WHERE NOT is_prerelease AND body_length > 0
    UNION ALL SELECT 4, repo_id, release_tag FROM {sql.gains("releases", days="0")}
    UNION ALL SELECT 5, repo_id, release_tag FROM {sql.gains("releases")}
    UNION ALL SELECT 6, repo_id, release_tag FROM {sql.gains("releases")} WHERE stars_gained IS NOT NULL
),
steps(step, stage) AS (VALUES
    (1, 'stored'), (2, 'stable'), (3, 'has_notes'), (4, 'has_baseline'), (5, 'has_follow_up'), (6, 'has_gain')
)
SELECT step, stage, count(survivors.step) AS row_count,
       count(DISTINCT (repo_id, release_tag)) FILTER (repo_id IS NOT NULL) AS release_count,
       count(DISTINCT repo_id) AS repo_count
FROM steps LEFT JOIN survivors USING (step) GROUP BY ALL
"""


def ab_test_distinct_releases(spark: SparkSession, location: str) -> DataFrame:
    """Run the experiment on deduplicated releases at horizons of 1, 3, 7, 14 and 28 days."""
    tables = Tables(spark, location)
    return robustness.ab_test_by_horizon(tables.releases, tables.snapshots)


AB_TEST_DISTINCT_RELEASES_SQL = f"""
WITH {sql.DEDUPED_RELEASES_CTE},
spans AS (SELECT *, unnest([1, 3, 7, 14, 28]) AS horizon_days FROM first_copies),
observed AS (FROM {sql.gains("spans", days="horizon_days")} WHERE stars_gained IS NOT NULL),
tested AS (
    SELECT *, {sql.t_p_value("t_statistic", "student_freedom")} AS p
    FROM (
        SELECT horizon_days, {sql.T_STATISTICS}, if(isfinite(student_t), student_t, NULL) AS t_statistic
        FROM {sql.assign_cohorts("observed", "horizon_days")} GROUP BY horizon_days HAVING observations >= 10
    )
),
sizes AS (
    SELECT horizon_days, count(id) AS observations
    FROM (SELECT unnest([1, 3, 7, 14, 28]) AS horizon_days) LEFT JOIN observed USING (horizon_days) GROUP BY ALL
)
SELECT sizes.*, median_length, group_a_n, group_b_n, group_a_mean, group_b_mean, t_statistic,
       {sql.rounded("p", 4)} AS p_value, coalesce(p < 0.05, false) AS significant
FROM sizes LEFT JOIN tested USING (horizon_days)
"""


def ab_test_placebo(spark: SparkSession, location: str) -> DataFrame:
    """Run the experiment with a placebo test on the pre-release week to detect pre-existing cohort differences."""
    tables = Tables(spark, location)
    return robustness.ab_test_placebo(tables.releases, tables.snapshots)


AB_TEST_PLACEBO_SQL = f"""
WITH {sql.DISTINCT_OBSERVATIONS_CTE},
both_weeks AS (
    SELECT body_length, stars_before::BIGINT - stars AS earlier_gain, stars_gained AS later_gain
    FROM observed JOIN repo_snapshots USING (repo_id) WHERE snapshot_date = release_date - 7 AND stars IS NOT NULL
),
periods AS (
    SELECT body_length, unnest(['before', 'after', 'change']) AS period,
           unnest([earlier_gain, later_gain, later_gain - earlier_gain]) AS stars_gained
    FROM both_weeks
),
tested AS (
    SELECT *, {sql.t_p_value("t_statistic", "welch_freedom")} AS p
    FROM (
        SELECT period, {sql.T_STATISTICS}, if(observations >= 10, welch_t, NULL) AS t_statistic
        FROM {sql.assign_cohorts("periods")} GROUP BY period
    )
)
SELECT period, group_a_n, group_b_n, group_a_mean, group_b_mean, t_statistic,
       {sql.rounded("p", 4)} AS p_value, coalesce(p < 0.05, false) AS significant
FROM tested
"""


def ab_test_by_language(spark: SparkSession, location: str) -> DataFrame:
    """Run the experiment per language, correcting for multiple comparisons."""
    tables = Tables(spark, location)
    return robustness.ab_test_by_language(
        tables.releases, tables.snapshots, tables.repositories
    )


AB_TEST_BY_LANGUAGE_SQL = f"""
WITH {sql.DISTINCT_OBSERVATIONS_CTE},
labelled AS (SELECT observed.*, language FROM observed JOIN repositories USING (repo_id)),
tested AS (
    SELECT *, {sql.t_p_value("t_statistic", "welch_freedom")} AS p
    FROM (
        SELECT language, {sql.T_STATISTICS}, if(observations >= 10, welch_t, NULL) AS t_statistic
        FROM {sql.assign_cohorts("labelled", "language")} GROUP BY language
    )
),
adjusted AS (
    SELECT *, min(scaled) OVER (ORDER BY p DESC NULLS FIRST) AS q
    FROM (SELECT *, p * count(p) OVER () / row_number() OVER (ORDER BY p NULLS LAST) AS scaled FROM tested)
)
SELECT language, group_a_n, group_b_n, group_a_mean, group_b_mean, t_statistic,
       {sql.rounded("p", 4)} AS p_value, {sql.rounded("q", 4)} AS q_value, coalesce(q < 0.05, false) AS significant
FROM adjusted
"""


def ab_test_rank_sum(spark: SparkSession, location: str) -> DataFrame:
    """Run the experiment with the Mann-Whitney U test, which is robust to outliers from very large repositories."""
    tables = Tables(spark, location)
    return robustness.ab_test_rank_sum(tables.releases, tables.snapshots)


AB_TEST_RANK_SUM_SQL = f"""
WITH {sql.DISTINCT_OBSERVATIONS_CTE},
ranked AS (
    SELECT *, rank() OVER (ORDER BY stars_gained) + (count(*) OVER (PARTITION BY stars_gained) - 1) / 2 AS place
    FROM {sql.assign_cohorts("observed")}
)
SELECT *, {sql.rounded(sql.normal_p_value("z_score"), 4)} AS p_value
FROM (
    SELECT count(*) FILTER (cohort = 'A') AS group_a_n, count(*) FILTER (cohort = 'B') AS group_b_n,
           median(stars_gained::DOUBLE) FILTER (cohort = 'A') AS group_a_median,
           median(stars_gained::DOUBLE) FILTER (cohort = 'B') AS group_b_median,
           CASE WHEN count(*) >= 10 AND count(DISTINCT stars_gained) > 1
               THEN sum(place) FILTER (cohort = 'A') - group_a_n * (group_a_n + 1) / 2
           END AS u_statistic,
           (u_statistic - group_a_n * group_b_n / 2) / sqrt(group_a_n * group_b_n * var_samp(place) / count(*))
               AS z_score
    FROM ranked
)
"""


def ab_test_bootstrap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate a confidence interval for the long-notes effect using a bootstrap clustered by repository."""
    tables = Tables(spark, location)
    return robustness.ab_test_bootstrap(tables.releases, tables.snapshots)
