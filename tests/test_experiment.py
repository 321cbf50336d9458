import math
import statistics

import pytest
from pyspark.sql.functions import col, lit

from starwake.functions.statistics import (
    Sample,
    asinh,
    normal_p_value,
    round_half_even,
    t_p_value,
)
from starwake.models.regression import release_gain_regression
from starwake.operators import experiment, robustness
from starwake.sources.schemas import RELEASES, REPO_SNAPSHOTS
from tests.builders import release, run, snapshot, values

LENGTHS = [50, 80, 120, 150, 200, 200, 200, 400, 800, 900]
GAINS = [1, 2, 3, 2, 3, 4, 6, 9, 14, 18]
RESULT_COLUMNS = (
    "group_a_n",
    "group_b_n",
    "group_a_mean",
    "group_b_mean",
    "t_statistic",
    "p_value",
    "significant",
)


@pytest.fixture
def trial(table):
    """Build release and snapshot tables where each repository releases on day 1 and reaches its star gain on day 8."""

    def build(lengths=LENGTHS, gains=GAINS, extra_releases=()):
        releases = [
            release(n, n, body_length=length) for n, length in enumerate(lengths)
        ]
        snapshots = [
            snapshot(n, day_num, 100)
            for n in range(len(gains))
            for day_num in (-6, 1, 2)
        ]
        snapshots += [
            snapshot(n, 8, None if gain is None else 100 + gain)
            for n, gain in enumerate(gains)
        ]
        return table(RELEASES, [*releases, *extra_releases]), table(
            REPO_SNAPSHOTS, snapshots
        )

    return build


@pytest.mark.parametrize(
    ("lengths", "gains", "expected"),
    [
        pytest.param(
            LENGTHS, GAINS, (4, 6, 2.0, 9.0, -2.299, 0.0505, False), id="ties go to B"
        ),
        pytest.param(
            [7] * 10, GAINS, (0, 10, None, 6.2, None, None, False), id="A is empty"
        ),
        pytest.param(
            LENGTHS, [5] * 10, (4, 6, 5.0, 5.0, None, None, False), id="all gains equal"
        ),
        pytest.param(
            LENGTHS,
            [1] * 4 + [2] * 6,
            (4, 6, 1.0, 2.0, -math.inf, 0.0, True),
            id="no variance",
        ),
        pytest.param(
            [50] + [200] * 9,
            GAINS,
            (1, 9, 1.0, 6.78, -0.9514, 0.3693, False),
            id="one row in A",
        ),
        pytest.param(
            LENGTHS,
            [1, *[None] * 8, 4],
            (1, 1, 1.0, 4.0, None, None, False),
            id="two known gains",
        ),
    ],
)
def test_students_t_test(trial, lengths, gains, expected):
    assert values(
        experiment.release_notes_ab_test(*trial(lengths, gains)),
        *RESULT_COLUMNS,
        "error",
    ) == [(*expected, None)]


def test_welchs_t_test_can_be_significant_when_students_is_not(trial):
    (row,) = experiment.t_test_report(*trial(), equal_variance=False).collect()
    assert (row.group_a_variance, row.group_b_variance) == pytest.approx((2 / 3, 35.2))
    assert (row.t_statistic, row.degrees_of_freedom) == pytest.approx(
        (-2.849833, 5.281023)
    )
    assert (row.median_length, row.p_value, row.significant) == (200, 0.0337, True)


def test_ineligible_releases_are_excluded(trial):
    ineligible = [
        release(20, 1, is_prerelease=True),
        release(21, 1, is_prerelease=None),
        release(22, 1, body_length=0),
        release(23, 1, published_at=run(2)),
        release(24, None),
    ]
    result = experiment.release_notes_ab_test(*trial(extra_releases=ineligible))
    assert values(result, "group_a_n", "group_b_n", "p_value") == [(4, 6, 0.0505)]


def test_insufficient_data_returns_error_row(trial):
    (row,) = experiment.release_notes_ab_test(*trial(LENGTHS[:9])).collect()
    assert [name for name, value in row.asDict().items() if value is not None] == [
        "error"
    ]


def test_labels_round_the_median_half_to_even(trial):
    result = experiment.release_notes_ab_test(*trial([100] * 5 + [101] * 5))
    assert values(result, "group_a_label", "group_b_label") == [
        ("Short notes (< 100 chars)", "Long notes (>= 100 chars)")
    ]


def test_duplicate_releases_count_in_main_test_but_not_by_horizon(trial):
    duplicates = [
        release(100 + n, n, body_length=length) for n, length in enumerate(LENGTHS)
    ]
    tables = trial(extra_releases=duplicates)
    assert values(
        experiment.release_notes_ab_test(*tables), "group_a_n", "significant"
    ) == [(8, True)]
    assert values(
        robustness.ab_test_by_horizon(*tables, [7]), "group_a_n", "significant"
    ) == [(4, False)]


def test_rank_sum_counts_ties_as_half(trial):
    pair_scores = [(a > b) + (a == b) / 2 for a in GAINS[:4] for b in GAINS[4:]]
    assert values(
        robustness.ab_test_rank_sum(*trial()), "u_statistic", "group_b_median"
    ) == [(sum(pair_scores), 7.5)]


def test_regression_returns_null_coefficients_for_collinear_terms(trial):
    assert set(values(release_gain_regression(*trial()).drop("term"))) == {
        (10, None, None)
    }


def test_q_values_are_monotonic_in_p_values(spark):
    p_values = spark.sql(
        "VALUES ('a', 0.01D), ('b', 0.04D), ('c', 0.03D), ('d', 0.03D), ('e', NULL)"
    )
    q_values = dict(
        values(
            robustness.with_q_value(p_values.toDF("name", "p_value"), "name"),
            "name",
            "q_value",
        )
    )
    assert q_values.pop("e") is None
    assert q_values == pytest.approx(dict.fromkeys("abcd", 0.04))


def test_tail_probabilities_match_closed_forms_and_tables(spark):
    cases = {
        (0, 8): 1,
        (1, 1): 0.5,
        (2, 2): 1 - 2 / math.sqrt(6),
        (2.228138851986, 10): 0.05,
        (2.5, 7.3): 0.039650235,
        (1.96, 1e6): 0.04999607,
        (1.959963985, 1e11): 0.05,
        (math.inf, 8): 0,
    }
    row = (
        spark.range(1)
        .select(*(t_p_value(lit(t), lit(dof)) for t, dof in cases))
        .first()
    )
    assert list(row) == pytest.approx(list(cases.values()), abs=1e-6)
    p_values = (
        spark.range(1)
        .select(normal_p_value(lit(-1.959963985)), t_p_value(lit(None), lit(8)))
        .first()
    )
    assert p_values[0] == pytest.approx(0.05) and p_values[1] is None


def test_asinh_is_precise_for_large_negative_values(spark):
    numbers = [-(2**31), -40_000, -1, 0, 7]
    row = spark.range(1).select(*(asinh(lit(number)) for number in numbers)).first()
    assert list(row) == pytest.approx(
        [math.asinh(number) for number in numbers], rel=1e-14
    )


def test_round_half_even_scales_double_before_rounding(spark):
    assert values(
        spark.range(1).select(round_half_even(lit(1.015), 2).alias("rounded"))
    ) == [(1.01,)]


def test_variance_is_numerically_stable_for_large_magnitudes(spark):
    gains = [-(2**32) + offset for offset in (0, 1, 1, 3)]
    sample = Sample.of_integers(col("col"), lit(1_000))
    result = (
        spark.tvf.explode(lit(gains))
        .agg(sample.n, sample.mean, sample.variance)
        .first()
    )
    assert result == pytest.approx(
        (4_000, statistics.mean(gains), statistics.variance(gains * 1_000)), rel=1e-14
    )
