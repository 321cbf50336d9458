"""Held-out data must not leak into a model, and input partitioning must not change its output."""

import random

import pytest

from starwake.models import growth, people, segments
from starwake.operators.robustness import ab_test_bootstrap
from starwake.sources.schemas import API_RESPONSES, CONTRIBUTORS, REPO_SNAPSHOTS
from starwake.sources.tables import Tables
from tests.builders import make_contributor, day, snapshot, values
from tests.comparison import sorted_rows


@pytest.fixture
def sample(spark, data_folder) -> Tables:
    return Tables(spark, str(data_folder / "sf0.01"))


def test_segments_and_bootstrap_are_independent_of_partitioning(sample):
    repartitioned = sample.snapshots.repartition(7)
    assert sorted_rows(segments.adoption_segments(repartitioned)) == sorted_rows(
        segments.adoption_segments(sample.snapshots)
    )
    assert values(
        ab_test_bootstrap(sample.releases.repartition(3), repartitioned)
    ) == values(ab_test_bootstrap(sample.releases, sample.snapshots))


@pytest.mark.parametrize(
    ("stars", "expected"), [([5], [0]), ([900, 5, 5, 70], [2, 0, 0, 1])]
)
def test_few_distinct_feature_vectors_get_separate_segments_ordered_by_stars(
    table, stars, expected
):
    rows = [
        snapshot(n, day_num, count) | {"open_issues": 0}
        for n, count in enumerate(stars)
        for day_num in (1, 2)
    ]
    snapshots = table(REPO_SNAPSHOTS, rows)
    assert sorted(
        values(segments.adoption_segments(snapshots), "repo_id", "segment")
    ) == list(enumerate(expected))


def test_forecast_extrapolates_linear_trend_despite_outlier(table):
    snapshots = table(
        REPO_SNAPSHOTS,
        [snapshot(1, n, 0 if n == 18 else 100 + 3 * n) for n in range(1, 31)],
    )
    forecast = growth.star_forecast(snapshots, cutoff=day(30)).orderBy("forecast_date")
    assert values(forecast, "forecast_date", "predicted_stars", "actual_stars")[-1] == (
        day(37),
        211.0,
        None,
    )


def test_breakout_prediction_returns_probability_without_training_data(table):
    snapshots = table(REPO_SNAPSHOTS, [snapshot(1, 1, 100), snapshot(1, 15, 120)])
    assert values(growth.breakout_prediction(snapshots)) == [(1, 0.5, True)]


def test_contributor_in_most_large_teams_gets_full_recommendation_list(table):
    teams = {n: [f"own{n}-{member}" for member in range(60 - n)] for n in range(60)}
    candidate_ids = [3, 20, 21, *range(48, 60)]
    rows = [make_contributor(n, name) for n, team in teams.items() for name in team]
    rows += [make_contributor(n, "busy") for n in teams if n not in candidate_ids]
    recommended = people.repository_recommendations(
        table(CONTRIBUTORS, rows), cutoff=day(1)
    )
    assert sorted(values(recommended)) == [
        ("busy", rank, n) for rank, n in enumerate(candidate_ids[:10], start=1)
    ]
