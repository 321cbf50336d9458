import pytest

from starwake.functions.scores import ScoreWeights
from starwake.operators import trends
from starwake.sources.schemas import REPO_SNAPSHOTS, REPOSITORIES, TREND_SELECTIONS
from starwake.sources.tables import Tables
from tests.builders import day, make_repository, snapshot, values

# (day, stars, forks) tuples with a date gap, a decline, and enough rows for the momentum window to slide.
HISTORY = [(1, 100, 10), (2, 103, 10), (3, 103, 11), (4, 101, 11), (5, 110, 12)]
HISTORY += [(8, 125, 15), (9, 126, 15), (10, 130, 14), (11, 140, 16)]


@pytest.fixture
def snapshots(table):
    return table(
        REPO_SNAPSHOTS,
        [
            *(snapshot(1, *row) for row in HISTORY),
            snapshot(2, 12, 5),
            snapshot(3, 1, 9),
        ],
    )


def test_growth_spans_date_gaps_and_momentum_uses_row_based_window(table, snapshots):
    result_df = trends.adoption_metrics(
        snapshots, table(REPOSITORIES, [make_repository(1, "o/a")])
    )
    star_growth, fork_growth, scores, momentum = zip(
        *values(
            result_df,
            "daily_star_growth",
            "daily_fork_growth",
            "penetration_score",
            "star_momentum",
        )
    )
    assert star_growth == (None, 3, 0, -2, 9, 15, 1, 4, 10)
    assert fork_growth == (None, 0, 1, 0, 1, 3, 0, -1, 2)
    assert scores == (64.0, 65.8, 66.2, 65.0, 70.8, 81.0, 81.6, 83.6, 90.4)
    assert momentum == (None, 3, 3 / 2, 1 / 3, 10 / 4, 25 / 5, 26 / 6, 30 / 7, 37 / 7)


def test_momentum_is_partitioned_by_name_and_growth_by_repo_id(table, snapshots):
    result_df = trends.adoption_metrics(
        snapshots,
        table(REPOSITORIES, [make_repository(1, "o/a"), make_repository(2, "o/a")]),
    )
    assert values(result_df, "repo_id", "daily_star_growth", "star_momentum")[-1] == (
        2,
        None,
        37 / 6,
    )


def test_score_weights_and_window_size_are_configurable(table, snapshots):
    repositories_df = table(REPOSITORIES, [make_repository(1, "o/a")])
    result_df = trends.adoption_metrics(
        snapshots, repositories_df, ScoreWeights(1, 3, 4), momentum_rows=2
    )
    assert values(result_df, "penetration_score", "star_momentum")[-1] == (47.0, 7.0)


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_adoption_metrics_are_sorted_by_name_and_date(
    spark, awkward_tables, monkeypatch, crowded_from
):
    monkeypatch.setattr(trends, "MAX_IDS_PER_WINDOW", crowded_from)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = Tables(session, awkward_tables)
    rows = trends.adoption_metrics(tables.snapshots, tables.repositories).collect()
    sort_keys = [(row.full_name, row.snapshot_date, row.repo_id) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_null_selection_uses_default_and_empty_selection_returns_no_rows(
    table, snapshots
):
    repositories_df = table(
        REPOSITORIES,
        [
            make_repository(2, "o/b"),
            make_repository(3, "o/c"),
            make_repository(4, "o/unseen"),
        ],
    )
    name_lists = [None, [], ["o/c", "o/c", "O/B", None]]
    selections_df = table(
        TREND_SELECTIONS,
        [
            {"selection_id": n, "full_names": names}
            for n, names in enumerate(name_lists)
        ],
    )
    result_df = trends.selected_trends(selections_df, snapshots, repositories_df)
    assert sorted(values(result_df, "selection_id", "full_name")) == [
        (0, "o/b"),
        (0, "o/c"),
        (2, "o/c"),
    ]


def test_calendar_momentum_forward_fills_gaps_and_attributes_growth_to_next_snapshot(
    snapshots,
):
    result_df = (
        trends.calendar_momentum(snapshots)
        .filter("repo_id = 1")
        .orderBy("snapshot_date")
    )
    assert values(
        result_df, "snapshot_date", "stars", "is_filled", "daily_star_growth"
    )[5:8] == [
        (day(6), 110, True, 0),
        (day(7), 110, True, 0),
        (day(8), 125, False, 15),
    ]


def test_milestones_count_only_first_crossings_during_tracking(snapshots):
    result_df = trends.star_milestones(snapshots, [100, 102, 120, 500])
    assert sorted(values(result_df)) == [(1, 102, day(2), 1), (1, 120, day(8), 7)]


def test_milestones_ignore_only_single_leading_zero_and_have_no_upper_bound(table):
    stars_by_repo = {
        1: [0, 0, 0, 150, 600],
        2: [None, 0, 150, 600],
        3: [400_000, 1_000_000],
    }
    rows = [
        snapshot(repo_id, n, stars)
        for repo_id, star_counts in stars_by_repo.items()
        for n, stars in enumerate(star_counts, start=1)
    ]
    assert sorted(values(trends.star_milestones(table(REPO_SNAPSHOTS, rows)))) == [
        (1, 100, day(4), 3),
        (1, 500, day(5), 4),
        (2, 500, day(4), 1),
        (3, 500_000, day(2), 1),
        (3, 1_000_000, day(2), 1),
    ]
