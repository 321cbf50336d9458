import pytest

from starwake.operators import contributors, leaderboards
from starwake.sources.schemas import CONTRIBUTORS, REPO_SNAPSHOTS, REPOSITORIES
from tests.builders import make_contributor, day, make_repository, snapshot, values


@pytest.fixture
def repositories(table):
    return table(
        REPOSITORIES,
        [make_repository(n, f"o/{name}") for n, name in enumerate("abcde", start=1)],
    )


@pytest.fixture
def snapshots(table):
    rows = [
        (1, 11, 100, 50),
        (2, 11, 120, 20),
        (3, 11, 10, 60),
        (4, 10, 999, 999),
        (5, 11, None, 1),
    ]
    return table(REPO_SNAPSHOTS, [snapshot(*row) for row in rows])


@pytest.fixture
def listings(table):
    rows = [
        (1, "u1", 9),
        (1, "u2", 9),
        (1, "u2", 10),
        (1, "u3", 10),
        (1, None, 10),
        (1, "u1", 11),
        (3, "u1", 11),
    ]
    return table(CONTRIBUTORS, [make_contributor(*row) for row in rows])


def test_leaderboard_sorts_nulls_first_and_excludes_stale_repositories(
    snapshots, repositories, listings
):
    leaderboard = leaderboards.top_repos_summary(snapshots, repositories, listings)
    assert values(
        leaderboard, "full_name", "penetration_score", "contributor_count"
    ) == [
        ("o/e", None, 0),
        ("o/a", 80.0, 3),
        ("o/b", 80.0, 0),
        ("o/c", 30.0, 1),
    ]
    assert values(leaderboards.overview_kpis(leaderboard)) == [
        (4, 120, 60, "120", "60")
    ]


def test_merges_repos_differing_only_by_id_and_counts_distinct_contributors(
    table, listings
):
    duplicate_repos = table(
        REPOSITORIES, [make_repository(1, "o/a"), make_repository(3, "o/a")]
    )
    snapshots = table(REPO_SNAPSHOTS, [snapshot(1, 1, 12_345), snapshot(3, 1, 12_345)])
    leaderboard = leaderboards.top_repos_summary(snapshots, duplicate_repos, listings)
    assert values(leaderboard, "contributor_count") == [(3,)]
    assert values(leaderboards.overview_kpis(leaderboard), "top_stars_label") == [
        ("12,345",)
    ]


def test_flags_all_repositories_tied_for_top_score(snapshots, repositories):
    flagged = leaderboards.top_score_flag(snapshots, repositories)
    assert sorted(values(flagged, "position", "full_name", "is_top")) == [
        (1, "o/e", False),
        (2, "o/a", True),
        (3, "o/b", True),
        (4, "o/c", False),
    ]


def test_returning_contributor_is_not_new_but_starts_new_activity_period(listings):
    growth = (
        contributors.contributor_growth(listings)
        .filter("repo_id = 1")
        .orderBy("snapshot_date")
    )
    assert values(growth, "new_contributors", "total_contributors") == [
        (2, 2),
        (1, 3),
        (0, 3),
    ]
    activity_periods = contributors.contributor_spells(listings).filter(
        "repo_id = 1 AND username = 'u1'"
    )
    assert sorted(
        values(activity_periods, "first_date", "dropped_on", "is_return")
    ) == [
        (day(9), day(10), False),
        (day(11), None, True),
    ]
