"""Validate the network algorithms against all-pairs comparison, on graphs where naive methods fail."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import pytest

from starwake.models.people import repository_recommendations
from starwake.operators import communities, network, similarity
from starwake.sources.schemas import CONTRIBUTORS, REPOSITORIES
from starwake.sources.scratch import materialize
from tests.builders import make_contributor, day, make_repository, values


def listed(table, teams: dict[int, set[str]]):
    return table(
        CONTRIBUTORS,
        [
            make_contributor(repo_id, name)
            for repo_id, team in teams.items()
            for name in team
        ],
    )


def overlap(a: set[str], b: set[str]) -> tuple[int, float]:
    return len(a & b), len(a & b) / len(a | b)


def generate_random_teams(seed: int) -> dict[int, set[str]]:
    """Generate teams with highly skewed contributor degrees, including duplicate and near-duplicate teams."""
    rng, teams = random.Random(seed), {}
    for repo_id in rng.sample(range(1000), 150):
        members = {
            f"p{int(rng.paretovariate(0.4))}" for _ in range(rng.choice([1, 3, 8, 30]))
        }
        if teams and rng.random() < 0.4:
            members = rng.choice(list(teams.values())[:8]) | {
                f"own{repo_id}-{n}" for n in range(rng.randrange(4))
            }
        teams[repo_id] = members
    return teams


def reference_top_five_neighbours(teams: dict[int, set[str]]) -> list[tuple]:
    expected = []
    for a in sorted(teams):
        neighbours = [
            (b, *overlap(teams[a], teams[b]))
            for b in teams
            if a != b and teams[a] & teams[b]
        ]
        neighbours.sort(
            key=lambda neighbour: (-neighbour[2], -neighbour[1], neighbour[0])
        )
        expected += [
            (a, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:5], start=1)
        ]
    return expected


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``similarity._count_shared`` call."""
    counts = []
    count_shared = similarity._count_shared

    def count_shared_spy(pairs, links):
        pairs = materialize(pairs)
        counts.append(pairs.count())
        return count_shared(pairs, links)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    return counts


@pytest.mark.parametrize(
    ("seed", "ordinary_reach", "widest_hubs"), [(1, 1, 1), (2, 4, 3), (3, 64, 5)]
)
def test_related_repositories_are_exact(
    table, monkeypatch, seed, ordinary_reach, widest_hubs
):
    monkeypatch.setattr(similarity, "MAX_ORDINARY_REACH", ordinary_reach)
    monkeypatch.setattr(similarity, "WIDEST_HUBS", widest_hubs)
    teams = generate_random_teams(seed)
    assert sorted(
        values(similarity.related_repositories(listed(table, teams)))
    ) == reference_top_five_neighbours(teams)


def generate_overlapping_teams(count: int) -> dict[int, set[str]]:
    rng = random.Random(count)
    return {
        n: {f"p{member}" for member in rng.sample(range(30), 8)} for n in range(count)
    }


@pytest.mark.parametrize("count", [500, 1_000])
def test_candidate_pairs_scale_linearly_with_repositories_despite_hubs(
    table, candidates, count
):
    teams = generate_overlapping_teams(count)
    assert sorted(
        values(similarity.related_repositories(listed(table, teams)))
    ) == reference_top_five_neighbours(teams)
    assert sum(candidates) == 5 * count


@pytest.mark.parametrize("count", [2_000, 4_000])
def test_recommendations_bound_candidate_pairs_per_repository(table, candidates, count):
    repository_recommendations(
        listed(table, generate_overlapping_teams(count)), cutoff=day(1)
    )
    assert sum(candidates) == 10 * count


def test_recommendations_count_all_hub_contributor_overlaps(table):
    teams = generate_overlapping_teams(400)
    scores = Counter()
    for source, _, neighbour, _, jaccard in reference_top_five_neighbours(teams):
        scores.update(
            {
                (name, neighbour): round(Decimal(jaccard), 9)
                for name in teams[source] - teams[neighbour]
            }
        )
    recommended = sorted(
        values(
            repository_recommendations(
                listed(table, teams), neighbours=5, cutoff=day(1)
            )
        )
    )
    for name in set().union(*teams.values()):
        top_scores = sorted((scores[name, repo_id] for repo_id in teams), reverse=True)[
            :10
        ]
        assert [
            scores[name, repo_id]
            for username, _, repo_id in recommended
            if username == name
        ] == top_scores


@pytest.mark.parametrize(("seed", "threshold"), [(1, 0.7), (2, 0.5)])
def test_similar_repositories_are_exact(table, seed, threshold):
    teams = generate_random_teams(seed) | {
        2000: set("abcdefg"),
        2001: set("abcdefghij"),
    }
    eligible_ids = sorted(repo_id for repo_id, team in teams.items() if len(team) >= 3)
    pairs = [
        (a, b, *overlap(teams[a], teams[b])) for a, b in combinations(eligible_ids, 2)
    ]
    result = similarity.similar_repositories(listed(table, teams), threshold)
    assert sorted(values(result)) == [pair for pair in pairs if pair[3] >= threshold]


def test_hub_contributors_add_few_candidate_pairs_per_repository(table, candidates):
    shared_core = {f"core{n}" for n in range(12)}
    teams = {
        n: {"everywhere", f"own{n}", *(shared_core if n % 2 else [f"hub{n % 20}"])}
        for n in range(2_000)
    }
    similarity.related_repositories(listed(table, teams))
    assert 0 < sum(candidates) < 20 * len(teams)


def test_long_chain_forms_single_connected_component(table):
    ids = random.Random(0).sample(range(10**6), 300)
    rows = [
        make_contributor(repo_id, f"{a}-{b}")
        for a, b in pairwise(ids)
        for repo_id in (a, b)
    ]
    repositories = table(
        REPOSITORIES, [make_repository(repo_id, "o/x") for repo_id in ids]
    )
    ecosystems = network.repository_ecosystems(repositories, table(CONTRIBUTORS, rows))
    assert sorted(values(ecosystems)) == [
        (repo_id, min(ids), 300, 299) for repo_id in sorted(ids)
    ]


def test_communities_split_two_cliques_bridged_by_one_contributor(table):
    teams = {
        n: {f"{n // 5}-{member}" for member in range(4)} | {"ci[bot]"}
        for n in range(10)
    }
    teams[4].add("bridge")
    teams[5].add("bridge")
    repositories = table(REPOSITORIES, [make_repository(n, "o/x") for n in range(11)])
    result = communities.repository_communities(repositories, listed(table, teams))
    assert sorted(values(result)) == [
        (n, n // 5 * 5, 5 if n < 10 else 1) for n in range(11)
    ]


def test_communities_grow_until_modularity_converges(table, monkeypatch):
    scores, modularity = [], communities._modularity
    monkeypatch.setattr(
        communities,
        "_modularity",
        lambda *args: scores.append(modularity(*args)) or scores[-1],
    )
    ids = random.Random(0).sample(range(10**6), 60)
    ring = {
        repo_id: {f"p{index}", f"p{(index + 1) % len(ids)}"}
        for index, repo_id in enumerate(ids)
    }
    communities.repository_communities(
        table(REPOSITORIES, [make_repository(n, "o/x") for n in ids]),
        listed(table, ring),
    )
    *gains, final_gain = (after - before for before, after in pairwise(scores))
    max_modularity = 1 - 2 / len(ids) ** 0.5
    assert min(gains) > 0.001 >= final_gain and max(scores) > 0.93 * max_modularity
