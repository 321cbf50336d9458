"""Python reference checks for queries that SQL can't express. Each takes the result rows and the data location."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from starwake.plans import sql_parts as sql
from starwake.plans.network import REPOSITORY_ECOSYSTEMS_SQL
from tests.comparison import run_sql


def fetch_rows(statement: str, location: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in run_sql(statement, location).columns))
    )


def columns(rows: list[dict], *names: str) -> Counter:
    return Counter(tuple(row[name] for name in names) for row in rows)


def build_adjacency_maps(links: list[tuple]) -> tuple[dict, dict]:
    """Return maps from each repository to its contributors and from each contributor to their repositories."""
    repo_users = defaultdict(set)
    user_repos = defaultdict(set)
    for repo_id, username in links:
        repo_users[repo_id].add(username)
        user_repos[username].add(repo_id)
    return repo_users, user_repos


def fetch_contributor_edges(location: str) -> list[tuple]:
    return fetch_rows(
        f"WITH {sql.PEOPLE_CTE} FROM people SEMI JOIN repositories USING (repo_id)",
        location,
    )


def compute_roc_auc(rows: list[dict], label_column: str) -> float | None:
    """Return the ROC AUC, or None if either class has fewer than 100 samples."""
    pos, neg = (
        np.array([row["probability"] for row in rows if row[label_column] is label])
        for label in (True, False)
    )
    if min(len(pos), len(neg)) < 100:
        return None
    return float((np.sign(pos[:, None] - neg[None, :]).mean() + 1) / 2)


def ecosystem_distance(rows: list[dict], location: str) -> None:
    owners = dict(
        fetch_rows(
            "SELECT repo_id, split_part(full_name, '/', 1) FROM repositories", location
        )
    )
    repo_counts = Counter(owners.values())
    largest_owner = min(
        repo_counts, key=lambda owner: (-repo_counts[owner], owner), default=None
    )
    repo_users, user_repos = build_adjacency_maps(fetch_contributor_edges(location))
    visited = {
        repo_id: (0, repo_id)
        for repo_id, owner in owners.items()
        if owner == largest_owner
    }
    queue = sorted(visited)
    for repo_id in queue:
        hops, source = visited[repo_id]
        for neighbor in {
            r for username in repo_users[repo_id] for r in user_repos[username]
        } - visited.keys():
            visited[neighbor] = (hops + 1, source)
            queue.append(neighbor)
    expected = Counter(
        (repo_id, *visited.get(repo_id, (None, None))) for repo_id in owners
    )
    assert columns(rows, "repo_id", "hops", "nearest_source_id") == expected


def repository_influence(rows: list[dict], location: str) -> None:
    repo_users, user_repos = build_adjacency_maps(
        fetch_rows(f"WITH {sql.PEOPLE_CTE} FROM people", location)
    )
    stars = dict(
        fetch_rows(
            "SELECT repo_id, arg_max(stars, snapshot_date) FROM repo_snapshots GROUP BY 1",
            location,
        )
    )
    raw_weights = {
        repo_id: 1 + max(stars.get(repo_id) or 0, 0) for repo_id in repo_users
    }
    total = sum(raw_weights.values())
    ranks = weights = {
        repo_id: weight / total for repo_id, weight in raw_weights.items()
    }
    for _ in range(20):
        contribs = {
            name: sum(ranks[r] / len(repo_users[r]) for r in ids) / len(ids)
            for name, ids in user_repos.items()
        }
        ranks = {
            r: 0.85 * sum(contribs[name] for name in users) + 0.15 * weights[r]
            for r, users in repo_users.items()
        }
    assert columns(rows, "repo_id", "people") == Counter(
        (r, len(users)) for r, users in repo_users.items()
    )
    assert {row["repo_id"]: row["influence"] for row in rows} == pytest.approx(
        ranks, rel=1e-9, abs=0
    )


def repository_communities(rows: list[dict], location: str) -> None:
    ecosystems = dict(
        fetch_rows(
            f"SELECT repo_id, ecosystem_id FROM ({REPOSITORY_ECOSYSTEMS_SQL})", location
        )
    )
    assert sorted(row["repo_id"] for row in rows) == sorted(ecosystems)
    community = {row["repo_id"]: row["community_id"] for row in rows}
    _, community_repos = build_adjacency_maps(list(community.items()))
    for row in rows:
        members = community_repos[row["community_id"]]
        assert (row["community_id"], row["community_repos"]) == (
            min(members),
            len(members),
        )
        assert ecosystems[row["repo_id"]] == ecosystems[row["community_id"]]
    if len(rows) >= 200:
        _, user_repos = build_adjacency_maps(fetch_contributor_edges(location))
        edges = [
            (a, b, 1 / (len(ids) - 1))
            for ids in user_repos.values()
            for a in ids
            for b in ids
            if a != b
        ]
        assert compute_modularity(edges, community) > min(
            0.7, 0.9 * compute_louvain_modularity(edges)
        )


def compute_modularity(edges: list[tuple], community: dict) -> float:
    volumes = Counter()
    total = sum(weight for _, _, weight in edges)
    for a, _, weight in edges:
        volumes[community[a]] += weight / total
    internal_fraction = (
        sum(weight for a, b, weight in edges if community[a] == community[b]) / total
    )
    return internal_fraction - sum(volume**2 for volume in volumes.values())


def compute_louvain_modularity(edges: list[tuple]) -> float:
    """Return the modularity reached by sequential Louvain, as a baseline for the graph's community structure."""
    adjacency = defaultdict(Counter)
    total = sum(weight for _, _, weight in edges)
    for a, b, weight in edges:
        adjacency[a][b] += weight
    community = {node: node for node in adjacency}
    volumes = {node: adjacency[node].total() for node in adjacency}
    for _ in range(10):
        for node in sorted(adjacency):
            degree, label_weights = adjacency[node].total(), Counter(
                {community[node]: 1e-9}
            )
            volumes[community[node]] -= degree
            for neighbor in sorted(adjacency[node].keys() - {node}):
                label_weights[community[neighbor]] += adjacency[node][neighbor]
            community[node] = max(
                label_weights,
                key=lambda label: label_weights[label]
                - degree * volumes[label] / total,
            )
            volumes[community[node]] += degree
    if len(set(community.values())) == len(community):
        return compute_modularity(edges, community)
    return compute_louvain_modularity(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )


def approx_contributor_counts(rows: list[dict], location: str) -> None:
    statement = """
    SELECT ['language_week', 'language', 'week', 'total'][grouping(language, week_start) + 1],
           language, week_start, count(DISTINCT username)
    FROM (SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start FROM contributors)
    JOIN repositories USING (repo_id) WHERE username IS NOT NULL AND week_start IS NOT NULL
    GROUP BY CUBE (language, week_start) HAVING count(*) > 0"""
    exact = {tuple(key): count for *key, count in fetch_rows(statement, location)}
    estimates = {
        (r["grouping_level"], r["language"], r["week_start"]): r["approx_contributors"]
        for r in rows
    }
    assert len(rows) == len(exact)
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def approx_frequent_contributors(rows: list[dict], location: str) -> None:
    exact = dict(
        fetch_rows(
            "SELECT username, count(*) FROM contributors WHERE username NOTNULL GROUP BY 1",
            location,
        )
    )
    total = sum(exact.values())
    assert {name for name, count in exact.items() if count >= total / 1000} <= {
        row["username"] for row in rows
    }
    for row in rows:
        assert exact[row["username"]] >= total / 2000
        assert abs(row["approx_rows"] - exact[row["username"]]) <= max(total / 2000, 1)
        assert row["is_bot"] == row["username"].endswith("[bot]")


def ab_test_bootstrap(rows: list[dict], location: str) -> None:
    statement = f"""
    WITH {sql.DISTINCT_OBSERVATIONS_CTE}
    SELECT count(*) FILTER (cohort = 'A'), count(*) FILTER (cohort = 'B'),
           sum(if(cohort = 'A', stars_gained, 0))::DOUBLE, sum(if(cohort = 'B', stars_gained, 0))::DOUBLE
    FROM {sql.assign_cohorts("observed")} GROUP BY repo_id ORDER BY repo_id"""
    sums, (row,) = np.array(fetch_rows(statement, location)).reshape(-1, 4), rows
    a_n, b_n, a_gain, b_gain = sums.sum(axis=0)
    assert row["repos"] == len(sums)
    if a_n + b_n < 10 or a_n == 0:
        assert (row["difference"], row["ci_low"], row["ci_high"]) == (None, None, None)
        return
    assert row["difference"] == pytest.approx(b_gain / b_n - a_gain / a_n)
    assert row["ci_low"] <= row["difference"] <= row["ci_high"]
    if len(sums) >= 100:
        resample_weights = np.random.default_rng(0).multinomial(
            len(sums), [1 / len(sums)] * len(sums), 10_000
        )
        a_n, b_n, a_gain, b_gain = (resample_weights @ sums).T
        bounds = np.percentile(b_gain / b_n - a_gain / a_n, [1, 5, 95, 99])
        assert (
            bounds[0] <= row["ci_low"] <= bounds[1]
            and bounds[2] <= row["ci_high"] <= bounds[3]
        )


def release_gain_regression(rows: list[dict], location: str) -> None:
    statement = f"""
    WITH {sql.DISTINCT_OBSERVATIONS_CTE}
    SELECT asinh(stars_gained), 1, ln(body_length), asinh(stars_before), asinh(stars_before::BIGINT - stars)
    FROM observed JOIN repo_snapshots USING (repo_id) WHERE snapshot_date = release_date - 7 AND stars NOTNULL"""
    samples = np.array(fetch_rows(statement, location)).reshape(-1, 5)
    gains, features = samples[:, 0], samples[:, 1:]
    assert [row["term"] for row in rows] == [
        "intercept",
        "note_length",
        "size",
        "prior_gain",
    ]
    assert {row["observations"] for row in rows} == {len(samples)}
    if len(samples) < 10 or np.linalg.matrix_rank(features) < 4:
        assert columns(rows, "coefficient", "std_error") == {(None, None): 4}
        return
    coefficients, (rss,), *_ = np.linalg.lstsq(features, gains)
    std_errors = np.sqrt(
        rss / (len(samples) - 4) * np.diag(np.linalg.inv(features.T @ features))
    )
    assert [row["coefficient"] for row in rows] == pytest.approx(
        list(coefficients), rel=1e-8
    )
    assert [row["std_error"] for row in rows] == pytest.approx(
        list(std_errors), rel=1e-8
    )


def star_forecast(rows: list[dict], location: str) -> None:
    statement = f"""
    SELECT repo_id, snapshot_date, cutoff_stars, stars
    FROM (
        SELECT repo_id, snapshot_date + unnest(range(1, 8))::INT AS snapshot_date, stars AS cutoff_stars
        FROM repo_snapshots WHERE repo_snapshots.snapshot_date = {sql.LATEST_DATE_SUBQUERY} - 7 AND stars NOTNULL
    ) LEFT JOIN repo_snapshots USING (repo_id, snapshot_date)"""
    assert columns(
        rows, "repo_id", "forecast_date", "cutoff_stars", "actual_stars"
    ) == Counter(fetch_rows(statement, location))
    assert all(0 <= row["predicted_stars"] < math.inf for row in rows)
    last_day = max((row["forecast_date"] for row in rows), default=None)
    test_rows = [
        row
        for row in rows
        if row["forecast_date"] == last_day and row["actual_stars"] is not None
    ]
    if len(test_rows) >= 100:
        model_error, naive_error = (
            sum(abs(row[prediction_column] - row["actual_stars"]) for row in test_rows)
            for prediction_column in ("predicted_stars", "cutoff_stars")
        )
        assert model_error <= 0.5 * naive_error


def breakout_prediction(rows: list[dict], location: str) -> None:
    statement = f"""
    SELECT repo_id, later.stars::BIGINT - origin.stars >= greatest(20, origin.stars / 5)
    FROM (FROM repo_snapshots WHERE snapshot_date = {sql.LATEST_DATE_SUBQUERY} - 14 AND stars NOTNULL) origin
    LEFT JOIN (FROM repo_snapshots WHERE snapshot_date = {sql.LATEST_DATE_SUBQUERY}) later USING (repo_id)"""
    assert columns(rows, "repo_id", "broke_out") == Counter(
        fetch_rows(statement, location)
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    auc = compute_roc_auc(rows, "broke_out")
    assert auc is None or auc >= 0.85


def contributor_lapse_prediction(rows: list[dict], location: str) -> None:
    statement = f"""
    WITH {sql.DAILY_TOTALS_CTE},
    aged AS (SELECT *, max(snapshot_date) OVER () - snapshot_date AS age FROM totals WHERE NOT is_bot)
    SELECT repo_id, username, max(contributions) FILTER (age = 0) <= max(contributions) FILTER (age = 14)
    FROM aged GROUP BY ALL HAVING max(contributions) FILTER (age = 14) > max(contributions) FILTER (age = 28)"""
    assert columns(rows, "repo_id", "username", "lapsed") == Counter(
        fetch_rows(statement, location)
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    auc = compute_roc_auc(rows, "lapsed")
    assert auc is None or auc >= 0.75


def repository_recommendations(rows: list[dict], location: str) -> None:
    statement = """
    SELECT repo_id, username, min(snapshot_date), max(max(snapshot_date)) OVER () FROM contributors
    WHERE repo_id NOTNULL AND snapshot_date NOTNULL AND NOT ends_with(username, '[bot]') GROUP BY 1, 2"""
    edges = [
        (r, name, first > last - timedelta(days=14))
        for r, name, first, last in fetch_rows(statement, location)
    ]
    repo_users, user_repos = build_adjacency_maps(
        [(r, name) for r, name, is_holdout in edges if not is_holdout]
    )
    candidates = {
        name: repo_users.keys() - ids
        for name, ids in user_repos.items()
        if len(ids) >= 2
    }
    assert columns(rows, "username", "position") == Counter(
        (name, rank + 1)
        for name, ids in candidates.items()
        for rank in range(min(10, len(ids)))
    )
    _, recommended = build_adjacency_maps(
        [(row["repo_id"], row["username"]) for row in rows]
    )
    assert sum(map(len, recommended.values())) == len(rows)
    assert all(ids <= candidates[name] for name, ids in recommended.items())
    _, holdout = build_adjacency_maps(
        [(r, name) for r, name, is_holdout in edges if r in candidates.get(name, ())]
    )
    if len(holdout) >= 50:
        assert sum(
            bool(ids & recommended[name]) for name, ids in holdout.items()
        ) >= 0.35 * len(holdout)


def language_from_description(rows: list[dict], location: str) -> None:
    repos = fetch_rows(
        "SELECT repo_id, language, description FROM repositories WHERE description <> ''",
        location,
    )
    train_counts = Counter(
        language for r, language, _ in repos if language is not None and r % 5
    )
    to_predict = {
        r: (language, text)
        for r, language, text in repos
        if language is None or r % 5 == 0
    }
    assert columns(rows, "repo_id", "language") == Counter(
        (r, language) for r, (language, _) in to_predict.items()
    )
    assert {row["predicted_language"] for row in rows} <= (
        train_counts.keys() or {None}
    )
    predictions = {
        (to_predict[row["repo_id"]][1], row["predicted_language"]) for row in rows
    }
    assert len(predictions) == len(
        dict(predictions)
    ), "equal descriptions get equal predictions"
    if train_counts.total() >= 1000:
        test_rows, ((majority_class, _),) = [
            row for row in rows if row["language"] is not None
        ], train_counts.most_common(1)
        num_correct = sum(
            row["language"] == row["predicted_language"] for row in test_rows
        )
        assert num_correct - sum(
            row["language"] == majority_class for row in test_rows
        ) >= 0.25 * len(test_rows)


def adoption_segments(rows: list[dict], location: str) -> None:
    statement = """
    SELECT repo_id, arg_max(COLUMNS(['stars', 'forks', 'open_issues']), snapshot_date),
           (arg_max(stars, snapshot_date)::BIGINT - arg_min(stars, snapshot_date))
               / (max(snapshot_date) - min(snapshot_date))
    FROM repo_snapshots WHERE stars NOTNULL AND forks NOTNULL AND open_issues NOTNULL
    GROUP BY repo_id HAVING count(*) > 1"""
    feature_columns = ("stars", "forks", "open_issues", "stars_per_day")
    assert columns(rows, "repo_id", *feature_columns) == Counter(
        fetch_rows(statement, location)
    )
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) <= set(range(5))
    if len(rows) < 100:
        return
    points = np.arcsinh([[row[column] for column in feature_columns] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        return np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )

    def compute_kmeans_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).permutation(points)[:5]
        for _ in range(60):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        return squared_distances(centroids).min(axis=1).sum()

    centroid_distances = squared_distances(compute_centroids(labels))
    assert len(set(labels)) == 5
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert centroid_distances[np.arange(len(rows)), labels].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(20))
    )


def release_note_topics(rows: list[dict], location: str) -> None:
    statement = f"""
    WITH {sql.ITEMS_CTE}
    SELECT count(*) FILTER (json_type(element, '$.body') = 'VARCHAR' AND (element ->> 'body') <> '')
    FROM (
        FROM elements JOIN (SELECT collected_at, requested_name, repo_id FROM repo_items WHERE repo_id NOTNULL)
            USING (collected_at, requested_name)
        WHERE endpoint = 'releases' AND NOT is_draft AND json_type(element, '$.tag_name') = 'VARCHAR'
        QUALIFY row_number() OVER (
            PARTITION BY repo_id, element ->> 'tag_name' ORDER BY collected_at DESC, requested_name DESC, position
        ) = 1
    )"""
    assert [(sum(row["releases"] for row in rows),)] == fetch_rows(statement, location)
    assert len(columns(rows, "topic")) == len(rows)
    for row in rows:
        assert row["observations"] <= row["releases"]
        assert (
            (row["mean_gain"] is None)
            == (row["median_gain"] is None)
            == (row["observations"] == 0)
        )
        assert (row["topic"] is None) == (row["top_words"] is None)
