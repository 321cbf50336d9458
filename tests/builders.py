"""Test data builders for cases with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def run(day_number: int) -> datetime:
    return datetime(2024, 1, 1, 6) + timedelta(days=day_number - 1)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def list_data_files(folder: Path | str) -> set[Path]:
    """List the Parquet part files under a folder recursively. Spark never reuses a file name."""
    return set(Path(folder).rglob("part-*.parquet"))


def make_repository(repo_id: int, full_name: str, **others: object) -> dict:
    return {
        "repo_id": repo_id,
        "name": full_name.rpartition("/")[2],
        "full_name": full_name,
        **others,
    }


def snapshot(
    repo_id: int, day_number: int, stars: int | None, forks: int | None = 0
) -> dict:
    return {
        "repo_id": repo_id,
        "snapshot_date": day(day_number),
        "stars": stars,
        "forks": forks,
    }


def make_contributor(
    repo_id: int, username: str | None, day_number: int = 1, contributions: int = 1
) -> dict:
    return {
        "repo_id": repo_id,
        "username": username,
        "contributions": contributions,
        "snapshot_date": day(day_number),
    }


def release(row_id: int, repo_id: int, **others: object) -> dict:
    defaults = {
        "release_tag": "v1",
        "published_at": run(1),
        "body_length": 10,
        "is_prerelease": False,
    }
    return {"id": row_id, "repo_id": repo_id, **defaults, **others}


def make_repo_body(repo_id: int, **others: object) -> dict:
    counters = {
        "stargazers_count": 10,
        "forks_count": 2,
        "open_issues_count": 1,
        "watchers_count": 10,
    }
    return {
        "id": repo_id,
        "name": "x",
        "full_name": "o/x",
        "created_at": None,
        **counters,
        **others,
    }


def make_release_body(tag: str = "v1", **others: object) -> dict:
    return {"tag_name": tag, "published_at": "2024-01-01T23:30:00Z", **others}


def response(
    name: str,
    endpoint: str,
    body: object,
    day_number: int = 1,
    status: int | None = 200,
) -> dict:
    """Build an API response row for the run on ``day_number``. Non-string bodies are serialized as JSON."""
    return {
        "collected_at": run(day_number),
        "snapshot_date": day(day_number),
        "requested_name": name,
        "endpoint": endpoint,
        "status": status,
        "body": body if isinstance(body, str) else json.dumps(body),
        "landed_at": run(day_number) + timedelta(minutes=1),
    }


def make_visit(
    name: str, repo_id: int, day_number: int = 1, **overrides: object
) -> list[dict]:
    """Build a visit's three valid responses. Use ``overrides`` to replace an endpoint's body, or None to omit it."""
    defaults = {
        "repo": make_repo_body(repo_id),
        "releases": [make_release_body()],
        "contributors": [{"login": "u1"}],
    }
    bodies = {**defaults, **overrides}
    return [
        response(name, endpoint, body, day_number)
        for endpoint, body in bodies.items()
        if body is not None
    ]
