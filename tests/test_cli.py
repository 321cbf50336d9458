"""End-to-end tests that run the CLI commands in typical workflow order."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwake import cli
from tests.builders import day, make_repo_body, make_visit


@pytest.fixture
def starwake(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session, assert its exit status, and return the captured output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args: object, status: int = 0, **options: object) -> str:
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert cli.main([*map(str, args), *flags]) == status
        return "".join(capsys.readouterr())

    return run


def written(base_dir: Path, table_name: str, column: str) -> list:
    return (
        pq.read_table(base_dir / f"{table_name}.parquet", partitioning=None)
        .column(column)
        .to_pylist()
    )


def write_run_file(landing_dir: Path, run_num: int) -> None:
    rows = make_visit(
        "o/a",
        1,
        run_num,
        repo=make_repo_body(1, full_name="o/a", stargazers_count=10 * run_num),
    )
    rows += make_visit(
        "o/b",
        2,
        run_num,
        repo=make_repo_body(2, full_name="o/b", stargazers_count=15),
        releases=None,
    )
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / f"run-{run_num}.json").write_text(
        "".join(json.dumps(row, default=str) + "\n" for row in rows)
    )


def test_pipeline_from_landing_files_to_dashboard(starwake, tmp_path):
    tables = tmp_path / "tables"
    output = tmp_path / "output"
    landing_dir = tmp_path / "landing" / "api_responses"
    (tmp_path / "watchlist.txt").write_text("o/a\n\no/b\n")
    inputs = {
        "tables": tables,
        "responses": landing_dir,
        "watchlist": tmp_path / "watchlist.txt",
        "format": "json",
    }

    write_run_file(landing_dir, 1)
    starwake("daily", output=output, **inputs)
    starwake("trends", tables=tables, output=output)
    assert written(output, "leaderboard", "full_name") == ["o/b", "o/a"]
    assert set(written(output, "outcomes", "failed_stage")) == {None, "releases"}

    write_run_file(landing_dir, 2)
    starwake("ingest", folder=tmp_path / "ingest", **inputs)
    assert "insert" in starwake("trends", tables=tables, output=output, since=day(2))
    starwake("dashboard", tables=tables, output=output)
    assert written(output, "leaderboard", "full_name") == ["o/a", "o/b"]
    assert written(output, "leaderboard", "is_top") == [True, False]
    assert written(output, "headlines", "top_stars") == [20]
    assert "o/a" not in starwake("series", "o/b", tables=tables) and "o/a" in starwake(
        "series", tables=tables
    )
    starwake("overviews", tables=tables, output=output)
    assert written(output, "daily_leaderboards", "full_name") == [
        "o/b",
        "o/a",
        "o/a",
        "o/b",
    ]
    starwake("facts", tables=tables, output=output)
    assert sorted(written(output, "repository_daily_facts", "releases_to_date")) == [
        0,
        0,
        1,
        1,
    ]
    assert written(output, "trends", "daily_star_growth") == [None, 10, None, 0]
    assert "|10 " in starwake(
        "sql", "SELECT max(stars_growth) FROM weekly_growth", tables=tables
    )

    starwake("compact", tables=tables, output=tables)
    assert "failed_at_releases" in starwake("load", "--new-releases-only", **inputs)
    assert written(tables, "releases", "id") == [1]
    starwake("load-and-compact", output=output, **inputs)
    assert written(output, "load_report", "applied") == [0, 0, 0, 0]
    assert "missing" in starwake(
        "failures", responses=landing_dir, watchlist=inputs["watchlist"], format="json"
    )

    starwake("archive", responses=landing_dir, format="json", output=tables)
    starwake("query", "repository_history", tables=tables, output=output)
    assert sorted(written(output, "repository_history", "full_name")) == ["o/a", "o/b"]
    stream_options = {
        "landing": landing_dir.parent,
        "folder": tmp_path / "health",
        "format": "json",
    }
    assert "2024-01-02 06:00:00" in starwake(
        "stream", "collection-health", tables=tables, **stream_options
    )


def test_dashboard_reports_failed_section_and_writes_other_sections(
    starwake, data_folder, tmp_path
):
    tables = tmp_path / "tables"
    output = tmp_path / "output"
    assert "contributors" in starwake(
        "setup", tables=tables, history=data_folder / "sf0.001"
    )
    # Add a deliberately corrupt Parquet file so the experiment section fails.
    (next((tables / "releases.parquet").glob("*=*")) / "broken.parquet").write_text(
        "not Parquet"
    )
    assert "experiment failed" in starwake(
        "dashboard", tables=tables, output=output, status=1
    )
    assert written(output, "status", "ok") == [True, True, False]
    assert written(output, "leaderboard", "full_name") and written(
        output, "trends", "full_name"
    )


def test_list_prints_queries_and_setup_requires_tables_path(starwake):
    assert "adoption_metrics" in starwake("list")
    with pytest.raises(SystemExit):
        starwake("setup")
