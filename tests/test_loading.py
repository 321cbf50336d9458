"""Load tests on real files: record precedence, idempotency, and crash recovery at any step."""

from pathlib import Path

import pytest

from starwake.jobs import load, setup, upkeep
from starwake.operators import payloads
from starwake.operators.trends import with_star_trend
from starwake.sources import landing
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.schemas import (
    API_RESPONSES,
    CONTRIBUTORS,
    RELEASES,
    REPO_SNAPSHOTS,
    REPOSITORIES,
    STAR_TRENDS,
    WATCHLIST,
)
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse
from tests.builders import (
    make_contributor,
    list_data_files,
    day,
    release,
    make_release_body,
    make_repo_body,
    make_repository,
    run,
    snapshot,
    values,
    make_visit,
)
from tests.comparison import assert_same_table, sorted_rows

RESPONSES = [
    *make_visit(
        "o/old",
        1,
        repo=make_repo_body(1, full_name="o/new", language="C", stargazers_count=11),
        releases=[make_release_body("v1", body="x" * 99)],
        contributors=[
            {"login": "u1", "contributions": 4},
            {"login": "u1", "contributions": 6},
            {"contributions": 1},
        ],
    ),
    *make_visit(
        "o/fresh",
        3,
        2,
        repo=make_repo_body(3, full_name="o/first", description="first"),
    ),
    *make_visit(
        "o/fresh",
        3,
        3,
        repo=make_repo_body(3, full_name="o/second", description="second"),
    ),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def history(table):
    return {
        "repositories": table(
            REPOSITORIES, [make_repository(1, "o/old", description="x", language="Go")]
        ),
        "repo_snapshots": table(
            REPO_SNAPSHOTS, [snapshot(1, 0, 9), snapshot(1, 1, 10), snapshot(2, 1, 20)]
        ),
        "releases": table(RELEASES, [release(40, 1)]),
        "contributors": table(
            CONTRIBUTORS,
            [make_contributor(1, name) for name in ("u1", "u1", "U1", "U1", None)],
        ),
    }


@pytest.fixture
def warehouse(spark, tmp_path, history):
    warehouse = Warehouse(spark, str(tmp_path / "the tables"))
    setup.import_history(warehouse, history)
    return warehouse


@pytest.fixture
def run_load(table, warehouse):
    watchlist = table(
        WATCHLIST, [{"requested_name": "o/old"}, {"requested_name": "o/fresh"}]
    )

    def _run_load(rows=RESPONSES, steps=load.ALL_STEPS):
        return load.load_responses(
            warehouse, table(API_RESPONSES, rows), watchlist, steps
        )

    return _run_load


def assert_loaded_once(warehouse: Warehouse) -> None:
    tables = Tables(warehouse.spark, warehouse.location)
    assert sorted_rows(tables.repositories.drop("name", "created_at")) == [
        (1, "o/old", None, "C", None),
        (3, "o/first", "second", None, run(2)),
    ]
    assert sorted_rows(
        tables.snapshots.select("repo_id", "snapshot_date", "stars")
    ) == [
        (1, day(0), 9),
        (1, day(1), 11),
        (2, day(1), 20),
        (3, day(2), 10),
        (3, day(3), 10),
    ]
    assert sorted_rows(tables.releases.select("repo_id", "body_length")) == [
        (1, 10),
        (1, 99),
        (3, 0),
        (3, 0),
    ]
    assert sorted_rows(tables.releases.select("id")) == [(40,), (41,), (42,), (43,)]
    assert sorted_rows(tables.contributors.drop("snapshot_date")) == [
        *[(1, "U1", 1)] * 2,
        (1, "u1", 6),
        *[(1, None, 1)] * 2,
        *[(3, "u1", 0)] * 2,
    ]


def test_load_is_idempotent_and_does_not_rewrite_other_partitions(warehouse, run_load):
    untouched_partition = Path(warehouse.snapshots.path, f"snapshot_date={day(0)}")
    files_before = sorted(untouched_partition.iterdir())
    run_load()
    run_load(RESPONSES * 2)
    assert_loaded_once(warehouse)
    assert sorted(untouched_partition.iterdir()) == files_before


def test_out_of_order_load_matches_in_order_load(warehouse, run_load):
    run_load(RESPONSES[6:])
    run_load(RESPONSES[:6])
    assert_loaded_once(warehouse)


def test_crash_during_partition_overwrite_loses_no_data(
    warehouse, run_load, monkeypatch
):
    def truncate_partitions_and_crash(self: ParquetTable, staging_path: str) -> None:
        partitions = [
            partition.name for partition in Path(staging_path).glob("*=*")
        ] or [""]
        for partition in partitions:
            self.spark.range(0).write.mode("overwrite").parquet(
                str(Path(self.path, partition))
            )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "_publish", truncate_partitions_and_crash)
        run_load()
    assert warehouse.repositories.read().isEmpty()
    run_load()
    assert_loaded_once(warehouse)


def test_crash_before_staging_completes_leaves_table_unchanged(
    warehouse, run_load, history, monkeypatch
):
    def crash(*_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("starwake.sources.files.touch", crash)
        run_load()
    assert_same_table(
        warehouse.snapshots.open().read().drop("source"), history["repo_snapshots"]
    )
    run_load()
    assert_loaded_once(warehouse)


def test_uncommitted_append_files_are_ignored(warehouse, run_load, history):
    history["releases"].write.parquet(
        f"{warehouse.releases.path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    run_load(steps=[load.append_releases_every_run])
    assert sorted_rows(warehouse.releases.read().select("id")) == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]


def test_append_new_releases_keeps_first_seen_record(warehouse, run_load):
    run_load(steps=[load.append_new_releases])
    run_load(steps=[load.append_new_releases])
    assert sorted_rows(
        warehouse.releases.read().select("id", "repo_id", "body_length", "collected_at")
    ) == [
        (40, 1, 10, None),
        (41, 3, 0, run(2)),
    ]


def test_incomplete_import_blocks_loads_until_retried(
    spark, tmp_path, history, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    snapshots = {"repo_snapshots": history["repo_snapshots"]}

    def write_one_row_and_crash(self: ParquetTable, df) -> None:
        self.append(df.limit(1))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "overwrite", write_one_row_and_crash)
        setup.import_history(warehouse, snapshots)
    with pytest.raises(RuntimeError, match="import of repo_snapshots stopped"):
        load.load_visits(warehouse, spark.range(0))
    assert setup.import_history(warehouse, snapshots) == ["repo_snapshots"]
    assert setup.import_history(warehouse, snapshots) == []
    assert_same_table(
        Tables(spark, warehouse.location).snapshots, history["repo_snapshots"]
    )


def test_catalog_view_reflects_new_loads(spark, warehouse, run_load, tmp_path):
    growth_sql = "SELECT stars_growth FROM adoption.weekly_growth WHERE stars_growth IS NOT NULL ORDER BY 1"
    setup.create_tables(warehouse, "adoption")
    assert values(spark.sql(growth_sql)) == [(1,)]
    run_load()
    setup.create_tables(warehouse, "adoption")
    assert values(spark.sql(growth_sql)) == [(0,), (2,)]
    with pytest.raises(ValueError, match="already stands for"):
        setup.create_tables(Warehouse(spark, str(tmp_path / "elsewhere")), "adoption")
    spark.sql("DROP DATABASE adoption CASCADE")
    assert_loaded_once(warehouse)


def test_release_log_can_be_compacted_in_place(spark, warehouse, run_load):
    run_load(steps=[load.append_releases_every_run])
    for _ in range(2):
        upkeep.compact_releases(Tables(spark, warehouse.location), warehouse.location)
        assert sorted_rows(Tables(spark, warehouse.location).releases.select("id")) == [
            (40,),
            (42,),
        ]


def compact(warehouse: Warehouse) -> None:
    upkeep.compact_releases(
        Tables(warehouse.spark, warehouse.location), warehouse.location
    )


def test_load_after_compaction_does_not_duplicate_runs_or_ids(
    warehouse, run_load, monkeypatch
):
    run_load()
    compact(warehouse)
    monkeypatch.setattr(
        setup,
        "record_release_ids",
        lambda *_: pytest.fail("The log was scanned for its ids."),
    )
    assert run_load([*RESPONSES, *make_visit("o/fresh", 3, 4)]).applied() == [
        1,
        1,
        1,
        1,
    ]
    assert sorted_rows(warehouse.releases.read().select("id")) == [(40,), (42,), (44,)]


def test_compaction_between_crash_and_restart_does_not_duplicate_runs(
    warehouse, run_load, monkeypatch
):
    def crash(_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.ledger.progress, "append", crash)
        run_load()
    compact(warehouse)
    run_load()
    assert sorted_rows(warehouse.releases.read().select("id")) == [(40,), (42,)]


def test_incremental_load_processes_only_new_or_previously_incomplete_visits(
    warehouse, run_load, monkeypatch
):
    incomplete = make_visit("o/old", 1, 5, releases=None)
    failed = make_visit("o/old", 1, 6, releases="<html>")
    assert run_load([*RESPONSES[:-1], *incomplete, *failed]).applied() == [5, 5, 3, 2]
    files_before = list_data_files(warehouse.snapshots.path)
    parsed = []
    read_visits = payloads.read_visits
    monkeypatch.setattr(
        payloads,
        "read_visits",
        lambda responses: parsed.append(responses) or read_visits(responses),
    )

    result = run_load(
        [
            *RESPONSES,
            *incomplete,
            *failed,
            *make_visit("o/old", 1, 7),
            *make_visit("o/unwatched", 9, 7),
        ]
    )
    assert sorted_rows(
        parsed[0].select("snapshot_date", "requested_name").distinct()
    ) == [
        (day(3), "o/fresh"),
        (day(7), "o/old"),
    ]
    rewritten_partitions = {
        path.parent.name
        for path in files_before ^ list_data_files(warehouse.snapshots.path)
    }
    assert rewritten_partitions == {
        f"snapshot_date={day(3)}",
        f"snapshot_date={day(7)}",
    }
    assert result.applied() == [1, 1, 1, 2]
    assert sorted_rows(result.outcomes.filter("ok").select("collected_at")) == [
        (run(n),) for n in (1, 2, 3, 7)
    ]


def test_rows_with_null_snapshot_date_are_rejected(warehouse, run_load):
    result = run_load(
        [{**row, "snapshot_date": None} for row in make_visit("o/fresh", 3)]
    )
    assert (result.rejected.count(), result.applied()) == (3, [0, 0, 0, 0])
    assert warehouse.snapshots.read().count() == 3


def test_unpartitioned_table_is_partitioned_before_load(warehouse, run_load, history):
    for name in ("repositories", "releases"):
        history[name].write.mode("overwrite").parquet(warehouse.tables[name].path)
    run_load()
    assert_loaded_once(warehouse)


def test_archive_preserves_values_and_deduplicates_responses(
    spark, awkward_tables, tmp_path
):
    responses = Tables(spark, awkward_tables).responses
    landing_path = str(tmp_path / "landed")
    archive = ParquetTable(spark, str(tmp_path / "archive"), API_RESPONSES)
    for batch in (responses.filter("endpoint = 'repo'"), responses):
        landing.write_landing_files(batch, landing_path, "json")
        upkeep.archive_responses(
            landing.read_landing_files(spark, landing_path, API_RESPONSES, "json"),
            archive,
        )
    assert_same_table(archive.read(), responses.distinct())


def test_incremental_trend_refresh_matches_full_recomputation(spark, table, tmp_path):
    unchanged = [snapshot(1, n, n * n) for n in range(1, 36) if n != 25] + [
        snapshot(2, n, n) for n in range(1, 10)
    ]
    changed = [
        snapshot(1, 25, 0),
        snapshot(1, 36, None),
        snapshot(2, 37, 50),
        snapshot(3, 37, 1),
    ]
    trends = ParquetTable(spark, str(tmp_path), STAR_TRENDS)
    upkeep.build_trends(trends, table(REPO_SNAPSHOTS, [*unchanged, snapshot(1, 36, 7)]))
    assert (
        upkeep.refresh_trends(trends, table(REPO_SNAPSHOTS, changed)).count()
        == len(changed) + 7
    )
    recomputed = with_star_trend(table(REPO_SNAPSHOTS, unchanged + changed)).select(
        *STAR_TRENDS.columns
    )
    assert_same_table(trends.read(), recomputed)
    assert upkeep.refresh_trends(trends, table(REPO_SNAPSHOTS, changed)).isEmpty()
