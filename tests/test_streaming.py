"""Test streaming jobs with out-of-order data and recovery from a failure between writing and committing a batch."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starwake.sources import landing
from starwake.sources.schemas import (
    CONTRIBUTORS,
    REPO_SNAPSHOTS,
    REPOSITORIES,
    WATCHLIST,
)
from starwake.sources.warehouse import Warehouse
from starwake.streaming import ingest, monitoring, releases, snapshots
from starwake.streaming.base import StreamJob
from starwake.streaming.replay import get_landing_folder
from tests.builders import (
    make_contributor,
    list_data_files,
    day,
    release,
    make_repository,
    response,
    run,
    snapshot,
    make_visit,
)
from tests.comparison import sorted_rows


@pytest.fixture
def deliver(table, monkeypatch):
    """Provide a helper that writes one list of rows per input stream, runs the job, and returns its sorted result."""

    def run_job(job: StreamJob) -> None:
        streams = [
            landing.stream_landing_files(job.spark, get_landing_folder(job, spec), spec)
            for spec in job.inputs
        ]
        job.start(*streams).awaitTermination()

    def land_and_run(
        job: StreamJob, *input_batches: list[dict], fail_once: bool = False
    ) -> list[tuple]:
        for spec, rows in zip(job.inputs, input_batches, strict=True):
            landing.write_landing_files(
                table(spec, rows).coalesce(1), get_landing_folder(job, spec)
            )
        if fail_once:
            original_apply = job.apply

            def apply_and_fail(*args) -> None:
                original_apply(*args)
                raise RuntimeError("stopped on purpose")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(job, "apply", apply_and_fail)
                run_job(job)
        run_job(job)
        return sorted_rows(job.result())

    return land_and_run


def test_ingest_merges_visit_across_batches_without_duplicates(
    spark, table, tmp_path, deliver
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    watchlist_df = table(WATCHLIST, [{"requested_name": "o/x"}])
    job = ingest.IncrementalIngest(warehouse, str(tmp_path / "job"), watchlist_df)
    repo_response, releases_response, contributors_response = make_visit(
        "o/x", 1, contributors=[{}]
    )
    assert deliver(job, [contributors_response, repo_response]) == [
        (1, "o/x", None, None, 1, 0, 0, day(1), 10)
    ]
    assert deliver(job, [releases_response, repo_response], fail_once=True) == [
        (1, "o/x", None, None, 1, 1, 1, day(1), 10)
    ]


def test_new_contributors_waits_for_repo_response_and_keeps_earliest_date(
    spark, table, tmp_path, deliver
):
    job = ingest.NewContributors(
        spark, str(tmp_path), table(CONTRIBUTORS, [make_contributor(1, "known")])
    )
    accounts = [{"login": "known"}, {"login": "new"}]
    early_repo_response, _, early_contributors_response = make_visit(
        "o/x", 1, 1, contributors=accounts
    )
    assert deliver(
        job,
        [early_contributors_response, *make_visit("o/x", 1, 5, contributors=accounts)],
    ) == [(1, "new", day(5))]
    assert deliver(job, [early_repo_response], fail_once=True) == [(1, "new", day(1))]


def test_collection_health_deduplicates_responses(spark, tmp_path, deliver):
    job = monitoring.CollectionHealth(spark, str(tmp_path))
    ok_response = response("o/a", "repo", "")
    rate_limited_response = response("o/b", "repo", "", status=429)
    late_response = {
        **response("o/c", "repo", "", status=None),
        "landed_at": run(1) + timedelta(minutes=70),
    }
    assert deliver(job, [ok_response, ok_response]) == [
        (run(1), "repo", 1, 1, 0, 0, 0, 0)
    ]
    assert deliver(
        job, [ok_response, rate_limited_response, late_response], fail_once=True
    ) == [
        (run(1), "repo", 2, 1, 1, 0, 0, 0),
        (late_response["landed_at"], "repo", 1, 0, 0, 0, 1, 1),
    ]


def test_collection_health_counts_new_responses_regardless_of_age(
    spark, tmp_path, deliver
):
    job = monitoring.CollectionHealth(spark, str(tmp_path))
    deliver(job, [response("o/a", "repo", "", 400)])
    windows = deliver(
        job, [response("o/b", "repo", "", 380), response("o/c", "repo", "", 1)]
    )
    assert sum(row[2] for row in windows) == 3


def test_late_success_splits_failure_streak(spark, tmp_path, deliver):
    job = monitoring.FailureStreaks(spark, str(tmp_path))
    failures = [
        response("o/a", "repo", "", n, status=500 if n < 7 else None)
        for n in (1, 2, 4, 5, 7)
    ]
    assert deliver(job, failures) == [("o/a", run(1), run(7), 5, None, None)]
    successes = [response("o/a", "repo", "", n) for n in (3, 8)]
    assert deliver(job, successes, fail_once=True) == [
        ("o/a", run(4), run(7), 3, None, run(8))
    ]
    assert deliver(job, [response("o/a", "repo", "", 6)]) == []


def test_leaderboard_applies_score_decreases_and_ignores_stale_snapshots(
    spark, table, tmp_path, deliver
):
    job = snapshots.LiveLeaderboard(
        spark,
        str(tmp_path),
        table(REPOSITORIES, [make_repository(n, "o") for n in range(11)]),
    )
    leaders = deliver(job, [snapshot(n, 5, 100 - n) for n in range(11)])
    assert [row[2] for row in leaders] == list(range(10))
    leaders = deliver(
        job,
        [snapshot(0, 6, 1), snapshot(5, 1, 999), snapshot(1, 9, None)],
        fail_once=True,
    )
    assert [row[2] for row in leaders] == list(range(1, 11))


def test_momentum_resumes_after_gap_and_quarantines_late_snapshots(
    spark, tmp_path, deliver
):
    job = snapshots.StarMomentum(spark, str(tmp_path))
    deliver(job, [snapshot(1, n, n * n) for n in range(1, 10)])
    deliver(job, [snapshot(2, 20, 1)])
    trend = deliver(job, [snapshot(1, 60, 100)], fail_once=True)
    assert len(trend) == 11 and trend[9] == (1, day(60), 100, 19, (100 - 9) / 7)
    assert (
        len(deliver(job, [snapshot(1, 30, 90), snapshot(1, 61, 101)], fail_once=True))
        == 12
    )
    assert sorted_rows(job.late.read()) == [(1, day(30), 90)]


def test_release_changes_compares_against_last_non_null_values(
    spark, tmp_path, deliver
):
    job = releases.ReleaseChanges(spark, str(tmp_path))
    states = [
        (None, True),
        (5, None),
        (None, None),
        (5, False),
        (5, False),
        (6, None),
        (None, True),
    ]
    release_rows = [
        release(n, 1, release_tag=None, body_length=length, is_prerelease=prerelease)
        for n, (length, prerelease) in enumerate(states)
    ]
    deliver(job, release_rows[:3])
    events = deliver(job, release_rows[3:], fail_once=True)
    assert [(row[0], row[3]) for row in events] == [
        (0, "new"),
        (3, "promoted"),
        (5, "edited"),
        (6, "edited"),
    ]


def test_release_impact_emits_gain_once_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    job = releases.ReleaseImpact(spark, str(tmp_path))
    assert deliver(job, [release(1, 1)], [snapshot(1, 1, 10), snapshot(2, 1, 10)]) == []
    first_gain = (1, 1, day(1), 10, 5)
    assert deliver(job, [], [snapshot(1, 8, 15), snapshot(2, 8, None)]) == [first_gain]
    final_batches = [release(2, 1, body_length=99), release(3, 2)], [snapshot(3, 8, 0)]
    assert deliver(job, *final_batches, fail_once=True) == [
        first_gain,
        (3, 2, day(1), 10, None),
    ]


def test_running_query_processes_new_files(spark, table, tmp_path):
    job = snapshots.StarMomentum(spark, str(tmp_path / "job"))
    folder = str(tmp_path / "landed")
    landing.write_landing_files(
        table(REPO_SNAPSHOTS, [snapshot(1, 1, 10)]).coalesce(1), folder, "json"
    )
    stream_df = landing.stream_landing_files(
        spark, folder, REPO_SNAPSHOTS, "json", max_files_per_batch=1
    )
    query = job.start(stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        landing.write_landing_files(
            table(REPO_SNAPSHOTS, [snapshot(1, 2, 14)]).coalesce(1), folder, "json"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [
        (1, day(1), 10, None, None),
        (1, day(2), 14, 4, 4.0),
    ]


def _setup_ingest_job(spark, table, folder: str) -> tuple:
    watchlist_rows = [{"requested_name": f"o/{n}"} for n in range(60)]
    job = ingest.IncrementalIngest(
        Warehouse(spark, f"{folder}/tables"),
        f"{folder}/job",
        table(WATCHLIST, watchlist_rows),
    )
    incomplete_visit_rows = [
        row
        for n in range(60)
        for row in make_visit(f"o/{n}", n, 1 + n % 3, contributors=None)
    ]
    return (
        job,
        [incomplete_visit_rows],
        [[response("o/0", "contributors", [{"login": "u"}])]],
    )


def _newcomers(spark, table, folder: str) -> tuple:
    job = ingest.NewContributors(spark, folder, table(CONTRIBUTORS, []))
    visit_rows = [row for n in range(60) for row in make_visit(f"o/{n}", n)]
    return job, [visit_rows], [make_visit("o/1", 1, contributors=[{"login": "x"}])]


def _streaks(spark, table, folder: str) -> tuple:
    failures = [
        response(f"o/{n}", "repo", "", run_number, status=500)
        for n in range(60)
        for run_number in (1, 2, 3)
    ]
    return (
        monitoring.FailureStreaks(spark, folder),
        [failures],
        [[response("o/1", "repo", "", 4)]],
    )


def _setup_release_changes_job(spark, table, folder: str) -> tuple:
    release_rows = [release(n, n) for n in range(60)]
    return (
        releases.ReleaseChanges(spark, folder),
        [release_rows],
        [[release(60, 1, body_length=1)]],
    )


@pytest.mark.parametrize(
    "case", [_setup_ingest_job, _newcomers, _streaks, _setup_release_changes_job]
)
def test_small_batch_rewrites_at_most_one_partition_per_table(
    spark, table, tmp_path, deliver, case
):
    job, history, small_batch = case(spark, table, str(tmp_path))
    initial_result = deliver(job, *history)
    files_before = list_data_files(tmp_path)
    assert deliver(job, *small_batch) != initial_result
    rewritten_partitions = {
        path.parent for path in files_before - list_data_files(tmp_path)
    }
    assert (
        0
        < len(rewritten_partitions)
        == len({folder.parent for folder in rewritten_partitions})
    )
    assert all(
        len(list(folder.parent.glob("*=*"))) >= 3 for folder in rewritten_partitions
    )


def test_release_impact_prunes_unrelated_state_partitions(spark, tmp_path, deliver):
    job = releases.ReleaseImpact(spark, str(tmp_path))
    deliver(
        job,
        [release(1, 1), release(2, 2, published_at=run(100))],
        [snapshot(1, 1, 10), snapshot(2, 100, 10)],
    )
    files_before = list_data_files(tmp_path / "_state")
    unrelated_files = [
        path for path in files_before if "2024-01" not in path.parent.name
    ]
    # These files are corrupted on purpose, so that reading any of them would fail the batch.
    for path in unrelated_files:
        path.write_text("not Parquet")
    assert deliver(job, [], [snapshot(1, 8, 15)]) == [(1, 1, day(1), 10, 5)]
    assert len(unrelated_files) >= 3 and files_before < list_data_files(
        tmp_path / "_state"
    )
