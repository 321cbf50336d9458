"""Load validated visits into the warehouse tables.

Each table load is idempotent: stored rows record their source, and the ledger tracks sources removed by compaction.
A job interrupted at any point can therefore be completed by rerunning it. Once all tables are written, the ledger
also records each visit's progress so that later loads can skip it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count_if,
    lit,
    when,
)

from starwake.functions.nulls import known
from starwake.jobs import setup
from starwake.operators import collection, merges, ordering, payloads
from starwake.session import run_concurrently
from starwake.sources import scratch
from starwake.sources.ledger import with_run_date
from starwake.sources.parquet_table import get_partition_values
from starwake.sources.schemas import VISIT_KEY
from starwake.sources.warehouse import Warehouse

Step = Callable[[Warehouse, DataFrame], None]


@dataclass(frozen=True)
class LoadResult:
    """Result of loading a batch of responses.

    ``standing`` is the current progress of the visits in the given runs, across all loads. ``advances`` holds this
    load's progress updates, with ``stages_before``. ``rejected`` holds the input rows missing a key or date,
    and ``outcomes`` has one row per run and watchlist repository.
    """

    standing: DataFrame
    advances: DataFrame
    rejected: DataFrame
    outcomes: DataFrame

    def applied(self) -> list[int]:
        """Return the number of visits that completed each stage during this load."""
        before = col("stages_before")
        after = col("stages_passed")
        counts = [
            count_if((before <= stage) & (after > stage))
            for stage in range(len(collection.STAGES))
        ]
        return list(self.advances.agg(*counts).first())


def upsert_repositories(warehouse: Warehouse, visits: DataFrame) -> None:
    """Insert new repositories by id, and update the description and language of existing ones."""
    warehouse.repositories.merge(
        collection.repository_rows(visits), merges.merge_repositories
    )


def upsert_snapshots(warehouse: Warehouse, visits: DataFrame) -> None:
    """Upsert counters by repository and date, rewriting only the affected date partitions."""
    warehouse.snapshots.merge(collection.snapshot_rows(visits), merges.merge_snapshots)


def upsert_contributors(warehouse: Warehouse, visits: DataFrame) -> None:
    """Upsert the contributors for each repository and date, rewriting only the affected date partitions."""
    warehouse.contributors.merge(
        collection.contributor_rows(visits), merges.merge_contributors, clustered=True
    )


def append_releases_every_run(warehouse: Warehouse, visits: DataFrame) -> None:
    """Append the releases observed in each run, so that the log also captures later edits."""
    dated_visits = with_run_date(visits)
    compacted_visits = warehouse.ledger.compacted_visits.read_touched(dated_visits)
    incoming_releases = _build_release_rows(
        visits.join(compacted_visits, VISIT_KEY, "left_anti")
    )
    # Few visits are reprocessed. Materializing gives Spark their size, so the anti-join needn't shuffle the releases.
    existing_sources = scratch.materialize(
        merges.get_stored_sources(warehouse.releases.read_touched(dated_visits), visits)
    )
    _append_with_ids(
        warehouse, merges.find_new_release_writes(existing_sources, incoming_releases)
    )


def append_new_releases(warehouse: Warehouse, visits: DataFrame) -> None:
    """Append the first observed version of each release that is not already in the log."""
    _append_with_ids(
        warehouse,
        merges.find_new_releases(
            warehouse.releases.read(), _build_release_rows(visits)
        ),
    )


def _build_release_rows(visits: DataFrame) -> DataFrame:
    return with_run_date(collection.release_rows(visits))


def _append_with_ids(warehouse: Warehouse, df: DataFrame) -> None:
    """Append releases with sequential ids ordered by ``source``, starting after the highest id ever assigned."""
    numbered_df = ordering.with_global_row_number(df, ["source"], "id")
    max_id = setup.highest_release_id(warehouse)
    if row_count := numbered_df.count():
        warehouse.ledger.reserve_release_ids(max_id + row_count)
        warehouse.releases.append(
            numbered_df.withColumn("id", col("id") + max_id), clustered=True
        )


ALL_STEPS = (
    upsert_repositories,
    upsert_snapshots,
    append_releases_every_run,
    upsert_contributors,
)
STEPS_WITH_RELEASE_DEDUP = (
    upsert_repositories,
    upsert_snapshots,
    append_new_releases,
    upsert_contributors,
)


def load_visits(
    warehouse: Warehouse, visits: DataFrame, steps: Sequence[Step] = ALL_STEPS
) -> None:
    """Run ``steps`` concurrently. ``visits`` should be materialized because every step reads it."""
    for name, table in warehouse.tables.items():
        if setup.has_unfinished_import(table):
            raise RuntimeError(
                f"The import of {name} stopped midway; run it again before loading."
            )
    setup.create_tables(warehouse)
    with scratch.scope():
        run_concurrently(
            warehouse.spark, (partial(step, warehouse, visits) for step in steps)
        )


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    watchlist: DataFrame,
    steps: Sequence[Step] = ALL_STEPS,
) -> LoadResult:
    """Load responses for watchlist repositories, skipping previously loaded visits that cannot progress further.

    For skipped visits, only the keys are read: bodies are not parsed and date partitions are not rewritten. The
    ledger assumes that ``steps`` includes every step these visits will ever need.
    """
    ledger = warehouse.ledger
    valid_df = responses.filter(payloads.has_required_keys())
    watched_names = collection.watched_names(watchlist)
    run_dates = get_partition_values(with_run_date(responses), "run_date")
    prior_progress = ledger.standing(run_dates)
    pending_df, pending_keys = (
        (valid_df, watched_names)
        if ledger.is_empty()
        else _find_pending_visits(valid_df, watchlist, prior_progress)
    )
    parsed_df = payloads.read_visits(
        payloads.repartition_by_visit(pending_df, pending_keys)
    )
    visits = scratch.materialize(collection.with_stages_passed(parsed_df))

    progress_updates = _find_progress_updates(
        collection.progress(visits), prior_progress
    )
    if not visits.isEmpty():
        load_visits(warehouse, visits, steps)
        ledger.progress.append(with_run_date(progress_updates.drop("stages_before")))
    current_progress = ledger.standing(run_dates)
    outcomes = collection.outcomes(
        current_progress, watchlist, collection.run_start_times(responses)
    )
    return LoadResult(
        collection.watched(current_progress, watchlist),
        progress_updates,
        responses.filter(~payloads.has_required_keys()),
        outcomes,
    )


def _find_pending_visits(
    responses: DataFrame, watchlist: DataFrame, prior_progress: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the responses from runs with pending visits, and the keys of those visits.

    A watchlist repository's visit is pending if it is not in the ledger or its awaited response has arrived.
    """
    endpoints = array(
        *(
            when(bool_or(col("endpoint") == endpoint.name), endpoint.name)
            for endpoint in payloads.ENDPOINTS
        )
    )
    visits = (
        responses.groupBy(*VISIT_KEY)
        .agg(endpoints.alias("endpoints"))
        .join(prior_progress, VISIT_KEY, "left")
    )
    is_pending = ~known("stages_passed") | array_contains("endpoints", col("awaits"))
    pending_keys = scratch.materialize(
        collection.watched(visits.filter(is_pending), watchlist).select(VISIT_KEY)
    )
    # Filter on literal run timestamps so the scan skips other runs' files. The schedule bounds how many are collected.
    run_times = [
        ts
        for (ts,) in pending_keys.select(col("collected_at").cast("string"))
        .distinct()
        .collect()
    ]
    in_pending_run = col("collected_at").isin(
        [lit(ts).cast("timestamp_ntz") for ts in run_times]
    )
    return responses.filter(in_pending_run), pending_keys


def _find_progress_updates(progress: DataFrame, prior_progress: DataFrame) -> DataFrame:
    """Return ledger updates for visits that are new, passed more stages, or whose awaited response was unusable."""
    prior_stages = prior_progress.select(
        *VISIT_KEY, col("stages_passed").alias("stages_before")
    )
    stage_delta = col("stages_passed") - col("stages_before")
    needs_update = (
        stage_delta.isNull()
        | (stage_delta > 0)
        | ((stage_delta == 0) & ~known("awaits"))
    )
    return (
        progress.join(prior_stages, VISIT_KEY, "left")
        .filter(needs_update)
        .fillna(0, subset="stages_before")
    )
