"""Visit validation, extraction of the rows to load, and collection outcome reports.

A visit passes through four stages in order. A stage fails if its response is missing or unusable, or if any
value that it would store violates a column rule. A failed stage stores nothing and skips the later stages of
that visit only. Failures are recorded as data rather than raised, so a bad response cannot fail a job.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starwake.functions.json_values import parse_as
from starwake.functions.nulls import known
from starwake.operators import payloads
from starwake.operators.payloads import (
    COUNTER_FIELDS,
    REPOSITORY_FIELDS,
    VISIT_KEY,
    get_field_paths,
)
from starwake.sources.scratch import materialize

STAGES = ("repo", "snapshot", "releases", "contributors")
# The endpoint whose response each stage reads.
STAGE_ENDPOINTS = (
    payloads.REPO_ENDPOINT,
    payloads.REPO_ENDPOINT,
    payloads.RELEASES_ENDPOINT,
    payloads.CONTRIBUTORS_ENDPOINT,
)


def watched_names(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("requested_name").distinct()


def watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to rows whose ``requested_name`` exactly matches a watchlist entry."""
    return df.join(watched_names(watchlist), "requested_name", "left_semi")


def with_stages_passed(visits: DataFrame) -> DataFrame:
    """Add ``stages_passed``, from 0 to 4. An endpoint that wasn't parsed counts as missing."""

    def is_invalid_page(endpoint: payloads.Endpoint) -> Column:
        if endpoint.name not in visits.columns:
            return lit(True)
        has_invalid_item = exists(
            endpoint.name, lambda item: ~item.is_object | (size(item.violations) > 0)
        )
        return ~known(endpoint.name) | has_invalid_item

    invalid_keys = col("repo.violations.json_key")
    return visits.withColumn(
        "stages_passed",
        when(
            ~known("repo")
            | arrays_overlap(invalid_keys, lit([f.key for f in REPOSITORY_FIELDS])),
            0,
        )
        .when(size(invalid_keys) > 0, 1)
        .when(is_invalid_page(payloads.RELEASES_ENDPOINT), 2)
        .when(is_invalid_page(payloads.CONTRIBUTORS_ENDPOINT), 3)
        .otherwise(4),
    )


def validate_visits(
    responses: DataFrame,
    watchlist: DataFrame,
    endpoints: Sequence[payloads.Endpoint] = payloads.ENDPOINTS,
) -> DataFrame:
    """Parse the visits of watched names and add ``stages_passed``. Other response bodies are not parsed."""
    return with_stages_passed(
        payloads.read_visits(responses, endpoints, watched_names(watchlist))
    )


def passed_stage(stage: str) -> Column:
    return col("stages_passed") > STAGES.index(stage)


def _source_struct(position: Column) -> Column:
    return struct(*VISIT_KEY, position.alias("position")).alias("source")


def repository_rows(visits: DataFrame) -> DataFrame:
    """Extract ``repositories`` rows from validated visits, with ``source`` lineage."""
    return visits.filter(passed_stage("repo")).select(
        *get_field_paths("repo", REPOSITORY_FIELDS),
        "collected_at",
        _source_struct(lit(0)),
    )


def snapshot_rows(visits: DataFrame) -> DataFrame:
    """Extract ``repo_snapshots`` rows from validated visits, with ``source`` lineage."""
    return visits.filter(passed_stage("snapshot")).select(
        "repo.repo_id",
        col("repo_date").alias("snapshot_date"),
        *get_field_paths("repo", COUNTER_FIELDS),
        _source_struct(lit(0)),
    )


def release_rows(visits: DataFrame) -> DataFrame:
    """Extract ``releases`` rows from validated visits, with ``source`` lineage. Ids are not assigned yet."""
    return payloads.explode_items(
        visits.filter(passed_stage("releases")), payloads.RELEASES_ENDPOINT
    ).select(
        "repo_id",
        *(field.column for field in payloads.RELEASE_FIELDS),
        "collected_at",
        _source_struct(col("position")),
    )


def contributor_rows(visits: DataFrame) -> DataFrame:
    """Extract ``contributors`` rows from validated visits, with ``source`` lineage."""
    return payloads.explode_items(
        visits.filter(passed_stage("contributors")), payloads.CONTRIBUTORS_ENDPOINT
    ).select(
        "repo_id",
        "username",
        "contributions",
        "snapshot_date",
        _source_struct(col("position")),
    )


def run_start_times(responses: DataFrame) -> Column:
    """Return all run start times as a sorted array. Its size scales with the number of runs, not the watchlist."""
    runs = responses.select("collected_at").distinct()
    return runs.agg(sort_array(collect_list("collected_at"))).scalar()


def _failed_stage() -> Column:
    return get(lit(list(STAGES)), coalesce("stages_passed", lit(0))).alias(
        "failed_stage"
    )


def progress(visits: DataFrame) -> DataFrame:
    """Return each validated visit's ``stages_passed``, counters and pending endpoint (``awaits``).

    Responses are immutable, so a visit with no pending endpoint is in a terminal state, even if it failed.
    """
    missing_endpoints = [
        when(isnull(f"{endpoint.name}_date"), endpoint.name)
        for endpoint in STAGE_ENDPOINTS
    ]
    pending_endpoint = get(array(*missing_endpoints), "stages_passed").alias("awaits")
    return visits.select(
        *VISIT_KEY, "stages_passed", pending_endpoint, "repo.stars", "repo.forks"
    )


def _expected_visits(watchlist: DataFrame, run_times: Column) -> DataFrame:
    names = watchlist.select("requested_name").distinct().withColumn("runs", run_times)
    return names.select(explode("runs").alias("collected_at"), "requested_name")


def _is_ok() -> Column:
    return coalesce(passed_stage(STAGES[-1]), lit(False))


def outcomes(
    visit_progress: DataFrame, watchlist: DataFrame, run_times: Column
) -> DataFrame:
    """Report success or the failed stage for each run and watched name, given the output of ``progress``."""
    counters = [
        when(_is_ok(), col(counter)).alias(counter) for counter in ("stars", "forks")
    ]
    joined = _expected_visits(watchlist, run_times).join(
        visit_progress, VISIT_KEY, "left"
    )
    return joined.select(*VISIT_KEY, _is_ok().alias("ok"), _failed_stage(), *counters)


def failure_reasons(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report the failed stage and its ``cause`` for each run and watched name that wasn't fully collected.

    The cause is the first that applies to that stage's response: missing, timeout, http_status, invalid_json,
    wrong_shape or column_rule. A column_rule failure includes the ``position``, ``json_key`` and ``rule`` of the
    first violation.
    """
    raw_visits = payloads.build_raw_visits(responses, wanted=watched_names(watchlist))
    reason = coalesce(
        *(
            when(col("stages_passed") == index, _failure_reason(index))
            for index in range(len(STAGES))
        )
    )
    reasons = with_stages_passed(
        raw_visits.select("*", payloads.parse_bodies())
    ).withColumn("reason", reason)
    cause = coalesce("reason.cause", lit("missing"))
    violation = when(cause == "column_rule", col("reason.violation"))
    return (
        _expected_visits(watchlist, run_start_times(responses))
        .join(reasons.select(*VISIT_KEY, "stages_passed", "reason"), VISIT_KEY, "left")
        .filter(~_is_ok())
        .select(
            *VISIT_KEY,
            _failed_stage(),
            cause.alias("cause"),
            "reason.status",
            *(violation[name].alias(name) for name in ("position", "json_key", "rule")),
        )
    )


def _failure_reason(stage_index: int) -> Column:
    """Build a struct of ``cause``, ``status`` and first ``violation`` for a visit that failed at the given stage.

    Requires both the raw and the parsed response columns.
    """
    endpoint = STAGE_ENDPOINTS[stage_index]
    parsed = col(endpoint.name)
    status = col(f"{endpoint.name}_status")
    items = parsed if endpoint.page_size else array(parsed)
    is_json = expr(parse_as(f"{endpoint.name}_body", "variant")).isNotNull()
    cause = (
        when(isnull(f"{endpoint.name}_date"), "missing")
        .when(status.isNull(), "timeout")
        .when(status >= 400, "http_status")
        .when(parsed.isNull() & ~is_json, "invalid_json")
        .when(
            parsed.isNull() | exists(items, lambda item: ~item.is_object), "wrong_shape"
        )
        .otherwise("column_rule")
    )
    stage_keys = [
        field.key
        for field in (
            REPOSITORY_FIELDS if STAGES[stage_index] == "repo" else endpoint.fields
        )
    ]

    def get_violations(item: Column) -> Column:
        stage_violations = F.filter(
            item.violations, lambda v: v.json_key.isin(stage_keys)
        )
        return transform(
            stage_violations, lambda v: struct(item.position, v.json_key, v.rule)
        )

    first_violation = array_min(flatten(transform(items, get_violations)))
    violation = first_violation.cast(
        "struct<position: int, json_key: string, rule: string>"
    )
    return struct(
        cause.alias("cause"), status.alias("status"), violation.alias("violation")
    )


def run_summary(
    visit_progress: DataFrame, watchlist: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the watched names, fully collected names and failures at each stage for every run.

    ``visit_progress`` is the output of ``progress``. Names that a run never requested are counted without
    generating a row for each.
    """
    name_count = watchlist.select("requested_name").distinct().agg(count("*")).scalar()
    runs = responses.select("collected_at").filter(known("collected_at")).distinct()
    passed_counts = [count_if(passed_stage(stage)).alias(stage) for stage in STAGES]
    counts = (
        visit_progress.unionByName(runs, allowMissingColumns=True)
        .groupBy("collected_at")
        .agg(*passed_counts)
    )
    return counts.withColumn("names", name_count).select(
        "collected_at",
        "names",
        col(STAGES[-1]).alias("collected"),
        *(
            (col(prev) - col(stage)).alias(f"failed_at_{stage}")
            for prev, stage in pairwise(["names", *STAGES])
        ),
    )


def retry_list(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the watched names that the latest run didn't finish, with their consecutive failure counts.

    Earlier runs are parsed only for those names.
    """
    latest_run = responses.filter(
        col("collected_at") == responses.agg(F.max("collected_at")).scalar()
    )
    finished = validate_visits(latest_run, watchlist).filter(passed_stage(STAGES[-1]))
    unfinished = materialize(
        watchlist.select("requested_name")
        .distinct()
        .join(finished, "requested_name", "left_anti")
    )
    visits = validate_visits(responses, unfinished)
    visit_history = visits.groupBy("requested_name").agg(
        F.max(when(passed_stage(STAGES[-1]), col("collected_at"))).alias("last_ok_at"),
        F.max("collected_at").alias("last_visit"),
        max_by("stages_passed", "collected_at").alias("stages_passed"),
    )
    in_latest_run = col("last_visit") == array_max("runs")
    failed_runs = F.filter(
        "runs", lambda run: coalesce(run > col("last_ok_at"), lit(True))
    )
    return (
        unfinished.join(visit_history, "requested_name", "left")
        .withColumn("runs", run_start_times(responses))
        .withColumn("stages_passed", when(in_latest_run, col("stages_passed")))
        .select(
            "requested_name",
            _failed_stage(),
            "last_ok_at",
            size(failed_runs).cast("long").alias("failed_runs"),
        )
        .filter(col("failed_runs") > 0)
    )
