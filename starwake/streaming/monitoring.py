"""Streaming jobs that monitor data collection. They never read response bodies."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from starwake.operators.payloads import is_successful_response
from starwake.session import run_concurrently
from starwake.sources.ledger import with_run_date
from starwake.sources.parquet_table import ParquetTable, upsert_by_key
from starwake.sources.schemas import API_RESPONSES, RESPONSE_KEY, TableSpec
from starwake.sources.scratch import materialize
from starwake.streaming.base import StreamJob

# HTTP status codes the API returns when a request exceeds the rate limit.
RATE_LIMIT_STATUSES = (403, 429)

HEALTH_COUNTS = (
    "responses",
    "succeeded",
    "rate_limited",
    "other_errors",
    "timed_out",
    "late",
)
HEALTH_WINDOWS = TableSpec(
    "health_windows",
    {
        "window_start": "timestamp_ntz",
        "endpoint": "string",
        **dict.fromkeys(HEALTH_COUNTS, "bigint"),
        "last_batch_id": "bigint",
        "window_date": "date",
    },
    partition_by="window_date",
)

# Deduplication state: the key of each counted response and the batch in which it first arrived.
COUNTED_RESPONSES = replace(
    API_RESPONSES.only(*RESPONSE_KEY).extended(batch_id="bigint", run_date="date"),
    name="counted_responses",
    partition_by="run_date",
)

# ``withdrawn`` soft-deletes an incident when a late response shows that its streak never happened or began earlier.
INCIDENTS = TableSpec(
    "incidents",
    {
        "requested_name": "string",
        "first_failed_at": "timestamp_ntz",
        "last_failed_at": "timestamp_ntz",
        "failures": "int",
        "last_status": "int",
        "recovered_at": "timestamp_ntz",
        "withdrawn": "boolean",
    },
    bucket_by=("requested_name",),
)
_INCIDENT_KEY = ["requested_name", "first_failed_at"]

REPO_CALLS = TableSpec(
    "calls",
    API_RESPONSES.only("requested_name", "collected_at", "status").columns,
    sort_by=("requested_name",),
    bucket_by=("requested_name",),
)


class CollectionHealth(StreamJob):
    """Counts responses by endpoint and outcome in tumbling windows on ``landed_at``, including the open window.

    Each response is counted exactly once, no matter how late it arrives or how often it is redelivered.
    """

    inputs = (API_RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str, window: str = "10 minutes"):
        super().__init__(spark, folder)
        self.window = window
        self._counted = self.state_table(COUNTED_RESPONSES)
        self._windows = ParquetTable(spark, folder, HEALTH_WINDOWS).open()

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        first_arrival = F.min(struct("landed_at", "status")).alias("first")
        return with_run_date(
            batch.groupBy(*RESPONSE_KEY)
            .agg(first_arrival)
            .select(*RESPONSE_KEY, "first.*")
        )

    def apply(self, responses: DataFrame, batch_id: int) -> None:
        def add_idempotently(stored: DataFrame, counts: DataFrame) -> DataFrame:
            window_key = ["window_date", "window_start", "endpoint"]
            unapplied = counts.join(
                stored.filter(col("last_batch_id") == batch_id), window_key, "left_anti"
            )
            totals = (F.sum(column).alias(column) for column in HEALTH_COUNTS)
            windows = stored.unionByName(unapplied).groupBy(window_key)
            return windows.agg(*totals, F.max("last_batch_id").alias("last_batch_id"))

        counted = self._counted.read_touched(responses).filter(
            col("batch_id") < batch_id
        )
        batch_id_col = lit(batch_id).cast("long")
        unseen = materialize(
            responses.join(counted, RESPONSE_KEY, "left_anti").withColumn(
                "batch_id", batch_id_col
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._windows.merge(
                    self._counts(unseen).withColumn("last_batch_id", batch_id_col),
                    add_idempotently,
                ),
                lambda: self._counted.append(unseen.select(*COUNTED_RESPONSES.columns)),
            ],
        )

    def _counts(self, responses: DataFrame) -> DataFrame:
        is_rate_limited = col("status").isin(*RATE_LIMIT_STATUSES)
        return (
            responses.groupBy(
                F.window("landed_at", self.window)["start"].alias("window_start"),
                "endpoint",
            )
            .agg(
                count("*").alias("responses"),
                count_if(is_successful_response()).alias("succeeded"),
                count_if(is_rate_limited).alias("rate_limited"),
                count_if(~is_successful_response() & ~is_rate_limited).alias(
                    "other_errors"
                ),
                count_if(col("status").isNull()).alias("timed_out"),
                count_if(
                    col("landed_at") > col("collected_at") + expr("INTERVAL 1 HOUR")
                ).alias("late"),
            )
            .withColumn("window_date", to_date("window_start"))
        )

    def result(self) -> DataFrame:
        return self._windows.read().select("window_start", "endpoint", *HEALTH_COUNTS)


class FailureStreaks(StreamJob):
    """Maintains a table of incidents: consecutive runs in which the repo call for a requested name failed.

    An in-order call needs only that name's recent calls, from its last success onward. Every call is also appended to
    a history table, which is read only for late calls that predate that success and so may change an earlier streak.
    """

    inputs = (API_RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str, min_failures: int = 3):
        super().__init__(spark, folder)
        self.min_failures = min_failures
        self._all_calls = self.state_table(REPO_CALLS)
        self._recent_calls = self.state_table(replace(REPO_CALLS, name="recent_calls"))
        self._incidents = ParquetTable(spark, folder, INCIDENTS).open()

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return (
            batch.filter(col("endpoint") == "repo")
            .select(*REPO_CALLS.columns)
            .distinct()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        recent_calls = self._recent_calls.read_touched(batch).join(
            batch, "requested_name", "left_semi"
        )
        successes = recent_calls.filter(is_successful_response()).select(
            "requested_name", col("collected_at").alias("settled_at")
        )
        late_calls = materialize(
            batch.join(successes, "requested_name").filter(
                col("collected_at") < col("settled_at")
            )
        )
        history = self._all_calls.read_touched(late_calls).join(
            late_calls, "requested_name", "left_semi"
        )
        calls = materialize(
            batch.unionByName(recent_calls).unionByName(history).distinct()
        )

        run_concurrently(
            self.spark,
            [
                lambda: self._update_incidents(calls),
                lambda: self._all_calls.append(batch),
            ],
        )
        # Update recent calls last: on a retry, the batch's calls are then treated as late and the history is complete.
        last_success = F.max(when(is_successful_response(), col("collected_at"))).over(
            Window.partitionBy("requested_name")
        )
        is_recent = coalesce(col("collected_at") >= last_success, lit(True))
        new_state = (
            calls.withColumn("is_recent", is_recent)
            .filter("is_recent")
            .drop("is_recent")
        )
        self._recent_calls.merge(new_state, upsert_by_key(["requested_name"]))

    def _update_incidents(self, calls: DataFrame) -> None:
        """Upsert new, changed and withdrawn incidents in the time range that ``calls`` covers for each name."""
        start_times = calls.groupBy("requested_name").agg(
            F.min("collected_at").alias("since")
        )
        active = (
            self._incidents.read_touched(calls)
            .filter(~col("withdrawn"))
            .join(start_times, "requested_name")
        )
        stored = active.filter(col("first_failed_at") >= col("since")).select(
            *INCIDENTS.columns
        )
        recomputed = self._streaks(calls).withColumn("withdrawn", lit(False))
        withdrawn = stored.join(recomputed, _INCIDENT_KEY, "left_anti").withColumn(
            "withdrawn", lit(True)
        )
        changes = materialize(recomputed.subtract(stored).unionByName(withdrawn))
        self._incidents.merge(changes, upsert_by_key(_INCIDENT_KEY))

    def _streaks(self, calls: DataFrame) -> DataFrame:
        """Find failure streaks and their recoveries by grouping on the count of prior successes (gaps and islands)."""
        window = Window.partitionBy("requested_name").orderBy("collected_at")
        prior_successes = count_if(is_successful_response()).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        failed_at = when(~is_successful_response(), col("collected_at"))
        return (
            calls.withColumn("streak", prior_successes)
            .groupBy("requested_name", "streak")
            .agg(
                F.min(failed_at).alias("first_failed_at"),
                F.max(failed_at).alias("last_failed_at"),
                count(failed_at).cast("int").alias("failures"),
                max_by("status", failed_at).alias("last_status"),
                F.max(when(is_successful_response(), col("collected_at"))).alias(
                    "recovered_at"
                ),
            )
            .filter(col("failures") >= self.min_failures)
            .drop("streak")
        )

    def result(self) -> DataFrame:
        return self._incidents.read().filter(~col("withdrawn")).drop("withdrawn")
