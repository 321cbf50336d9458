"""Streaming jobs that assemble API responses into visits, regardless of arrival order or delay."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.nulls import known
from starwake.jobs import load, setup
from starwake.operators import collection, integrity, payloads
from starwake.operators.contributors import MEMBER_KEY, members
from starwake.session import run_concurrently
from starwake.sources import scratch
from starwake.sources.ledger import with_run_date
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.schemas import API_RESPONSES, VISIT_KEY, TableSpec
from starwake.sources.scratch import materialize
from starwake.sources.tables import Tables
from starwake.sources.warehouse import Warehouse
from starwake.streaming.base import BatchLog, StreamJob

NEW_CONTRIBUTORS = TableSpec(
    "newcomers",
    {"repo_id": "bigint", "username": "string", "first_seen": "date"},
    bucket_by=("repo_id",),
)
REJECTED_RESPONSES = replace(API_RESPONSES, name="rejected")


class VisitStream(StreamJob):
    """Calls ``on_visits`` with each visit updated by a micro-batch, including all responses received so far.

    Parsed responses of incomplete visits are buffered in a state table partitioned by run date. A batch reads only
    the partitions for the dates it contains. Rows with a missing key or date are written to ``rejected``.
    """

    inputs = (API_RESPONSES,)
    endpoints: Sequence[payloads.Endpoint] = payloads.ENDPOINTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejected = BatchLog(spark, folder, REJECTED_RESPONSES)

    def wanted(self) -> DataFrame | None:
        """Return the repository names whose responses should be parsed, or None to parse all responses."""
        return None

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if not (rejected := batch.filter(~payloads.has_required_keys())).isEmpty():
            self.rejected.append(rejected, batch_id)
        return with_run_date(payloads.read_visits(batch, self.endpoints, self.wanted()))

    def apply(self, visits: DataFrame, batch_id: int) -> None:
        pending_table = self.state_table(
            TableSpec("waiting", dict(visits.dtypes), partition_by="run_date")
        )
        is_complete = known(*(f"{endpoint.name}_date" for endpoint in self.endpoints))
        partial_visits = visits.filter(~is_complete)
        buffered_visits = pending_table.read_touched(partial_visits).join(
            partial_visits, VISIT_KEY, "left_semi"
        )
        merged = materialize(
            payloads.combine_visits(partial_visits.unionByName(buffered_visits))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.on_visits(visits.filter(is_complete).unionByName(merged)),
                lambda: pending_table.append(
                    partial_visits.join(
                        merged.filter(~is_complete), VISIT_KEY, "left_semi"
                    )
                ),
            ],
        )

    @abstractmethod
    def on_visits(self, visits: DataFrame) -> None:
        """Process visits. Some may have been processed before, with the same or fewer responses."""


class IncrementalIngest(VisitStream):
    """Loads responses into the warehouse incrementally, with the same result as a single batch load.

    The watchlist is fixed at startup; restart the job after changing it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        watchlist: DataFrame,
        steps: Sequence[load.Step] = load.ALL_STEPS,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.watchlist = watchlist
        self.steps = steps
        setup.create_tables(warehouse)

    def wanted(self) -> DataFrame:
        return collection.watched_names(self.watchlist)

    def on_visits(self, visits: DataFrame) -> None:
        load.load_visits(
            self.warehouse,
            materialize(collection.with_stages_passed(visits)),
            self.steps,
        )

    def result(self) -> DataFrame:
        return integrity.count_rows_per_repository(
            Tables(self.spark, self.warehouse.location).stored()
        )


class NewContributors(VisitStream):
    """Maintains a table of accounts that appear in a repository's responses but not in ``contributors``."""

    endpoints = (payloads.REPO_ID_ENDPOINT, payloads.CONTRIBUTORS_ENDPOINT)

    def __init__(self, spark: SparkSession, folder: str, contributors: DataFrame):
        super().__init__(spark, folder)
        self._known_members = ParquetTable(
            spark,
            scratch.create_scratch_folder(spark, "members"),
            NEW_CONTRIBUTORS.only(*MEMBER_KEY),
        )
        self._known_members.overwrite(members(contributors))
        self._newcomers = ParquetTable(spark, folder, NEW_CONTRIBUTORS).open()

    def on_visits(self, visits: DataFrame) -> None:
        contributor_rows = payloads.explode_items(
            visits, payloads.CONTRIBUTORS_ENDPOINT
        ).filter(known(*MEMBER_KEY))
        batch_members = _aggregate_first_seen(
            contributor_rows.withColumnRenamed("snapshot_date", "first_seen")
        )
        known_members = self._known_members.read_touched(visits.select("repo.repo_id"))
        new_members = materialize(
            batch_members.join(known_members, MEMBER_KEY, "left_anti")
        )
        self._newcomers.merge(
            new_members,
            lambda stored, updates: _aggregate_first_seen(stored.unionByName(updates)),
        )

    def result(self) -> DataFrame:
        return self._newcomers.read()


def _aggregate_first_seen(df: DataFrame) -> DataFrame:
    return df.groupBy(*MEMBER_KEY).agg(F.min("first_seen").alias("first_seen"))
