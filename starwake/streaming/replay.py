"""Backfill a streaming job by replaying rows from stored tables in arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_date

from starwake.functions.dates import epoch_micros
from starwake.sources import files, landing, schemas
from starwake.sources.schemas import TableSpec
from starwake.streaming.base import StreamJob

NUM_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """Source rows for one of a job's input streams, with an integer ``arrival`` expression that orders them."""

    spec: TableSpec
    rows: DataFrame
    arrival: Column

    @classmethod
    def of_snapshots(cls, snapshots: DataFrame) -> "Feed":
        return cls(schemas.REPO_SNAPSHOTS, snapshots, unix_date("snapshot_date"))

    @classmethod
    def of_releases(cls, releases: DataFrame) -> "Feed":
        return cls(schemas.RELEASES, releases, col("id"))

    @classmethod
    def of_responses(cls, responses: DataFrame) -> "Feed":
        return cls(schemas.API_RESPONSES, responses, epoch_micros(col("landed_at")))

    def deliveries(self, num_batches: int) -> list[DataFrame]:
        """Split the rows into consecutive batches of similar size. Rows with equal ``arrival`` share a batch."""
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = (
            self.rows.agg(percentile_approx(self.arrival, quantiles)).first()[0]
            or [0] * num_batches
        )
        cutoff_filters = [
            lit(False),
            *(self.arrival <= bound for bound in upper_bounds[:-1]),
            lit(True),
        ]
        return [
            self.rows.filter(curr & ~prev).select(*self.spec.columns)
            for prev, curr in pairwise(cutoff_filters)
        ]


def get_landing_folder(job: StreamJob, spec: TableSpec) -> str:
    """Return the folder where ``replay`` writes a table's rows. Files added later continue the same stream."""
    return files.join(job.folder, "landing", spec.name)


def replay(
    job: StreamJob, feeds: Sequence[Feed], num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Write the feeds to a new job's landing folders in batches, run the job after each, and return its result."""
    folders = [get_landing_folder(job, feed.spec) for feed in feeds]
    if any(files.list_names(job.spark, folder) for folder in folders):
        raise ValueError(
            f"The job in {job.folder} has been fed before; a replay needs a new folder."
        )
    for batches in zip(*(feed.deliveries(num_batches) for feed in feeds)):
        for batch, folder in zip(batches, folders):
            landing.write_landing_files(batch, folder)
        streams = [
            landing.stream_landing_files(job.spark, folder, feed.spec)
            for feed, folder in zip(feeds, folders)
        ]
        job.start(*streams).awaitTermination()
    return job.result()
