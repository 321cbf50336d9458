"""Shared support for streaming jobs: checkpointing and tables with idempotent batch writes.

After a restart, Spark replays the unfinished micro-batch with the same batch ID and input. A job achieves
exactly-once results by writing the same output to the same location on replay.

State never expires, so input may arrive arbitrarily late. State is partitioned by date or by key hash, and each
batch reads and rewrites only the partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwake.sources import files, scratch
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.schemas import TableSpec


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one ``folder``."""

    # Table specs of the input streams, in the order that ``start`` takes them.
    inputs: tuple[TableSpec, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.require_location(
            folder, "the stream's progress and results"
        )

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Without an ``interval``, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.folder, "_progress"))
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _configure_state_partitions(self.spark):
            return writer.start()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations, including any stateful operators."""
        return streams[0]

    def condense(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a micro-batch to what ``apply`` needs. The result is materialized once for reuse."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch returned by ``condense``. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def state_table(self, spec: TableSpec) -> ParquetTable:
        """Open an internal state table that isn't part of the job's output."""
        return ParquetTable(self.spark, files.join(self.folder, "_state"), spec).open()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Move the batch to the job's session, because a stateful stream disables AQE in its own session.
        with scratch.scope():
            self.apply(
                scratch.materialize(self.condense(batch_df, batch_id), self.spark),
                batch_id,
            )


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core for streams started in this block, unless explicitly configured.

    A stream's state store count is fixed at first start, and every batch commits each store. Spark's default is 200.
    """
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


class BatchLog:
    """An append-only table partitioned by batch ID.

    Completed batches are skipped on replay, so a job can safely append its output and then update the state
    that the output was computed from.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._columns = list(spec.columns)
        partitioned_spec = replace(
            spec.extended(batch_id="bigint"), partition_by="batch_id"
        )
        self._table = ParquetTable(spark, folder, partitioned_spec).open()

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_path = files.join(self._table.path, f"batch_id={batch_id}")
        marker = files.join(partition_path, "_COMPLETE")
        if not files.exists(self._table.spark, marker):
            df.select(self._columns).write.mode("overwrite").parquet(partition_path)
            files.touch(self._table.spark, marker)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")
