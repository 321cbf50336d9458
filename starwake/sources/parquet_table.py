"""A plain Parquet table that can be updated in place without data loss if a job is interrupted.

Spark can't overwrite files that it is still reading, and an interrupted overwrite leaves a partition
incomplete. Updates are therefore written in full to a staging folder, then copied over the target partitions.
The next writer retries an interrupted copy. Concurrent writers are not supported.

Rows are shuffled by partition column before writing to avoid small files. Callers can pass ``clustered=True``
to skip that shuffle when each task already holds rows for only a few partitions.
"""

import secrets
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starwake.sources import files
from starwake.sources.schemas import TableSpec
from starwake.sources.tables import read_table, get_table_path

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Number of buckets for a new bucketed table. Defaults to two per cluster core.
BUCKETS_CONFIG_KEY = "spark.starwake.buckets"

_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_WHOLE_TABLE = "_WHOLE_TABLE"
_ATTEMPT_ID_CONFIG_KEY = "mapreduce.job.application.attempt.id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION = "zstd"


def get_partition_values(df: DataFrame, column: str) -> list[date | int | None]:
    """Collect the distinct dates or buckets in a column. Cardinality is bounded regardless of row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching the values of ``column`` in ``df``, using literals to enable partition pruning."""
    values = get_partition_values(df, column)
    predicate = col(column).isin([value for value in values if value is not None])
    return predicate | col(column).isNull() if None in values else predicate


def upsert_by_key(key_columns: Sequence[str]) -> Combine:
    """Return a merge function that upserts on ``key_columns``, replacing all matches. Null keys never match."""
    return lambda stored_df, updates_df: stored_df.join(
        updates_df, list(key_columns), "left_anti"
    ).unionByName(updates_df)


class ParquetTable:
    """The table defined by ``spec``, stored in its own folder under ``location``."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        files.require_location(location, f"the table {spec.name}")
        self.spark = spark
        self.location = location
        self.spec = spec
        self.path = get_table_path(location, spec)
        self._folders = spec.on_disk.partition_by
        self._staging = files.join(location, "_staging", spec.name)

    def open(self) -> "ParquetTable":
        """Prepare for writing: create the table folder if needed and recover any interrupted update."""
        files.make_folder(self.spark, files.reserve_table_path(self.spark, self.path))
        for name in files.list_names(self.spark, self._staging):
            staging_path = files.join(self._staging, name)
            entries = files.list_names(self.spark, staging_path)
            if _STAGED in entries and _PUBLISHED not in entries:
                self._publish(staging_path)
                files.touch(self.spark, files.join(staging_path, _PUBLISHED))
        return self

    def read(self) -> DataFrame:
        return read_table(self.spark, self.location, self.spec)

    def read_touched(self, updates_df: DataFrame) -> DataFrame:
        """Read the partitions affected by ``updates_df``, pruning all others."""
        self.open()
        predicate = (
            build_partition_filter(self._with_bucket(updates_df), self._folders)
            if self._folders
            else lit(True)
        )
        return (
            read_table(self.spark, self.location, self.spec.on_disk)
            .filter(predicate)
            .select(*self.spec.columns)
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. An interrupted append may be partially committed, so callers must pass only missing rows."""
        self.open()
        # Use a fresh attempt ID: Hadoop commits every finished task in the attempt folder, even a killed job's.
        writer = self._writer(self._in_few_files(df, clustered)).option(
            _ATTEMPT_ID_CONFIG_KEY, 1 + secrets.randbits(30)
        )
        writer.mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, filling missing columns with nulls. ``df`` must be recomputable without the table."""
        self.open()
        aligned_df = align_to_schema(df, self.spec)
        if self.spec.partition_by in (None, *df.columns):
            writer = self._writer(self._in_few_files(aligned_df)).option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").parquet(self.path)
        else:
            # All rows go to the null partition, so no shuffle or sort is needed.
            self.overwrite(aligned_df.limit(0))
            partition_path = files.join(self.path, f"{self._folders}={_NULL_PARTITION}")
            aligned_df.drop(self._folders).write.mode("append").parquet(
                partition_path, compression=_COMPRESSION
            )

    def merge(
        self, updates_df: DataFrame, merge_fn: Combine, clustered: bool = False
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge_fn(stored_df, updates_df)``."""
        self.replace(
            merge_fn(self.read_touched(updates_df), updates_df), clustered=clustered
        )

    def replace(
        self, df: DataFrame, whole_table: bool = False, clustered: bool = False
    ) -> None:
        """Replace the partitions present in ``df``, or the whole table, via a staging folder.

        ``df`` may be derived from this table, provided the table was opened before it was read.
        """
        self.open()
        staging = files.ManagedFolder(self.spark, self._staging, "update")
        self._writer(self._in_few_files(df.select(*self.spec.columns), clustered)).mode(
            "append"
        ).parquet(staging.path)
        if whole_table:
            files.touch(self.spark, files.join(staging.path, _WHOLE_TABLE))
        files.touch(self.spark, files.join(staging.path, _STAGED))
        self._publish(staging.path)
        staging.remove(_STAGED)
        staging.remove()

    def _publish(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.spec.on_disk.ddl).parquet(staging_path)
        overwrite_mode = (
            "static"
            if files.exists(self.spark, files.join(staging_path, _WHOLE_TABLE))
            else "dynamic"
        )
        self._writer(staged_df).option("partitionOverwriteMode", overwrite_mode).mode(
            "overwrite"
        ).parquet(self.path)

    @cached_property
    def _bucket_count(self) -> int:
        """The number of buckets, fixed on first write and persisted as a marker file name."""
        folder = files.join(self.location, "_buckets", self.spec.name)
        if not files.list_names(self.spark, folder):
            count = (
                self.spark.conf.get(BUCKETS_CONFIG_KEY, None)
                or 2 * self.spark.sparkContext.defaultParallelism
            )
            files.touch(self.spark, files.join(folder, str(int(count))))
        return int(files.list_names(self.spark, folder)[0])

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.spec.bucket_by:
            return df
        key_columns = [
            col(column).cast(self.spec.columns[column])
            for column in self.spec.bucket_by
        ]
        return df.withColumn(
            self._folders,
            pmod(xxhash64(*key_columns), lit(self._bucket_count)).cast("int"),
        )

    def _in_few_files(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Cluster and sort rows by partition. Adaptive query execution splits large partitions across tasks."""
        if not self._folders:
            return df
        bucketed_df = self._with_bucket(df)
        clustered_df = (
            bucketed_df if clustered else bucketed_df.hint("rebalance", self._folders)
        )
        return clustered_df.sortWithinPartitions(self._folders, *self.spec.sort_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.option("compression", _COMPRESSION)
        return writer.partitionBy(self._folders) if self._folders else writer


def align_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns from ``df``, filling missing ones with typed nulls."""
    return df.select(
        *(
            name if name in df.columns else lit(None).cast(sql_type).alias(name)
            for name, sql_type in spec.columns.items()
        )
    )
