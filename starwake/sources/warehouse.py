"""Write access to the four stored tables under one location, used by the load jobs.

In addition to the declared columns, loaded rows have lineage columns that identify their source response. These
are hidden from readers that use the declared schemas, such as ``Tables``.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from starwake.sources import files, schemas
from starwake.sources.ledger import Ledger
from starwake.sources.parquet_table import ParquetTable

# Lineage of a loaded row. Fields are in order of precedence: the greatest value identifies the latest write.
SOURCE_TYPE = (
    "struct<collected_at: timestamp_ntz, requested_name: string, position: int>"
)

_REPOSITORIES = replace(
    schemas.REPOSITORIES.extended(first_source=SOURCE_TYPE), bucket_by=("repo_id",)
)
# Each day's loads append to their own partition. Imported and compacted rows have a null run date.
_RELEASES = replace(schemas.RELEASES.extended(run_date="date"), partition_by="run_date")


class Warehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.require_location(location, "the stored tables")
        self.repositories = self._table(_REPOSITORIES)
        self.snapshots = self._table(schemas.REPO_SNAPSHOTS)
        self.releases = self._table(_RELEASES)
        self.contributors = self._table(schemas.CONTRIBUTORS)
        self.ledger = Ledger(spark, self.location)

    @property
    def tables(self) -> dict[str, ParquetTable]:
        tables = (self.repositories, self.snapshots, self.releases, self.contributors)
        return {table.spec.name: table for table in tables}

    def _table(self, spec: schemas.TableSpec) -> ParquetTable:
        return ParquetTable(
            self.spark, self.location, spec.extended(source=SOURCE_TYPE)
        )
