"""Read access to tables stored under one folder as ``<name>.parquet``, either a single file or a folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starwake.session import ALLOW_DUPLICATE_JSON_KEYS
from starwake.sources import files, schemas
from starwake.sources.schemas import TableSpec


def get_table_path(location: str, spec: TableSpec) -> str:
    return files.join(location, f"{spec.name}.parquet")


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema and column order."""
    return (
        spark.read.schema(spec.ddl)
        .parquet(get_table_path(location, spec))
        .select(*spec.columns)
    )


class Tables:
    """The tables under one location. Each is loaded lazily, so unused tables need not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.require_location(location, "the tables")

    def read(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, self.location, spec)

    def stored(self) -> dict[str, DataFrame]:
        """Return the four history tables, keyed by name."""
        return {spec.name: self.read(spec) for spec in schemas.STORED_TABLES}

    @cached_property
    def repositories(self) -> DataFrame:
        return self.read(schemas.REPOSITORIES)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.read(schemas.REPO_SNAPSHOTS)

    @cached_property
    def releases(self) -> DataFrame:
        return self.read(schemas.RELEASES)

    @cached_property
    def contributors(self) -> DataFrame:
        return self.read(schemas.CONTRIBUTORS)

    @cached_property
    def responses(self) -> DataFrame:
        """The API responses. Also allows duplicate JSON keys, in case ``build_session`` didn't create the session."""
        self.spark.conf.set(*ALLOW_DUPLICATE_JSON_KEYS)
        return self.read(schemas.API_RESPONSES)

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.read(schemas.WATCHLIST)

    @cached_property
    def selections(self) -> DataFrame:
        return self.read(schemas.TREND_SELECTIONS)
