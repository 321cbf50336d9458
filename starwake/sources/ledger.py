"""Load progress tracking, stored separately from the tables so that it survives table rewrites."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct, to_date

from starwake.sources import files
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.schemas import VISIT_KEY, TableSpec

_VISIT_COLUMNS = {
    "run_date": "date",
    "collected_at": "timestamp_ntz",
    "requested_name": "string",
}

# One row each time a load advances a visit. ``awaits`` is the endpoint whose response the next stage needs.
PROGRESS = TableSpec(
    "progress",
    {
        **_VISIT_COLUMNS,
        "stages_passed": "int",
        "awaits": "string",
        "stars": "int",
        "forks": "int",
    },
    partition_by="run_date",
)
# Visits whose release log rows lost their source lineage during compaction.
COMPACTED_VISITS = TableSpec(
    "compacted_visits", _VISIT_COLUMNS, partition_by="run_date"
)


def with_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", to_date("collected_at"))


class Ledger:
    """Append-only load metadata. Duplicate entries written after a restart have no effect."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        folder = files.join(location, "_ledger")
        self.progress = ParquetTable(spark, folder, PROGRESS)
        self.compacted_visits = ParquetTable(spark, folder, COMPACTED_VISITS)
        self._release_ids = files.join(folder, "release_ids")

    def is_empty(self) -> bool:
        return not files.list_names(self.spark, self.progress.path)

    def standing(self, run_dates: Sequence[date | None]) -> DataFrame:
        """Return the current progress of each visit on ``run_dates``. Later writes don't affect the result."""
        progress_df = (
            self.progress.open()
            .read()
            .filter(col("run_date").isin([day for day in run_dates if day]))
        )
        entry = struct("stages_passed", "awaits", "stars", "forks")
        furthest_entry = max_by(entry, struct("stages_passed", isnull("awaits")))
        return (
            progress_df.groupBy(*VISIT_KEY)
            .agg(furthest_entry.alias("entry"))
            .select(*VISIT_KEY, "entry.*")
        )

    def highest_release_id(self) -> int | None:
        """Return the high-water mark of release log IDs, or None if no IDs have been reserved."""
        return max(
            map(int, files.list_names(self.spark, self._release_ids)), default=None
        )

    def reserve_release_ids(self, max_id: int) -> None:
        """Reserve IDs up to ``max_id``. Call before writing them, so a crash leaves a gap but never reuses an ID."""
        files.touch(self.spark, files.join(self._release_ids, str(max_id)))
