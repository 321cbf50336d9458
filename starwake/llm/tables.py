"""Read corpus tables, each stored as ``<name>.parquet`` under a common base path."""

from pyspark.sql import DataFrame, SparkSession

from starwake.sources import files

# Cap the size of the Arrow text batches sent to Python to bound worker memory usage.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Configure the session for the operators and read ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    prepare(spark)
    return spark.read.parquet(
        files.join(files.require_location(location, "the corpus"), f"{name}.parquet")
    )


def prepare(spark: SparkSession) -> None:
    """Apply the Spark configuration that the operators are tuned for, without overriding existing values."""
    key, value = _ARROW_BATCH_BYTES_CONF
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
