"""I/O for external files: landed responses and rows, the watchlist, and database exports."""

import re
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from starwake.sources import files, schemas
from starwake.sources.schemas import TableSpec

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# Database exports follow RFC 4180: a header, doubled quotes, and line breaks inside quotes. The nullValue sentinel
# never occurs in the data, which keeps a quoted empty string distinct from an unquoted empty field (null).
_CSV_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
}
# Spark's default timestamp pattern for text formats only has millisecond precision.
_TIMESTAMP_WITH_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    # Gzip isn't splittable, so keep each file small enough for one task.
    "json": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "50000",
    },
}


def read_landing_files(
    spark: SparkSession, path: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read all files at or under ``path``."""
    return _configure_reader(spark.read, spec, file_format).load(
        files.require_location(path, spec.name)
    )


def stream_landing_files(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files under ``folder`` as a stream. Without a limit, each micro-batch reads all new files."""
    reader = _configure_reader(spark.readStream, spec, file_format)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(files.require_location(folder, spec.name))


def write_landing_files(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Append ``df`` to a landing folder as new, compressed files."""
    writer = df.write.format(file_format).option(
        "timestampNTZFormat", _TIMESTAMP_WITH_MICROS
    )
    writer.options(**_WRITE_OPTIONS.get(file_format, {})).mode("append").save(folder)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the repository names to collect from Parquet, or from a ``.txt`` file with one ``owner/name`` per line."""
    if str(path).endswith(".txt"):
        return (
            spark.read.text(path)
            .filter(col("value") != "")
            .toDF(*schemas.WATCHLIST.columns)
        )
    return read_landing_files(spark, path, schemas.WATCHLIST)


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the stored table exports (``<name>.parquet``, ``.json`` or ``.csv``) in ``folder``, keyed by table name.

    Columns are matched by name. Those missing from the table's schema, such as row numbers, are dropped.
    """
    file_names = files.list_names(spark, files.require_location(folder, "the exports"))
    exports = {}
    for spec in schemas.STORED_TABLES:
        name = next(
            (
                name
                for name in file_names
                if re.fullmatch(rf"{spec.name}\.(parquet|json|csv)", name)
            ),
            None,
        )
        if name is None:
            continue
        path = files.join(folder, name)
        file_format = name.rpartition(".")[2]
        if file_format == "csv":
            df = spark.read.options(**_CSV_EXPORT_OPTIONS).csv(path, mode="FAILFAST")
        else:
            df = read_landing_files(spark, path, spec, file_format)
        exports[spec.name] = df.select(
            *(col(column).cast(sql_type) for column, sql_type in spec.columns.items())
        )
    if not exports:
        raise FileNotFoundError(f"{folder} holds no export of a stored table.")
    return exports


def _configure_reader(reader: Reader, spec: TableSpec, file_format: str) -> Reader:
    """Set the format and schema, using FAILFAST so that malformed records aren't silently lost."""
    return reader.format(file_format).schema(spec.ddl).option("mode", "FAILFAST")
