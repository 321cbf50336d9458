"""Storage setup: create the four tables, import historical data and register the tables in the catalog."""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.trends import GROWTH_VIEW, GROWTH_VIEW_DEFINITION
from starwake.session import run_concurrently
from starwake.sources import files, schemas, scratch
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.tables import Tables, get_table_path
from starwake.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse, database: str | None = None) -> None:
    """Create any missing tables. Existing rows are preserved, so this is safe to run before every load.

    If ``database`` is given, also register the tables and the growth view in the session catalog, and recover
    any partitions added since the last call.
    """
    for table in warehouse.tables.values():
        _migrate_to_partitioned_layout(table.open())
    if database is not None:
        _register_in_catalog(warehouse, database)


def _migrate_to_partitioned_layout(table: ParquetTable) -> None:
    """Rewrite a table that has data files in its root directory, since Spark ignores them once a partition exists."""
    if any(
        name.startswith("part-") for name in files.list_names(table.spark, table.path)
    ):
        table.replace(table.read(), whole_table=True)


def highest_release_id(warehouse: Warehouse) -> int:
    """Return the highest release id ever assigned. Scans the release log only if the ledger has no value yet."""
    if warehouse.ledger.highest_release_id() is None:
        record_release_ids(warehouse, warehouse.releases.read())
    return warehouse.ledger.highest_release_id()


def record_release_ids(warehouse: Warehouse, releases: DataFrame) -> None:
    """Reserve the ids in ``releases`` so that later loads don't reuse them."""
    warehouse.ledger.reserve_release_ids(releases.agg(F.max("id")).first()[0] or 0)


def _register_in_catalog(warehouse: Warehouse, database: str) -> None:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name may hold only letters, digits and underscores, not {database!r}."
        )
    spark = warehouse.spark
    location = files.qualify_path(warehouse.spark, warehouse.location)
    # Dropping a database deletes its directory, so point it at an empty one next to the tables.
    database_path = files.join(location, "_databases", database.lower())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}",
        path=database_path,
    )
    registered_path = files.qualify_uri(
        spark, spark.catalog.getDatabase(database).locationUri
    )
    if registered_path != database_path:
        raise ValueError(
            f"The database {database} already stands for {registered_path}, not for {location}."
        )

    for spec in schemas.STORED_TABLES:
        table_name = f"{database}.{spec.name}"
        storage_spec = warehouse.tables[spec.name].spec.on_disk
        partition_column = storage_spec.partition_by
        columns_ddl = spec.extended(
            **{partition_column: storage_spec.columns[partition_column]}
        ).ddl
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet PARTITIONED BY ({partition_column}) LOCATION {{path}}",
            path=get_table_path(location, spec),
        )
        spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)
    view_sql = GROWTH_VIEW_DEFINITION.format(
        snapshots=f"{database}.repo_snapshots", repositories=f"{database}.repositories"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{GROWTH_VIEW} AS {view_sql}")


def import_history(warehouse: Warehouse, history: Mapping[str, DataFrame]) -> list[str]:
    """Import historical rows, unchanged, into each named table that is still empty.

    Non-empty tables are skipped unless their last import was interrupted, in which case it is rerun.
    Returns the names of the imported tables.
    """
    tables = {name: warehouse.tables[name].open() for name in history}
    pending = [
        name
        for name in history
        if has_unfinished_import(tables[name]) or tables[name].read().isEmpty()
    ]
    run_concurrently(
        warehouse.spark,
        (
            partial(_import_table, warehouse, tables[name], history[name])
            for name in pending
        ),
    )
    return pending


def create_scratch_copy(
    tables: Tables, specs: Sequence[schemas.TableSpec] = schemas.STORED_TABLES
) -> Warehouse:
    """Copy the given tables into a new warehouse in the scratch directory, for trial loads."""
    warehouse = Warehouse(
        tables.spark, scratch.create_scratch_folder(tables.spark, "warehouse")
    )
    import_history(warehouse, {spec.name: tables.read(spec) for spec in specs})
    return warehouse


def has_unfinished_import(table: ParquetTable) -> bool:
    marker_files = files.list_names(table.spark, _import_log_path(table))
    return bool(marker_files) and marker_files[-1].endswith(".begun")


def _import_table(warehouse: Warehouse, table: ParquetTable, rows: DataFrame) -> None:
    log_path = _import_log_path(table)
    attempt_id = f"{len(files.list_names(table.spark, log_path)):06d}"
    files.touch(table.spark, files.join(log_path, f"{attempt_id}.begun"))
    if table is warehouse.releases:
        record_release_ids(warehouse, rows)
    table.overwrite(rows)
    files.touch(table.spark, files.join(log_path, f"{attempt_id}.done"))


def _import_log_path(table: ParquetTable) -> str:
    return files.join(table.location, "_imports", table.spec.name)
