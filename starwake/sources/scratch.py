"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the plan's lineage, and tells the optimizer its true size, so
that broadcast decisions downstream rest on measured bytes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starwake.sources import files

_scoped_folders: ContextVar[list[files.ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scope`` exits, or otherwise on application exit."""
    folder = files.ManagedFolder(
        spark, files.join(get_shared_root(spark), "starwake"), prefix
    )
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.remove_on_exit()
    else:
        tracked_folders.append(folder)
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Consume their data before the block ends."""
    tracked_folders: list[files.ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
