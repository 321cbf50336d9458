"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# JSON allows duplicate keys in an object (last value wins). Spark only exposes this as a session setting.
ALLOW_DUPLICATE_JSON_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")

SESSION_SETTINGS = {
    **dict([ALLOW_DUPLICATE_JSON_KEYS]),
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans, so cache more generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    conf = (
        SparkConf()
        .setAppName("starwake")
        .setAll(list({**SESSION_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Waits for all tasks to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
