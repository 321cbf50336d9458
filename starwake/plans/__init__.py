"""Named queries. Each takes a SparkSession and the table location, and returns a DataFrame.

If a query can be expressed in SQL, its reference SQL follows it as ``<NAME>_SQL``. The reference is written in
DuckDB's dialect and favours readability over performance. The tests compare the results of the two.

Queries never modify their input tables. Those that load or write data use a copy in the scratch folder,
which makes them dry runs of the jobs in ``starwake.jobs`` and ``starwake.streaming``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    area: str
    summary: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a Query for each public function in this package that takes ``(spark, location)``, keyed by name."""
    queries = {}
    for area in (module.name for module in pkgutil.iter_modules(__path__)):
        members = vars(import_module(f"{__name__}.{area}"))
        for name, member in members.items():
            if _is_query(name, member):
                summary = inspect.getdoc(member).splitlines()[0]
                queries[name] = Query(
                    member, area, summary, members.get(f"{name.upper()}_SQL")
                )
    return queries


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters) == ["spark", "location"]
