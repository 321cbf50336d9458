"""Validate every named query against its reference SQL or, if it has none, a brute-force check.

Each query runs on the sample tables, a copy with nulls and duplicates, empty tables, and synthetic edge-case tables.
The edge-case run also uses a time zone with daylight saving, no broadcast joins, and blocks and salt buckets so small
that every group spans several. The models also run on larger tables, where their held-out accuracy can be measured.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from starwake.operators import graph, ordering, similarity
from starwake.plans import discover_queries
from starwake.sources import scratch
from tests import brute_force
from tests.comparison import assert_same_table, run_sql
from tests.made_up_tables import write_tables

QUERIES = discover_queries()
CASES = [
    *(
        (tables, name)
        for tables in ("sample", "odd", "awkward", "empty")
        for name in QUERIES
    ),
    *(("large", name) for name, query in QUERIES.items() if query.sql is None),
]
EDGE_CASE_CONFIG = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def locations(data_folder, awkward_tables, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_folder / "sf0.01"),
        "odd": str(data_folder / "odd"),
        "large": str(data_folder / "sf0.1"),
        "awkward": awkward_tables,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, locations):
    """Return a function that runs the selected queries on a dataset concurrently and caches their results."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(dataset: str, name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in EDGE_CASE_CONFIG.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        with scratch.scope():
            return QUERIES[name].run(session, locations[dataset]).toArrow()

    @cache
    def get_results(dataset: str) -> dict[str, Future]:
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
            if dataset == "awkward":
                patch.setattr(ordering, "BLOCK_SIZE", 4)
                patch.setattr(graph, "LINKS_PER_LANE", 3)
                patch.setattr(graph, "MAX_BROADCAST_LINKS", 0)
                patch.setattr(similarity, "MAX_ORDINARY_REACH", 3)
                patch.setattr(similarity, "WIDEST_HUBS", 2)
            names = [
                case["name"] for case in selected_cases if case["tables"] == dataset
            ]
            return {name: pool.submit(run_query, dataset, name) for name in names}

    return get_results


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference(tables, name, results, locations):
    if tables == "odd" and not Path(locations[tables]).is_dir():
        pytest.skip(
            "TEST_DATA_DIR has no copy of the sample tables with nulls and repeats"
        )
    result = results(tables)[name].result()
    reference_sql = QUERIES[name].sql
    if reference_sql is None:
        getattr(brute_force, name)(result.to_pylist(), locations[tables])
    else:
        assert_same_table(result, run_sql(reference_sql, locations[tables]))
