"""Tests for job broadcasts, shuffles, output compression and partition sizes. All API responses are synthetic."""

import gzip
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starwake.jobs import load, setup, upkeep
from starwake.operators import collection, communities, graph, network, payloads
from starwake.sources import landing
from starwake.sources.parquet_table import ParquetTable
from starwake.sources.schemas import (
    API_RESPONSES,
    CONTRIBUTORS,
    RELEASES,
    REPO_SNAPSHOTS,
    REPOSITORIES,
    WATCHLIST,
)
from starwake.sources.scratch import materialize
from starwake.sources.warehouse import Warehouse
from tests.builders import (
    make_contributor,
    list_data_files,
    release,
    make_repository,
    snapshot,
    values,
    make_visit,
)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        captured_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


def find_shuffles(plans: list[str]) -> list[str]:
    return re.findall(r"\bExchange (\w+)", "\n".join(plans))


def ring(table, size: int):
    return table(
        CONTRIBUTORS,
        [
            make_contributor(n, f"p{(n + step) % size}")
            for n in range(size)
            for step in (0, 1)
        ],
    )


def test_communities_avoid_broadcast_on_large_graph(table, plans, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_LINKS", 0)
    repositories = table(REPOSITORIES, [make_repository(n, "o/x") for n in range(3)])
    result = materialize(
        communities.repository_communities(repositories, ring(table, 2))
    )
    assert sorted(values(result)) == [(0, 0, 2), (1, 0, 2), (2, 2, 1)]
    assert not any("Broadcast" in plan for plan in plans)


def test_daily_rows_are_deduplicated_to_edges_before_join(table, plans):
    repositories = materialize(table(REPOSITORIES, [make_repository(1, "o/x")]))
    daily = table(
        CONTRIBUTORS,
        [
            make_contributor(repo_id, "u1", day_num)
            for repo_id in (1, 2)
            for day_num in (1, 2, 3)
        ],
    )
    assert values(graph.known_links(repositories, materialize(daily))) == [(1, "u1")]
    assert not any(re.search(r"(?s)Aggregate.*LeftSemi", plan) for plan in plans)


def test_contributor_upsert_uses_one_shuffle(spark, table, tmp_path, plans):
    warehouse = Warehouse(spark, str(tmp_path))
    history = [make_contributor(1, name) for name in ("u1", "u1", "u2", "u2", None)]
    setup.import_history(warehouse, {"contributors": table(CONTRIBUTORS, history)})
    payload = [
        {"login": "u1", "contributions": 4},
        {"login": "u1", "contributions": 6},
        {"contributions": 7},
    ]
    responses = table(API_RESPONSES, make_visit("o/a", 1, contributors=payload))
    visits = materialize(collection.with_stages_passed(payloads.read_visits(responses)))
    for _ in range(2):
        plans.clear()
        load.upsert_contributors(warehouse, visits)
        assert find_shuffles(plans) == ["rangepartitioning"]
        merged = warehouse.contributors.read().orderBy("username", "contributions")
        assert values(merged, "username", "contributions") == [
            (None, 1),
            (None, 7),
            ("u1", 6),
            ("u2", 1),
            ("u2", 1),
        ]


def test_influence_avoids_broadcast_on_large_graph(table, plans, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_LINKS", 0)
    ranks = network.repository_influence(
        ring(table, 4), table(REPO_SNAPSHOTS, [snapshot(0, 1, 0)]), iterations=2
    )
    assert [row.influence for row in ranks.collect()] == pytest.approx([0.25] * 4)
    assert not any("Broadcast" in plan for plan in plans)


def test_landing_files_are_compressed_and_archived_in_one_shuffle(
    spark, table, tmp_path, plans
):
    rows = [*make_visit("o/a", 1), *make_visit("o/a", 1, 2)]
    landing_dir = tmp_path / "landed"
    landing.write_landing_files(
        table(API_RESPONSES, rows * 2), str(landing_dir), "json"
    )
    lines = [
        line
        for path in landing_dir.glob("part-*")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["body"] for line in lines) == sorted(
        row["body"] for row in rows * 2
    )
    archive = ParquetTable(spark, str(tmp_path / "archive"), API_RESPONSES)
    for _ in range(2):
        plans.clear()
        upkeep.archive_responses(
            landing.read_landing_files(spark, str(landing_dir), API_RESPONSES, "json"),
            archive,
        )
        assert len(find_shuffles(plans)) == 1
        assert sorted(values(archive.read())) == sorted(
            values(table(API_RESPONSES, rows))
        )


def test_release_import_writes_compressed_files_without_shuffle(
    spark, table, tmp_path, plans
):
    warehouse = Warehouse(spark, str(tmp_path))
    setup.import_history(
        warehouse, {"releases": table(RELEASES, [release(1, 1), release(2, 1)])}
    )
    assert find_shuffles(plans) == []
    assert sorted(values(warehouse.releases.read(), "id", "run_date", "source")) == [
        (1, None, None),
        (2, None, None),
    ]
    footers = [
        pq.read_metadata(path) for path in list_data_files(warehouse.releases.path)
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    warehouse.releases.overwrite(table(RELEASES, [release(3, 1)]))
    assert values(warehouse.releases.read(), "id") == [(3,)]


def test_compressible_bodies_are_partitioned_by_uncompressed_size(spark, monkeypatch):
    monkeypatch.setattr(payloads, "PARTITION_BYTES", 200_000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    rows = [
        row
        for n in range(400)
        for row in make_visit(f"o/{n}", n, releases="[]" + " " * 10_000)
    ]
    responses = session.createDataFrame(rows, API_RESPONSES.ddl)
    visits = collection.validate_visits(responses, responses.select(*WATCHLIST.columns))
    partition_counts = (
        visits.filter("stages_passed = 4").groupBy(spark_partition_id()).count()
    )
    sizes = [size for (size,) in values(partition_counts, "count")]
    assert sum(sizes) == 400 and max(sizes) <= 40


def test_load_shuffles_bodies_once_when_watchlist_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    rows = [
        row
        for n in range(30)
        for row in make_visit(f"o/{n}", n, releases="[]" + " " * 100_000)
    ]
    watchlist = session.createDataFrame([("o/1",), ("o/2",)], WATCHLIST.ddl)
    visits = payloads.read_visits(
        payloads.repartition_by_visit(
            session.createDataFrame(rows, API_RESPONSES.ddl), watchlist
        )
    )
    assert sorted(row.repo.repo_id for row in visits.collect()) == [1, 2]
    plan = (
        visits._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        find_shuffles([plan]) == ["hashpartitioning"] * 2
        and "REPARTITION_BY_NUM" in plan
        and "coalesced" not in plan
    )
