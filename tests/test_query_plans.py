"""Tests for the physical plan properties that determine whether the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from starwake.jobs import setup
from starwake.operators import experiment, leaderboards, releases, skew, snapshots
from starwake.plans import discover_queries
from starwake.sources.schemas import REPO_SNAPSHOTS
from starwake.sources.tables import Tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(session, data_folder):
    return lambda name: get_executed_plan(
        discover_queries()[name].run(session, str(data_folder / "sf0.001"))
    )


def test_trend_windows_and_sort_share_one_shuffle(plan):
    assert re.findall(r"\bExchange (\w+)", plan("adoption_metrics")) == [
        "rangepartitioning"
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThan(body_length,0)" in plan("eligible_releases")
    assert "EqualTo(endpoint,repo)" in plan("read_repo_payloads")
    assert "ReadSchema: struct<repo_id:bigint,username:string>" in plan(
        "top_repos_summary"
    )
    assert "body" not in plan("watchlist_coverage")


@pytest.mark.parametrize("name", ["trending_repos", "top_contributors"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "endpoints"),
    [
        ("repository_history", 1),
        ("read_release_payloads", 2),
        ("contributor_rows", 3),
        ("column_violations", 3),
    ],
)
def test_each_body_is_parsed_once(plan, name, endpoints):
    assert plan(name).count("parseJson") == endpoints


@pytest.mark.parametrize(
    "name",
    [
        "top_repos_summary",
        "release_notes_ab_test",
        "collection_run_summary",
        "snapshot_gaps",
        "top_score_flag",
    ],
)
def test_scalars_are_added_without_cross_joins_or_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan(name))


def test_latest_snapshots_uses_partition_pruning(session, data_folder):
    scratch_copy = setup.create_scratch_copy(
        Tables(session, str(data_folder / "sf0.001")), [REPO_SNAPSHOTS]
    )
    latest = snapshots.latest_snapshots(
        Tables(session, scratch_copy.location).snapshots
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_date#\d+ = ", get_executed_plan(latest)
    )


def test_release_star_lookups_reuse_snapshot_exchange(session, data_folder):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tables = Tables(session, str(data_folder / "sf0.001"))
    for build_observations in (
        experiment.observations,
        experiment.distinct_observations,
    ):
        assert "ReusedExchange" in get_executed_plan(
            build_observations(tables.releases, tables.snapshots)
        )


def test_skewed_group_is_distributed_across_partitions(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(30_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    with_group_size = skew.with_group_stats(df, ["key"], "id", size=count("*"))
    partition_counts = with_group_size.groupBy(spark_partition_id()).agg(
        count("size").alias("rows")
    )
    assert max(partition.rows for partition in partition_counts.collect()) < 3_000


def test_aqe_splits_skewed_release_date_partition(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_releases = session.range(50_000, numPartitions=4).selectExpr(
        "id",
        "id DIV 49990 AS repo_id",
        "date_from_unix_date(int(id DIV 49990)) AS release_date",
    )
    star_snapshots = session.range(100).selectExpr(
        "id % 10 AS repo_id",
        "date_from_unix_date(int(id DIV 10)) AS snapshot_date",
        "id AS stars",
    )
    totals = releases.with_star_gain(skewed_releases, star_snapshots).agg(
        F.sum(col("id") * col("stars_gained"))
    )
    totals.collect()
    assert get_executed_plan(totals).count("skew=true") == 2


def test_watchlist_filter_is_applied_before_json_parsing(plan):
    plan_text = plan("contributor_rows")
    assert plan_text.rindex("parseJson") < plan_text.index("LeftSemi")


def test_leaderboard_counts_contributors_by_repo_id_before_join(session, data_folder):
    sample = Tables(session, str(data_folder / "sf0.001"))
    repositories = sample.repositories.withColumn(
        "full_name", col("repo_id").cast("string")
    )
    plan_text = get_executed_plan(
        leaderboards.top_repos_summary(
            sample.snapshots, repositories, sample.contributors
        )
    )
    assert re.search(
        r"(?s)Join.*HashAggregate\(keys=\[repo_id#\d+L\], functions=\[count\(1\)\]",
        plan_text,
    )
    assert not any(
        "username" in line and "full_name" in line for line in plan_text.splitlines()
    )


def test_release_impact_does_not_replicate_observations(plan):
    assert not re.search("Expand|Generate", plan("release_impact"))


def test_split_join_lets_aqe_handle_skewed_key(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(50_000, numPartitions=4).selectExpr(
        "id", "nullif(id DIV 49990, 0) AS key"
    )
    lookup = session.range(9).selectExpr("nullif(id, 0) AS key")
    totals = (
        skew.split_join(df, lookup, ["key"]).groupBy("key").agg(count("*"), F.sum("id"))
    )
    assert {row[0]: row[1] for row in totals.collect()} == {None: 49_990, 1: 10}
    assert "skew=true" in get_executed_plan(totals)
