import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, nullif

from starwake.llm import frames
from starwake.llm.components import find_component_roots
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize(("limit", "broadcast"), [(2**20, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_df = session.range(6).withColumn("key", nullif(col("id") % 3, lit(0)))
    lookup_df = session.range(2).select(
        nullif("id", lit(0)).alias("key"), array(lit("x" * 99)).alias("value")
    )
    joined_df = frames.lookup_join(input_df, lookup_df, ["key"])
    assert sorted(row.id for row in joined_df.collect()) == [0, 1, 3, 4]
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_unpack_columns_overwrites_columns_with_same_name(spark):
    input_df = spark.range(1).select(
        lit(1).alias("Score"), lit(2).alias("row"), lit(3).alias("a.b")
    )
    result_df = frames.unpack_columns(
        frames.pack_columns(input_df), score=lit(7), extra=lit(8)
    )
    assert result_df.first().asDict() == {"score": 7, "row": 2, "a.b": 3, "extra": 8}


def test_finds_connected_components_across_tasks(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in range(101, 130))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(find_component_roots(edges_df, links_per_task=30).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}
