"""Validate the blockwise operators against a single-task computation over each whole group."""

import statistics

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from starwake.operators import ordering, releases, skew
from tests.builders import values
from tests.comparison import assert_same_table

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "hot", "hot"]),
        st.integers(-9, 9) | st.integers(-(2**31), 2**31 - 1),
    ),
    min_size=20,
    max_size=80,
)
hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def frame(spark):
    """Yield an ``(id, key, value)`` DataFrame factory, with partition coalescing disabled and a block size of 3."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    schema = pa.schema(
        [("id", pa.int64()), ("key", pa.string()), ("value", pa.int64())]
    )

    def make_df(pairs):
        rows = [
            {"id": n, "key": key, "value": value}
            for n, (key, value) in enumerate(pairs)
        ]
        return session.createDataFrame(pa.Table.from_pylist(rows, schema))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "BLOCK_SIZE", 3)
        yield make_df


@hypothesis_settings
@given(KEYED_VALUES)
@example(
    [("a", 1), ("a", 2), ("a", 3), ("a", 10), (None, 2**31 - 1), (None, 2**31 - 1)]
)
def test_medians_are_exact(frame, pairs):
    medians = (
        ordering.build_cumulative_histogram(frame(pairs), ["key"], "value")
        .groupBy("key")
        .agg(ordering.median("value"))
    )
    expected = {
        key: statistics.median(value for row_key, value in pairs if row_key == key)
        for key, _ in pairs
    }
    assert dict(medians.collect()) == expected


@hypothesis_settings
@given(KEYED_VALUES)
def test_rank_counts_match_window_rank(frame, pairs):
    df = frame(pairs)
    ranked = ordering.with_rank_counts(df, ["key"], "value", "id").select(
        "id", "rows_before"
    )
    zero_based_rank = (
        rank().over(Window.partitionBy("key").orderBy("value")).cast("long") - 1
    )
    assert_same_table(ranked, df.select("id", zero_based_rank.alias("rows_before")))


@hypothesis_settings
@given(KEYED_VALUES)
def test_global_row_numbers_are_consecutive(frame, pairs):
    numbered = ordering.with_global_row_number(frame(pairs), [desc("value"), "id"])
    expected = sorted(range(len(pairs)), key=lambda n: -pairs[n][1])
    assert sorted(values(numbered, "position", "id")) == list(
        enumerate(expected, start=1)
    )


@hypothesis_settings
@given(KEYED_VALUES, st.integers(1, 8))
def test_lookback_window_spans_block_boundaries(frame, pairs, lookback):
    def rolling_sum(window):
        return {"total": F.sum("value").over(window.rowsBetween(-lookback, 0))}

    df = frame(pairs)
    expected = df.withColumns(rolling_sum(Window.partitionBy("key").orderBy("id")))
    assert_same_table(
        ordering.with_lookback_window(df, ["key"], ["id"], lookback, rolling_sum),
        expected,
    )


@hypothesis_settings
@given(KEYED_VALUES)
def test_group_stats_match_window_aggregate(frame, pairs):
    df = frame(pairs)
    expected = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert_same_table(
        skew.with_group_stats(df, ["key"], "id", total=F.sum("value")), expected
    )


def test_many_distinct_gaps_in_one_repository_yield_few_blocks_and_exact_median(
    spark, monkeypatch
):
    gap_count = 200_000
    block_counts = []
    with_running = ordering.with_running

    def with_running_spy(df, keys, order, block, **aggregations):
        block_counts.append(df.select(*keys, block).distinct().count())
        return with_running(df, keys, order, block, **aggregations)

    monkeypatch.setattr(ordering, "with_running", with_running_spy)
    # The n-th gap is n seconds long.
    release_log = spark.range(gap_count + 1).selectExpr(
        "id",
        "1L AS repo_id",
        "string(id) AS release_tag",
        "TIMESTAMP_NTZ '2000-01-01' + make_dt_interval(0, 0, 0, id * (id + 1) DIV 2) AS published_at",
        "1 AS body_length",
        "false AS is_prerelease",
    )
    assert releases.release_cadence(
        release_log
    ).first().median_gap_days == pytest.approx((gap_count + 1) / 2 / 86_400, rel=1e-12)
    assert 0 < max(block_counts) < 100
