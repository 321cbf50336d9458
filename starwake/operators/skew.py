"""Joins for skewed data, where a hot key holds a large share of the rows.

Rows are assigned to salt buckets by hashing a second column, and the salt (``_lane``) becomes part of the join
key. Each side then reaches the join through its own shuffle, the plan shape that adaptive query execution (AQE)
needs to split skewed partitions. Salting also keeps downstream aggregations from inheriting the hot key's partition.
Spark still decides whether to broadcast a side based on its size. Joins are null-safe: null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starwake.functions import bits
from starwake.operators.grids import cross_join_values

# Every lookup row is replicated to each salt bucket, so keep this small.
LOOKUP_SALT_BUCKETS = 8
# Group statistics are replicated only to the group's non-empty salt buckets, tracked in a 64-bit mask.
GROUP_SALT_BUCKETS = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. ``how`` is inner, left, left_semi or left_anti."""
    replicated_lookup = cross_join_values(lookup, "_lane", range(LOOKUP_SALT_BUCKETS))
    return _join_on_salted_key(
        rows.withColumn("_lane", _lane(salt_by, LOOKUP_SALT_BUCKETS)),
        replicated_lookup,
        keys,
        how,
    )


def split_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join`` when the lookup is too large to replicate across salt buckets.

    Relies on AQE to split skewed partitions based on shuffle statistics. Only the lookup rows in those
    partitions are read more than once.
    """
    return _join_on_salted_key(
        rows.withColumn("_lane", lit(0)), lookup.withColumn("_lane", lit(0)), keys, how
    )


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **stats: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a whole group to one task.

    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    aggregates = [stat.alias(name) for name, stat in stats.items()]
    return join_group_stats(
        rows,
        rows.groupBy(*keys).agg(collect_salt_buckets(salt_by), *aggregates),
        keys,
        salt_by,
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: tuple[str, str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting each side by its own column in ``salt_by``.

    Right rows are replicated only to salt buckets with matching left rows. ``left`` is read twice.
    """
    salt_buckets = left.groupBy(*keys).agg(collect_salt_buckets(salt_by[0]))
    return join_group_stats(
        left, salted_join(right, salt_buckets, keys, salt_by[1]), keys, salt_by[0]
    )


def collect_salt_buckets(salt_by: str) -> Column:
    """Aggregate a group's non-empty salt buckets into the bitmask required by ``join_group_stats``."""
    return bit_or(bits.single(_lane(salt_by, GROUP_SALT_BUCKETS))).alias("_lanes")


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join ``group_stats`` back to its source ``rows``. It must include the ``collect_salt_buckets`` bitmask."""
    replicated_stats = (
        group_stats.withColumn(
            "_lane", explode(sequence(lit(0), lit(GROUP_SALT_BUCKETS - 1)))
        )
        .filter(bit_get("_lanes", col("_lane")) == 1)
        .drop("_lanes")
    )
    return _join_on_salted_key(
        rows.withColumn("_lane", _lane(salt_by, GROUP_SALT_BUCKETS)),
        replicated_stats,
        keys,
        "inner",
    )


def _lane(salt_by: str, lanes: int) -> Column:
    return pmod(xxhash64(salt_by), lit(lanes)).cast("int")


def _join_on_salted_key(
    rows: DataFrame, copies: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salted_key = struct(*keys, "_lane")
    left = rows.withColumn("_salted_key", salted_key).drop("_lane")
    right = copies.withColumn("_salted_key", salted_key).drop(*keys, "_lane")
    return left.join(right, "_salted_key", how).drop("_salted_key")
