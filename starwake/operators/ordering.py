"""Exact ranks, quantiles, running totals and sliding windows over groups of any size.

A standard window processes each group in a single task. That works for a repository's snapshots, which are limited
to one per day, but not for a date, a language or the whole table. These operators split each group into ordered
blocks, process the blocks in parallel, and exchange only one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from starwake.functions.nulls import known
from starwake.operators import skew
from starwake.sources.scratch import materialize

# Number of distinct integers, or numbered rows, per block. The full 32-bit range spans 262,144 blocks.
BLOCK_SIZE = 16_384


@dataclass(frozen=True)
class Fold:
    """An associative aggregate of ``value``, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Fold":
        return cls(value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))

    @classmethod
    def min(cls, value: Column | str) -> "Fold":
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column | str) -> "Fold":
        return cls(value, F.max, greatest)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    For limits up to 1,000, Spark applies the group limit in each map task, before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def with_running(
    table: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    block: Column,
    **folds: Fold,
) -> DataFrame:
    """Add each aggregate over the group's preceding rows (``<name>_before``) and all its rows (``<name>_total``).

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in ``order``.
    """
    with_block = table.withColumn("_block", struct(*keys, block.alias("_index")))
    block_summaries = with_block.groupBy("_block").agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
    group_window = Window.partitionBy(*(f"_block.{key}" for key in keys)).orderBy(
        "_block._index"
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_summaries = block_summaries.select(
        "_block",
        *(
            fold.aggregate(name).over(preceding_blocks).alias(f"{name}_before")
            for name, fold in folds.items()
        ),
        *(
            fold.aggregate(name).over(all_blocks).alias(f"{name}_total")
            for name, fold in folds.items()
        ),
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_columns = {
        f"{name}_before": fold.combine(
            col(f"{name}_before"), fold.aggregate(fold.value).over(preceding_rows)
        )
        for name, fold in folds.items()
    }
    return (
        with_block.join(cumulative_summaries, "_block")
        .withColumns(running_columns)
        .drop("_block")
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str, **folds: Fold
) -> DataFrame:
    """Add ``rows_before`` and ``rows_total`` to a histogram that counts ``rows`` per group and integer value."""
    block = floor(col(value) / BLOCK_SIZE)
    return with_running(histogram, keys, value, block, rows=Fold.sum("rows"), **folds)


def build_cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null integer ``value``, with counts from ``with_cumulative_counts``."""
    count = F.sum(weight) if weight else F.count("*")
    histogram = rows.filter(known(value)).groupBy(*keys, value).agg(count.alias("rows"))
    return with_cumulative_counts(histogram, keys, value)


def build_sparse_cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Build a cumulative histogram of sparse values, using range partitions as blocks to avoid one block per value."""
    histogram = (
        rows.filter(known(value)).groupBy(*keys, value).agg(F.sum(weight).alias("rows"))
    )
    return with_running(
        range_partition(histogram, [*keys, value]),
        keys,
        value,
        col("_range"),
        rows=Fold.sum("rows"),
    )


def with_rank_counts(
    rows: DataFrame, keys: Sequence[str], value: str, salt_column: str
) -> DataFrame:
    """Add the number of rows in the group with a lower ``value``, with an equal value, and in total.

    The new columns are ``rows_before``, ``rows`` and ``rows_total``. Values must be non-null integers.
    """
    histogram = rows.groupBy(*keys, value).agg(
        F.count("*").alias("rows"), skew.collect_salt_buckets(salt_column)
    )
    return skew.join_group_stats(
        rows,
        with_cumulative_counts(materialize(histogram), keys, value),
        [*keys, value],
        salt_column,
    )


def nth_smallest(value: str, n: Column, count_column: str = "rows") -> Column:
    """Aggregate a cumulative histogram to the group's ``n``-th smallest value (1-based)."""
    reaches_rank = (col(count_column) > 0) & (
        col(f"{count_column}_before") + col(count_column) >= n
    )
    return F.min(when(reaches_rank, col(value)))


def median(value: str, count_column: str = "rows") -> Column:
    """Aggregate a cumulative histogram to its exact median, averaging the two middle values for an even count."""
    median_rank = (col(f"{count_column}_total") + 1) / 2
    lower = nth_smallest(value, floor(median_rank), count_column)
    upper = nth_smallest(value, ceil(median_rank), count_column)
    return (lower.cast("double") + upper) / 2


def mean(value: str) -> Column:
    """Aggregate a histogram to the mean of ``value``, weighted by its ``rows`` counts."""
    return F.sum(col(value).cast("decimal(19, 0)") * col("rows")).cast(
        "double"
    ) / F.sum("rows")


def mid_rank() -> Column:
    """Compute a row's 1-based rank from its cumulative counts, assigning ties their average rank."""
    return col("rows_before") + (col("rows") + 1) / 2


def range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows into range partitions of roughly equal size, for use when blocks can't be derived from the values.

    Adds ``_range``, which increases with ``order``, and ``_serial``, which is sequential within a range. The result
    is materialized because Spark resamples the range boundaries each time it executes a plan.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*order).withColumns(id_columns))


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number by a total ``order``, using a parallel sort and per-partition offsets."""
    partitioned = range_partition(rows, order)
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.orderBy("_range"))
    offsets = sizes.select(
        "_range", (last_position - col("last_serial")).alias("_offset")
    )
    # The offsets are safe to broadcast: one row per shuffle partition, regardless of data size.
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(name, col("_serial") + col("_offset"))
        .drop("_range", "_serial", "_offset")
    )


def with_lookback_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window ``columns`` that look back at most ``reach`` rows within their group.

    Rows are numbered and split into overlapping blocks, each including a copy of the preceding ``reach`` rows.
    """
    numbered = with_global_row_number(rows, [*keys, *order], "_position")
    primary_block = floor(col("_position") / BLOCK_SIZE)
    last_overlapping_block = floor((col("_position") + reach) / BLOCK_SIZE)
    return (
        numbered.withColumn(
            "_block", explode(sequence(primary_block, last_overlapping_block))
        )
        .withColumns(columns(Window.partitionBy("_block", *keys).orderBy("_position")))
        .filter(col("_block") == primary_block)
        .drop("_block", "_position")
    )
