"""Exact Hamming-distance range search over 64-bit fingerprints, using vantage-point trees (Yianilos, 1993).

A node splits its fingerprints into those at most ``radius`` from a vantage point and the rest. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in their distance from the
vantage point, so a query searches the other branch only if it is within ``reach`` of the boundary.

The top levels of a tree are built from a sample and partition the fingerprints into shards. Each fingerprint has one
primary shard (where it is marked ``resident``) and is replicated as a query to other shards whose boundaries it
overlaps. Tasks then extend the same tree within their shards.

Distances over all 64 bits concentrate around 32, so at a reach of 4, two thirds of the queries overlap each boundary.
The bits are therefore divided among several trees. Fingerprints that differ in at most 4 bits differ in at most 1 in
one of three disjoint bit subsets, so three trees with a reach of 1 still find every pair, and only a third of the
queries overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starwake.llm.components import LINK_SCHEMA, link_table, stars
from starwake.llm.frames import lookup_join
from starwake.sources.scratch import materialize

# Fewer shards mean less replication, so the number of fingerprints per shard scales with the input within these bounds.
MIN_SHARD, MAX_SHARD = 2**14, 2**19
_SHARDS_PER_CORE = 4
# Sample size for building the top tree levels: fingerprints per shard, and an approximate overall cap.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1_000_000
# Branches with at most this many pairs are searched by brute force.
LEAF_PAIRS = 2**18
# Number of candidate vantage points per node, and number of fingerprints sampled to evaluate them.
_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 256


@dataclass(frozen=True)
class Metric:
    """Hamming distance over the bits of ``mask``, with search radius ``reach``."""

    mask: int
    reach: int

    @classmethod
    def covering(cls, max_distance: int, trees: int) -> list["Metric"]:
        """Return one metric per tree, such that any pair within ``max_distance`` is within ``reach`` in at least one."""
        masks = [
            sum(1 << bit for bit in range(tree, 64, trees)) for tree in range(trees)
        ]
        return [cls(mask, max_distance // trees) for mask in masks]

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


@dataclass(frozen=True)
class Split:
    """A tree node that partitions points by the sphere of ``radius`` around ``vantage``."""

    metric: Metric
    vantage: np.uint64
    radius: int

    @classmethod
    def of(cls, points: np.ndarray, metric: Metric) -> "Split | None":
        """Return the split that minimizes pairwise comparisons, or None if the metric can't separate the points."""
        sample = points[:: max(1, len(points) // _TRIAL_POINTS)]
        best_split, min_pairs = None, np.inf
        for vantage in sample[:: max(1, len(sample) // _VANTAGE_TRIALS)]:
            distances = np.sort(metric.distances(sample, vantage))
            radii = np.arange(distances[0], distances[-1])
            inner_points, inner_queries, inner_only_queries = (
                np.searchsorted(distances, radii + shift, "right")
                for shift in (0, metric.reach, -metric.reach)
            )
            pair_counts = inner_points * inner_queries + (
                len(sample) - inner_points
            ) * (len(sample) - inner_only_queries)
            if len(radii) and pair_counts.min() < min_pairs:
                best_split = cls(metric, vantage, int(radii[pair_counts.argmin()]))
                min_pairs = pair_counts.min()
        return best_split

    def sides(
        self, points: np.ndarray, reach: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the points that may have a neighbour within ``reach`` inside and outside the sphere."""
        distances = self.metric.distances(points, self.vantage)
        return distances - reach <= self.radius, distances + reach > self.radius


def build_top_tree(
    sample: np.ndarray, metric: Metric, leaf_size: int
) -> dict[str, Split]:
    """Build the top levels of a tree. Nodes are keyed by path: ``i`` for each inner branch, ``o`` for each outer."""
    splits, stack = {}, [("", sample)]
    while stack:
        path, points = stack.pop()
        if len(points) > leaf_size and (split := Split.of(points, metric)):
            splits[path] = split
            stack += [
                (path + branch, points[mask])
                for branch, mask in zip("io", split.sides(points))
            ]
    return splits


def route_to_shards(
    points: np.ndarray, splits: dict[str, Split]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield the path, primary points and replicated points of each non-empty shard.

    Each pair only needs to be compared once, so a primary point is only replicated from an inner to an outer branch.
    """
    stack = [("", points, points[:0])]
    while stack:
        path, primaries, replicas = stack.pop()
        if not len(primaries) + len(replicas):
            continue
        if (split := splits.get(path)) is None:
            yield path, primaries, replicas
            continue
        inner, outer = (primaries[mask] for mask in split.sides(primaries))
        inner_replicas, outer_replicas = (
            replicas[mask] for mask in split.sides(replicas, split.metric.reach)
        )
        new_replicas = inner[split.sides(inner, split.metric.reach)[1]]
        stack += [
            (path + "i", inner, inner_replicas),
            (path + "o", outer, np.concatenate([outer_replicas, new_replicas])),
        ]


def search(
    points: np.ndarray, queries: np.ndarray, metric: Metric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of point-query pairs within ``max_distance``. Only those within ``metric.reach`` are guaranteed."""
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) * len(queries) > LEAF_PAIRS and (
            split := Split.of(points, metric)
        ):
            branches = zip(split.sides(points), split.sides(queries, metric.reach))
            stack += [
                (points[point_mask], queries[query_mask])
                for point_mask, query_mask in branches
            ]
        elif len(points):
            batch_size = max(1, LEAF_PAIRS // len(points))
            for batch in (
                queries[start : start + batch_size]
                for start in range(0, len(queries), batch_size)
            ):
                match_indices = np.flatnonzero(
                    np.bitwise_count(batch[:, None] ^ points) <= max_distance
                )
                yield points[match_indices % len(points)], batch[
                    match_indices // len(points)
                ]


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    trees: int,
    shard_size: int | None = None,
) -> DataFrame:
    """Return ``(high, low)`` links with the same connected components as the full graph of near-duplicate pairs.

    ``fingerprints`` must be materialized, with a ``fingerprint`` column of distinct longs. Every near-duplicate pair is
    found, but each task emits only one link per fingerprint, which avoids quadratic output for dense groups.
    """
    metrics = Metric.covering(max_distance, trees)
    count = fingerprints.count()
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(
        max(count // (_SHARDS_PER_CORE * cores), MIN_SHARD), MAX_SHARD
    )
    sample = _sample(
        fingerprints,
        one_in=ceil(max(shard_size / SAMPLE_PER_SHARD, count / MAX_SAMPLE)),
    )
    top_trees = [
        build_top_tree(sample, metric, min(shard_size, SAMPLE_PER_SHARD))
        for metric in metrics
    ]

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, splits in enumerate(top_trees):
                yield _assign_shards(
                    batch["fingerprint"].to_numpy().view(np.uint64), tree, splits
                )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy().view(np.uint64)
        indexed = tile["indexed"].to_numpy()
        metric = metrics[tile["tree"][0].as_py()]
        return _spanning_links(
            search(
                values[indexed],
                values[tile["querying"].to_numpy()],
                metric,
                max_distance,
            )
        )

    sharded = fingerprints.mapInArrow(
        shard_batches, "tree long, shard string, fingerprint long, resident boolean"
    )
    return (
        _split_into_tiles(sharded, 4 * shard_size)
        .groupBy("tree", "shard", "row", "column")
        .applyInArrow(find_tile_links, LINK_SCHEMA)
    )


def _sample(fingerprints: DataFrame, one_in: int) -> np.ndarray:
    """Sample fingerprints for building the top tree levels. The sample affects shard balance, not the result."""
    sampled = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(one_in)) == 0
    ).toArrow()
    return np.sort(sampled["fingerprint"].to_numpy()).view(np.uint64)


def _assign_shards(
    points: np.ndarray, tree: int, splits: dict[str, Split]
) -> pa.RecordBatch:
    paths, primaries, replicas = zip(*route_to_shards(points, splits))
    values = np.concatenate(primaries + replicas)
    shard_indices = np.repeat(
        np.tile(np.arange(len(paths)), 2), [len(part) for part in primaries + replicas]
    )
    return pa.record_batch(
        {
            "tree": np.full(len(values), tree),
            "shard": pa.array(paths).take(shard_indices),
            "fingerprint": values.view(np.int64),
            "resident": np.arange(len(values)) < len(points),
        }
    )


def _split_into_tiles(sharded: DataFrame, tile_size: int) -> DataFrame:
    """Split each shard into a grid, hash-partitioning primary points into rows and all queries into columns.

    Nearly every shard fits in one tile. The grid bounds task size for shards that split poorly, such as dense groups.
    """
    grid_sizes = sharded.groupBy("tree", "shard").agg(
        F.ceil(count_if("resident") / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    with_grid_sizes = lookup_join(
        sharded, materialize(grid_sizes.filter(col("rows") > 0)), ["tree", "shard"]
    )
    row_bucket, column_bucket = (
        pmod(xxhash64("fingerprint"), col(axis)) for axis in ("rows", "columns")
    )
    columns = when(col("indexed"), sequence(lit(0), col("columns") - 1)).otherwise(
        array(column_bucket)
    )
    return (
        with_grid_sizes.withColumn("row", explode(sequence(lit(0), col("rows") - 1)))
        .withColumn("indexed", col("resident") & (col("row") == row_bucket))
        .withColumn("column", explode(columns))
        .withColumn("querying", col("column") == column_bucket)
        .drop("rows", "columns", "resident")
    )


def _spanning_links(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Incrementally contract pairs into star graphs, so memory scales with the number of fingerprints, not pairs."""
    link_buffer = [np.empty((2, 0), np.int64)]
    new_pair_count = 0
    for left, right in batches:
        link_buffer.append(np.stack([left, right])[:, left != right].view(np.int64))
        new_pair_count += len(left)
        if new_pair_count > LEAF_PAIRS:
            link_buffer = [np.stack(stars(*np.hstack(link_buffer)))]
            new_pair_count = 0
    return link_table(*stars(*np.hstack(link_buffer)))
