"""Connected components over the edges found by near-duplicate search."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starwake.operators.graph import connected_components

LINK_SCHEMA = "high long, low long"


def find_component_roots(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` must be materialized, with columns ``high`` and ``low``. Each task first contracts its edges to star
    graphs locally, which avoids most of the subsequent distributed iterations.
    """
    num_buckets = max(1, ceil(edges_df.count() / links_per_task))

    def contract_edges(bucket: pa.Table) -> pa.Table:
        return link_table(*stars(bucket["high"].to_numpy(), bucket["low"].to_numpy()))

    bucketed_df = edges_df.withColumn(
        "share", pmod(xxhash64("high", "low"), lit(num_buckets))
    )
    contracted_df = bucketed_df.groupBy("share").applyInArrow(
        contract_edges, LINK_SCHEMA
    )
    return connected_components(contracted_df).select(
        col("high").alias("node"), col("low").alias("root")
    )


def link_table(high: np.ndarray, low: np.ndarray) -> pa.Table:
    return pa.table({"high": high, "low": low})


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star graph, with one edge to its smallest node from every other node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
