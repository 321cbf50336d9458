"""Synthetic documents and embeddings for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "document",
    "key",
    "_key",
    "_lane",
    "size",
    "count",
    "vector",
    "ids",
    "number",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zé ño ür".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a sentence of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a ``documents`` DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    records = [dict(zip(DOCUMENT_COLUMNS, row)) for row in full_rows]
    table = pa.Table.from_pylist(records, pa.schema(zip(DOCUMENT_COLUMNS, types)))
    return spark.createDataFrame(table).coalesce(partitions)


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create an ``embeddings`` DataFrame from ``(vec_id, embedding)`` rows."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
