"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from starwake.llm.components import find_component_roots
from starwake.llm.frames import (
    document_key,
    lookup_join,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from starwake.llm.vantage import find_near_duplicate_links
from starwake.operators import skew
from starwake.sources.scratch import materialize

_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for near-duplicate detection.

    ``trees`` and ``shard_size`` only affect performance, not the result. By default, shards are as large as
    possible while still fully utilizing the cluster.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    trees: int = 3
    shard_size: int | None = None

    def __post_init__(self):
        if (
            min(self.shingle_words, self.shard_size or 1) < 1
            or self.max_distance < 0
            or not 1 <= self.trees <= 64
        ):
            raise ValueError(
                f"{self} needs positive sizes, a distance of 0 or more, and 1 to 64 trees."
            )


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the 64-bit SimHash as a long. A bit is 1 if it is set in the XXH64 of more than half the shingles.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. Text shorter
    than a shingle is treated as one shingle. Null or blank text returns 0.
    """
    shingle_words = config.shingle_words
    seed = config.seed

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words, seed) for text in texts],
            pa.int64(),
        )

    return simhash(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. A row with a null id is assigned to a group, but non-null ids take precedence as the
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    return _assign_duplicate_groups(documents, config, id_column, text_column).select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, returning the row with the smallest id in each of the ``near_duplicate_groups`` unchanged.

    Null ids sort last, and ties are broken by a hash of the text. Only one copy of an exact duplicate row is kept.
    """
    grouped = _assign_duplicate_groups(documents, config, id_column, text_column)
    key_counts = grouped.groupBy(
        "document", (col("document") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    packed = pack_columns(documents, document=document_key(id_column, text_column))
    unique_rows = lookup_join(packed, duplicate_keys, ["document"], "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unpack_columns(unique_rows)
    canonical_copies = lookup_join(
        packed, duplicate_keys.filter("kept"), ["document"], "left_semi"
    )
    return unpack_columns(
        unique_rows.unionByName(canonical_copies.dropDuplicates(["document"]))
    )


def _assign_duplicate_groups(
    documents: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, and its group's canonical document key as ``keeper``."""
    fingerprints = materialize(
        documents.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint(text_column, config).alias("fingerprint"),
        )
    )
    # Map-side aggregation removes exact duplicates here, regardless of how many there are.
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    links = materialize(
        find_near_duplicate_links(
            distinct, config.max_distance, config.trees, config.shard_size
        )
    )
    roots = find_component_roots(links).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    canonical_key = F.min(struct(col("document.id").isNull(), "document"))["document"]
    return skew.with_group_stats(with_roots, ["root"], "document", keeper=canonical_key)


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )
