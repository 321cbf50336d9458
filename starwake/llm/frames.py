"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starwake.operators import skew

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# A lookup table is broadcast if its estimated size does not exceed this threshold.
MAX_BROADCAST_BYTES = 64 * 2**20
_OVERHEAD_BYTES_PER_VALUE = 16


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null join key that sorts by id and matches only rows with the same id and text."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add ``results``, replacing any input columns with the same names."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): col(f"_{index}").alias(name) for index, name in enumerate(results)
    }
    # Compute the results before unpacking, or Spark could resolve their column references to the input columns.
    results_df = rows.select(
        "row",
        *(result.alias(f"_{index}") for index, result in enumerate(results.values())),
    )
    return results_df.select(*columns.values())


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, using a broadcast join if it is small and a skew-aware join otherwise.

    The join is null-safe. ``how`` must be inner, left, left_semi or left_anti.
    """
    estimated_bytes = (
        lookup_df.agg(F.sum(_estimate_bytes(struct("*"), lookup_df.schema))).first()[0]
        or 0
    )
    if estimated_bytes > MAX_BROADCAST_BYTES:
        return skew.split_join(rows, lookup_df, keys, how)
    join_key = struct(*keys)
    broadcast_df = broadcast(lookup_df.withColumn("_key", join_key).drop(*keys))
    return (
        rows.withColumn("_key", join_key).join(broadcast_df, "_key", how).drop("_key")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = lit(0)
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    return coalesce(payload_bytes, lit(0)).cast("long") + _OVERHEAD_BYTES_PER_VALUE
