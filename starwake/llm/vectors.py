"""Filter and normalize embeddings for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from starwake.llm.arrays import to_padded_matrix


def finite_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id`` and ``vector`` of rows with a non-null id and a vector of finite components.

    Rows are deduplicated by id, keeping the smallest vector.
    """
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # NaN sorts above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return (
        vectors.filter(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-zero vectors to L2-normalized matrix rows, zero-padded to ``width``."""
    matrix = to_padded_matrix(vectors, width, np.float64)
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
