"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks is a tile that one task scores as a matrix
product. Every query has an interval known to contain its k-th highest score. Each pass builds a histogram of the
query's scores over that interval, merges the histograms of all tiles, and narrows the interval to the bin where the
descending cumulative count reaches k. Once every interval has converged to one value, a final pass keeps the scores
that meet this threshold.

Scores are recomputed in each pass, which is far cheaper than storing them. Only the few scores that pass the final
filter are sorted or shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from starwake.llm.arrays import to_padded_matrix
from starwake.llm.vectors import finite_vectors
from starwake.operators import ordering
from starwake.sources.scratch import materialize

_SCORES_PER_BATCH = 2**20
# Integer sums below the first limit are exact in doubles; below the second, their intervals fit in a long.
_EXACT_IN_DOUBLES, _FITS_LONG = 2.0**52, 2.0**61

# Maps a query batch, candidate ids, a score matrix and a mask of eligible scores to result columns.
_TileStep = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


@dataclass(frozen=True)
class TopKConfig:
    """Configuration for top-k search. ``k`` is the number of matches; the other settings only affect performance."""

    k: int = 5
    bins: int = 1_024
    queries_per_block: int = 8_192
    candidates_per_block: int = 4_096

    def __post_init__(self):
        if (
            min(
                self.k, self.bins - 1, self.queries_per_block, self.candidates_per_block
            )
            < 1
        ):
            raise ValueError(f"{self} needs positive sizes and at least two bins.")


def quantize_embeddings(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's ``id`` and integer ``vector``, quantizing every component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored.
    """
    vector = transform(
        "vector", lambda component: floor(component.cast("double") * scale)
    )
    return finite_vectors(embeddings, id_column, vector_column).withColumn(
        "vector", vector
    )


def top_matches(
    queries: DataFrame, candidates: DataFrame, config: TopKConfig = TopKConfig()
) -> DataFrame:
    """Return each query's k highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize_embeddings``. Ties are always broken by ascending id.
    A query never matches its own id, and gets all other candidates if there are fewer than k. Short vectors are
    zero-padded. If either input is empty, so is the result. Raises ``ValueError`` if the vector norms are large enough
    for a score to overflow a long.
    """
    queries = materialize(queries.select("id", "vector"))
    candidates = materialize(candidates.select("id", "vector"))
    query_count, query_width, max_query_norm = _compute_vector_stats(queries)
    candidate_count, candidate_width, max_candidate_norm = _compute_vector_stats(
        candidates
    )
    if max_query_norm * max_candidate_norm >= _FITS_LONG:
        raise ValueError(
            "Inner products of these vectors may not fit a long; quantize them with a smaller scale."
        )
    dtype = (
        np.float64
        if max_query_norm * max_candidate_norm < _EXACT_IN_DOUBLES
        else np.int64
    )
    scanner = _TileScanner(
        candidates, candidate_count, max(query_width, candidate_width), dtype, config
    )

    # The Cauchy-Schwarz bound, plus a rounding margin, guarantees that the initial interval contains every score.
    bound = F.ceil(_norm() * max_candidate_norm * (1 + 1e-9)) + 1
    intervals = queries.withColumns(
        {"low": -bound, "high": bound, "wanted": lit(config.k).cast("long")}
    )
    while unconverged_count := (
        unconverged := intervals.filter(col("low") < col("high"))
    ).count():
        histograms = scanner.scan(
            unconverged,
            unconverged_count,
            _make_histogram_step(config.bins),
            _HISTOGRAM_SCHEMA,
        )
        narrowed = queries.join(_find_threshold_bins(histograms), "id")
        intervals = materialize(
            intervals.filter(col("low") == col("high")).unionByName(narrowed)
        )

    matches = scanner.scan(
        intervals,
        query_count,
        _select_top_scores,
        "query_id long, vec_id long, score long",
    )
    ranked = ordering.top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], config.k
    )
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class _TileScanner:
    candidates: DataFrame
    candidate_count: int
    width: int
    number_type: type
    selection: TopKConfig

    def scan(
        self, queries: DataFrame, query_count: int, step: _TileStep, schema: str
    ) -> DataFrame:
        """Score the queries against every candidate and apply ``step`` to each batch of scores."""
        width, dtype = self.width, self.number_type

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            candidate_block = candidate_block.sort_by("id")
            ids = candidate_block["id"].to_numpy()
            matrix = to_padded_matrix(candidate_block["vector"], width, dtype)
            batch_size = max(1, _SCORES_PER_BATCH // max(1, len(ids)))
            results = []
            for batch in (
                query_block.slice(start, batch_size)
                for start in range(0, max(1, len(query_block)), batch_size)
            ):
                scores = (
                    to_padded_matrix(batch["vector"], width, dtype) @ matrix.T
                ).astype(np.int64)
                results.append(
                    pa.table(
                        step(batch, ids, scores, _to_column_vector(batch, "id") != ids)
                    )
                )
            return pa.concat_tables(results)

        rows = ("row", max(1, ceil(query_count / self.selection.queries_per_block)))
        columns = (
            "column",
            max(1, ceil(self.candidate_count / self.selection.candidates_per_block)),
        )
        query_grid = _replicate_to_grid(queries, rows, columns)
        candidate_grid = _replicate_to_grid(self.candidates, columns, rows)
        return (
            query_grid.groupBy("row", "column")
            .cogroup(candidate_grid.groupBy("row", "column"))
            .applyInArrow(score_tile, schema)
        )


def _replicate_to_grid(
    vectors: DataFrame, partition_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition vectors into blocks along one grid axis and replicate them across every block of the other."""
    (partition_column, partition_count), (replica_column, replica_count) = (
        partition_axis,
        replica_axis,
    )
    partitioned = vectors.withColumn(
        partition_column, pmod(xxhash64("id"), lit(partition_count)).cast("int")
    )
    return partitioned.withColumn(
        replica_column, explode(sequence(lit(0), lit(replica_count - 1)))
    )


def _norm() -> Column:
    return sqrt(
        aggregate("vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2))
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    count, width, norm = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(_norm())
    ).first()
    return count, width or 0, norm or 0.0


def _to_column_vector(queries: pa.Table, name: str) -> np.ndarray:
    return queries[name].to_numpy()[:, None]


_HISTOGRAM_SCHEMA = "id long, wanted long, low long, high long, scores long"


def _make_histogram_step(bins: int) -> _TileStep:
    def build_histograms(
        queries: pa.Table, _: np.ndarray, scores: np.ndarray, counted: np.ndarray
    ) -> dict[str, np.ndarray]:
        low, high, remaining_k = (
            _to_column_vector(queries, name) for name in ("low", "high", "wanted")
        )
        bin_width = (high - low) // bins + 1
        flat_indices = (scores - low) // bin_width + np.arange(len(queries))[
            :, None
        ] * bins
        in_range = counted & (scores >= low) & (scores <= high)
        histograms = np.bincount(
            flat_indices[in_range], minlength=len(queries) * bins
        ).reshape(len(queries), bins)
        # A bin can't contain the k-th score if this tile alone has enough scores above it.
        count_above = histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero((histograms > 0) & (count_above < remaining_k))
        bin_start = low[query_idx, 0] + bin_idx * bin_width[query_idx, 0]
        return {
            "id": queries["id"].to_numpy()[query_idx],
            "wanted": remaining_k[query_idx, 0],
            "low": bin_start,
            "high": np.minimum(
                bin_start + bin_width[query_idx, 0] - 1, high[query_idx, 0]
            ),
            "scores": histograms[query_idx, bin_idx],
        }

    return build_histograms


def _find_threshold_bins(histograms: DataFrame) -> DataFrame:
    """Return the bin containing each query's k-th score, or its lowest bin, with the count still needed as ``wanted``."""
    merged = histograms.groupBy("id", "wanted", "low", "high").agg(
        F.sum("scores").alias("scores")
    )
    count_above = F.sum("scores").over(
        Window.partitionBy("id").orderBy(desc("low"))
    ) - col("scores")
    top_bins = merged.withColumn("wanted", col("wanted") - count_above).filter(
        col("wanted") > 0
    )
    return top_bins.groupBy("id").agg(
        *(F.min(name).alias(name) for name in ("low", "high", "wanted"))
    )


def _select_top_scores(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, counted: np.ndarray
) -> dict[str, np.ndarray]:
    """Select all scores above the k-th, plus up to ``wanted`` ties in ascending id order."""
    threshold = _to_column_vector(queries, "low")
    tied = counted & (scores == threshold)
    selected = counted & (scores > threshold) | tied & (
        tied.cumsum(axis=1) <= _to_column_vector(queries, "wanted")
    )
    query_idx, candidate_idx = np.nonzero(selected)
    return {
        "query_id": queries["id"].to_numpy()[query_idx],
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
