"""Text quality classification with NBSVM, an SVM over Naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary word and word-shape n-gram features. Each feature is scaled by the log-count ratio of
the two classes, and a linear model with hinge loss is fitted on the scaled features by dual coordinate descent (Hsieh
et al., 2008).

Feature counts for the ratios are computed on the cluster over the full training set. Only the solver uses a bounded sample.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from starwake.llm.arrays import (
    to_list_array,
    flatten_lists,
    parts_to_list_array,
    lengths_to_offsets,
)
from starwake.llm.calibration import Calibration
from starwake.llm.frames import lookup_join, null_to_empty, pack_columns, unpack_columns
from starwake.llm.ngrams import NUM_FEATURES, SHAPE_FEATURE_OFFSET, NgramFeaturizer
from starwake.sources.scratch import materialize

# Counts are shuffled in slices of this many features.
_SLICE_SIZE = 2**11
# One in this many labelled texts is held out of training to calibrate the score.
_CALIBRATION_FOLDS = 5
# Prior before refitting on held-out data: a margin of 1 maps to about a 95% probability of being good.
_PRIOR_CALIBRATION = Calibration(slope=3.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The solver's hash sample is capped at ``max_examples`` texts and ``max_indicators`` total features."""

    max_examples: int = 10_000
    max_indicators: int = 10_000_000
    # Additive smoothing for the ratios, and the SVM penalty (C) for margin violations.
    smoothing: float = 1.0
    cost: float = 1.0
    # The solver has converged when no projected gradient exceeds the tolerance.
    tolerance: float = 0.05
    max_epochs: int = 200
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model with one log-count ratio and one weight per feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality. Null texts and texts without words score 0."""
        ratios = self.ratios
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def predict_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurizer = NgramFeaturizer()
            for texts in batches:
                margins = [
                    _margin(features, ratios, weights, bias) if len(features) else None
                    for features in featurizer.features(texts)
                ]
                yield pa.array(margins, pa.float64())

        return coalesce(
            self.calibration.probability(
                predict_margin(null_to_empty(text).cast("binary"))
            ),
            lit(0.0),
        )


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document. Rows with a null id or label are dropped.

    The result is materialized because training scans it three times and must not rejoin the whole corpus each time.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    ).dropna()
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    return materialize(
        lookup_join(texts, materialize(valid_labels.distinct()), ["id"]).select(
            "text", "label"
        )
    )


def fit_quality_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a quality model on ``text`` and ``label`` columns, where 1 is good and 0 is bad.

    Rows with any other label, or without words, are ignored. If only one class is present, the model always predicts
    that class. If there are no examples, it always predicts good.
    """

    @arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurizer = NgramFeaturizer()
        for texts in batches:
            yield parts_to_list_array(list(featurizer.features(texts)), np.int32)

    # Hash the text so that duplicates fall on the same side of the train/calibration split.
    text_hash = xxhash64(lit(config.seed), "text")
    valid_examples = examples.filter(
        col("label").cast("int").isin(0, 1) & col("text").rlike(r"[^\x20\x09-\x0D]")
    ).select(
        col("text").cast("binary").alias("text"),
        col("label").cast("int").alias("label"),
        text_hash.alias("draw"),
        (pmod(text_hash, lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    ratios = log_count_ratios(
        _count_features_by_class(valid_examples.filter(~col("held_out"))),
        config.smoothing,
    )
    sample = _bounded_sample(valid_examples, extract_features("text"), config)
    values, lengths = flatten_lists(sample["indicators"])
    features = np.split(values, lengths_to_offsets(lengths)[1:])[:-1]
    labels = sample["label"].to_numpy()
    train_indices, held_out_indices = (
        np.flatnonzero(sample["held_out"].to_numpy() == flag) for flag in (False, True)
    )
    if len(set(labels[train_indices])) < 2:
        majority_is_good = 2 * labels.sum() >= len(labels)
        return QualityModel(
            ratios,
            np.zeros_like(ratios),
            1.0 if majority_is_good else -1.0,
            _PRIOR_CALIBRATION,
        )

    vectors = [
        (features[index], _normalized_ratios(features[index], ratios))
        for index in train_indices
    ]
    weights, bias = dual_coordinate_descent(
        vectors, 2 * labels[train_indices] - 1, NUM_FEATURES, config
    )
    margins = np.array(
        [_margin(features[index], ratios, weights, bias) for index in held_out_indices]
    )
    return QualityModel(
        ratios,
        weights,
        bias,
        _PRIOR_CALIBRATION.refitted(margins, labels[held_out_indices]),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a quality ``score`` to each row, based only on its full text. Requires no shuffle.

    Null and blank texts score 0, and identical texts get the same score. Other columns pass through, including nulls,
    but an existing ``score`` column is replaced. Empty input produces empty output.
    """
    return unpack_columns(
        pack_columns(documents, score=model.score(text_column)), score=col("score")
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose quality score is at least ``min_score``, with their columns unchanged."""
    return documents.filter(model.score(text_column) >= min_score)


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each feature's good-to-bad log-count ratio from its document frequencies in the bad and good classes.

    Smoothing is split in proportion to the class totals, so that an unseen feature has a log-count ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    bad_freq, good_freq = (counts + 2 * smoothing * totals / totals.sum()) / totals
    return np.log(good_freq / bad_freq).astype(np.float32)


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on sparse ``(feature indices, values)`` vectors and return its weights and bias."""
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    all_indices = active_set = np.arange(len(vectors))
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for index in rng.permutation(active_set):
            (features, values), sign, dual = (
                vectors[index],
                int(signs[index]),
                duals[index],
            )
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            if (
                new_dual := min(
                    max(dual - gradient / hessian_diag[index], 0.0), config.cost
                )
            ) != dual:
                max_gradient, duals[index] = max(max_gradient, abs(gradient)), new_dual
                weights[features] += np.float32((new_dual - dual) * sign) * values
                bias += (new_dual - dual) * sign
        if max_gradient <= config.tolerance and active_set is all_indices:
            break
        # Between full passes, shrink the active set to the support vectors.
        active_set = (
            all_indices if max_gradient <= config.tolerance else np.flatnonzero(duals)
        )
    return weights, float(bias)


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Count each feature's document frequency per class. Each task emits one count table, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = NgramFeaturizer()
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for batch in batches:
            for features, label in zip(
                featurizer.features(batch["text"]), batch["label"].to_pylist()
            ):
                counts[label, features] += 1
        yield _slice_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _slice_counts(_sum_slices(batches))

    schema = "slice long, counts array<long>"
    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, schema
    )
    return _sum_slices(
        partial_counts.repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )


def _slice_counts(counts: np.ndarray) -> pa.RecordBatch:
    slices = counts.reshape(-1, _SLICE_SIZE)
    nonzero = np.flatnonzero(slices.any(axis=1))
    return pa.record_batch(
        {
            "slice": nonzero,
            "counts": to_list_array(
                slices[nonzero].ravel(), [_SLICE_SIZE] * len(nonzero)
            ),
        }
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    slices = np.zeros((2 * NUM_FEATURES // _SLICE_SIZE, _SLICE_SIZE), np.int64)
    for batch in batches:
        for index, counts in zip(
            batch["slice"].to_pylist(),
            flatten_lists(batch["counts"])[0].reshape(-1, _SLICE_SIZE),
        ):
            slices[index] += counts
    return slices.reshape(2, NUM_FEATURES)


def _bounded_sample(
    examples: DataFrame, features: Column, config: TrainingConfig
) -> pa.Table:
    """Sample the distinct examples with the lowest hashes in each class, up to the configured limits."""
    keys = materialize(examples.select("draw", "label").distinct())
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    max_per_class = config.max_examples // 2
    bad_keys, good_keys = (
        keys.filter(col("label") == label).orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    sampled_keys = bad_keys.unionByName(good_keys).withColumn("turn", rank)
    sampled = examples.join(broadcast(sampled_keys), ["draw", "label"]).dropDuplicates(
        ["draw", "label"]
    )
    featurized = materialize(
        sampled.select("turn", "label", "held_out", features.alias("indicators"))
    )
    sizes = (
        featurized.groupBy("turn")
        .agg(F.sum(size("indicators")).alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    max_rank = int(
        np.searchsorted(
            sizes["size"].to_numpy().cumsum(), config.max_indicators, "right"
        )
    )
    return (
        featurized.filter(col("turn") <= max_rank)
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )


def _normalized_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the features' ratios, clipping the word and shape groups each to unit L2 norm so long texts don't dominate."""
    values = ratios[features]
    for group in np.split(values, [np.searchsorted(features, SHAPE_FEATURE_OFFSET)]):
        group /= max(float(group @ group) ** 0.5, 1.0)
    return values


def _margin(
    features: np.ndarray, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> float:
    return float(weights[features] @ _normalized_ratios(features, ratios)) + bias
