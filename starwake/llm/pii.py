"""PII detection and redaction using gradient-boosted trees over candidate spans.

Candidate generators favor recall over precision. Boosted trees score each candidate on its format and context, and a
per-kind threshold, calibrated on held-out annotations, selects the spans to redact. Valid matches of strict formats are
always selected. Inference uses only DataFrame functions: the trees are compiled to ``CASE`` expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starwake.llm import boosting
from starwake.llm.boosting import BoostingConfig, Branch
from starwake.llm.calibration import Calibration, logistic
from starwake.llm.frames import (
    document_key,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from starwake.llm.pii_candidates import KINDS, feature_names, generate_candidates
from starwake.llm.spans import redact
from starwake.operators import skew
from starwake.sources.scratch import materialize

# One in this many annotated texts is held out of training for calibration.
_CALIBRATION_FOLDS = 4
_THRESHOLDS = np.arange(1, 100) / 100


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their margin-to-probability calibration, and the redaction threshold for each PII kind."""

    trees: tuple[Branch | float, ...]
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated: DataFrame,
    miss_cost: float = 2.0,
    max_candidates: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> PiiModel:
    """Train a PII model on ``text`` and its ground-truth ``spans``, each a struct of ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are used, sampled by hash. The thresholds minimize the error cost on the
    held-out candidates, where a false negative costs ``miss_cost`` times as much as a false positive.
    """
    texts = annotated.select(
        struct(xxhash64("text").alias("draw"), "spans").alias("document"), "text"
    )
    kind = lit(list(KINDS))[col("kind")]
    matches_annotation = exists(
        "document.spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    features = feature_names()
    labelled = generate_candidates(texts).select(
        "document.draw",
        when(matches_annotation, 1).otherwise(0).alias("label"),
        *features,
    )
    sample = materialize(labelled.orderBy(*labelled.columns).limit(max_candidates))
    held_out = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0

    train_matrix = _collect_as_matrix(
        sample.filter(~held_out).select("label", *features)
    )
    trees = boosting.fit_trees(
        train_matrix[:, 1:], features, train_matrix[:, 0], config
    )
    labels, kinds, margins = _collect_as_matrix(
        sample.filter(held_out).select("label", "kind", boosting.predict_margin(trees))
    ).T
    calibration = Calibration().refitted(margins, labels)
    probabilities = logistic(calibration.slope * margins + calibration.offset)
    thresholds = {
        name: find_min_cost_threshold(
            probabilities[kinds == index], labels[kinds == index], miss_cost
        )
        for index, name in enumerate(KINDS)
    }
    return PiiModel(trees, calibration, thresholds)


def find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest error cost, breaking ties by distance to the break-even probability."""
    predicted = probabilities >= _THRESHOLDS[:, None]
    costs = (predicted & (labels == 0)).sum(axis=1) + miss_cost * (
        ~predicted & (labels == 1)
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(
        best_thresholds[np.abs(best_thresholds - 1 / (1 + miss_cost)).argmin()]
    )


def find_pii(
    documents: DataFrame,
    model: PiiModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text to each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``by_rule``, and the model's
    ``probability``. Spans are sorted by start, then kind. A model-selected span is dropped if another span contains it.

    Null and empty texts have no spans and are returned unchanged. Long texts are not truncated. Duplicate rows and
    rows with a null id are processed normally. Other columns pass through unless their names collide with an output
    column. Empty input produces empty output.
    """
    packed = pack_columns(documents, document=document_key(id_column, text_column))
    text = col("row")[text_column]
    candidates = materialize(
        generate_candidates(
            packed.select("document", null_to_empty(text).alias("text"))
        )
    )
    joined = skew.split_join(
        packed, _select_spans(candidates, model), ["document"], "left"
    )
    spans = coalesce("spans", array())
    return unpack_columns(joined, spans=spans, redacted=redact(text, spans))


def _select_spans(candidates: DataFrame, model: PiiModel) -> DataFrame:
    probability = model.calibration.probability(boosting.predict_margin(model.trees))
    scored = candidates.select(
        "document", "start", "kind", "end", "by_rule", probability.alias("probability")
    )
    # Deduplicate, since several generators may emit the same span.
    grouped = scored.repartition("document").groupBy("document", "start", "kind", "end")
    deduplicated = grouped.agg(
        F.max("by_rule").alias("by_rule"), F.max("probability").alias("probability")
    )
    threshold = lit([model.thresholds[kind] for kind in KINDS])[col("kind")]
    selected = deduplicated.filter(col("by_rule") | (col("probability") >= threshold))

    tie_breakers = [desc("by_rule"), desc("probability"), "kind"]
    span_window = Window.partitionBy("document").orderBy(
        "start", desc("end"), *tie_breakers
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filtered = selected.withColumn(
        "adds", coalesce(col("end") > prev_max_end, lit(True))
    ).filter("by_rule OR adds")
    sorted_spans = sort_array(
        collect_list(struct("start", "kind", "end", "by_rule", "probability"))
    )
    named_spans = transform(
        sorted_spans,
        lambda span: span.withField("kind", lit(list(KINDS))[span["kind"]]),
    )
    return filtered.groupBy("document").agg(named_spans.alias("spans"))


def _collect_as_matrix(sample: DataFrame) -> np.ndarray:
    """Collect a bounded numeric DataFrame into a matrix, with rows sorted for determinism."""
    return np.array(sorted(sample.collect()), np.float64).reshape(
        -1, len(sample.columns)
    )
