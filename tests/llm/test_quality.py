import numpy as np
import pytest

from starwake.llm import quality
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labeled_text(seed: int) -> str:
    """Generate synthetic prose, corrupted into a low-quality example when the seed is a multiple of four."""
    words = generate_text(seed, 10 + seed * 37 % 300).split()
    corrupted = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:5] for _ in range(9)),
    ]
    return " ".join(words) if seed % 4 else corrupted[seed % 3]


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    texts_df = documents(
        spark,
        [
            *((n, generate_labeled_text(n)) for n in range(300)),
            (300, None),
            (301, ""),
            (None, "no id"),
        ],
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(302)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (3, 7),
    ]
    examples_df = quality.labelled_texts(
        texts_df, spark.createDataFrame(labels, LABEL_SCHEMA), "quality"
    )
    return quality.fit_quality_model(
        examples_df, quality.TrainingConfig(max_examples=150, max_indicators=30_000)
    )


def test_classifies_held_out_texts(spark, model):
    held_out_df = documents(
        spark, [(n, generate_labeled_text(n)) for n in range(1_000, 1_200)]
    )
    filtered_df = quality.filter_by_quality(held_out_df, model, 0.7)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1_000, 1_200) if n % 4
    ]


def test_scores_edge_case_rows(spark, model):
    long_text = generate_text(5_000, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, long_text + " " + generate_labeled_text(0)),
        (None, "x"),
        (None, "x"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows, partitions=1), "score")
    scored_df = quality.score_quality(input_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert scored_df.columns == input_df.columns and all(
        0 <= score <= 1 for score in scores
    )
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] > max(0.7, scores[4])
        and scores[5] == scores[6]
    )
    assert quality.score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "kept"), [([], 1), ([(1, 0)], 0)])
def test_prediction_is_constant_when_training_data_lacks_a_class(spark, labels, kept):
    texts_df = documents(spark, [(1, generate_text(1))])
    examples_df = quality.labelled_texts(
        texts_df, spark.createDataFrame(labels, LABEL_SCHEMA), "quality"
    )
    assert (
        quality.filter_by_quality(
            texts_df, quality.fit_quality_model(examples_df), 0.7
        ).count()
        == kept
    )


def test_log_count_ratios():
    ratios = quality.log_count_ratios(np.array([[9, 0, 0], [0, 9, 0]]), smoothing=1)
    assert ratios == pytest.approx([np.log(0.1), np.log(10), 0], abs=1e-6)


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((80, 3)).astype(np.float32)
    labels = np.where(points @ [1, -2, 0] + rng.standard_normal(80) > 0.5, 1, -1)
    vectors = [(np.arange(3), point) for point in points]
    config = quality.TrainingConfig(tolerance=1e-4, max_epochs=10_000)
    weights, bias = quality.dual_coordinate_descent(vectors, labels, 3, config)

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution + 0.02 * step) > objective(solution) - 1e-3
        for step in rng.standard_normal((300, 4))
    )
