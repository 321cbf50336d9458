import math

import numpy as np
import pytest

from starwake.llm.top_k import TopKConfig, quantize_embeddings, top_matches
from tests.llm.corpus import embeddings, with_conflicting_columns


def reference_top_k(rows: list[tuple], k: int, every: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    matches = []
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[n])), n)
            for n in vectors
            if n != query_id
        ]
        matches += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def search(spark, rows: list[tuple], config: TopKConfig, every: int) -> list[tuple]:
    vectors = quantize_embeddings(
        with_conflicting_columns(embeddings(spark, rows), "score", "low")
    )
    return sorted(
        map(
            tuple,
            top_matches(vectors.filter(f"id % {every} = 0"), vectors, config).collect(),
        )
    )


def test_top_k_matches_brute_force_across_blocks_and_ties(spark):
    vectors = np.random.default_rng(0).uniform(-0.3, 0.3, (150, 4)).tolist()
    edge_cases = [
        None,
        [],
        [0.5],
        [0.1, None],
        [float("nan")],
        [float("-inf")],
        [0.0] * 4,
    ]
    rows = [*enumerate(vectors), *((200 + n, [0.3] * 4) for n in range(60))]
    rows += [
        *((-5 * n, vector) for n, vector in enumerate(edge_cases, 1)),
        rows[5],
        rows[6],
        (None, vectors[0]),
    ]
    config = TopKConfig(k=5, bins=64, queries_per_block=20, candidates_per_block=50)
    assert search(spark, rows, config, every=5) == reference_top_k(rows, 5, every=5)


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    rows = [
        (0, [1e6 + 1 / 256, 1 / 256]),
        (1, [1e6 + 1 / 256, 0.0]),
        (2, [1e6 + 1 / 256, 1 / 256]),
        (3, [-1.0, 0.0]),
    ]
    config = TopKConfig(k=5, bins=2**16, candidates_per_block=1)
    assert search(spark, rows, config, every=3) == reference_top_k(rows, 5, every=3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    assert search(spark, rows, TopKConfig(), every=1) == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        search(spark, [(0, [1e9]), (1, [1e9])], TopKConfig(), every=1)
