import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, get, lit, pmod

from starwake.llm.mixing import (
    MixConfig,
    allocate_copies,
    lexical_diversity,
    mix_documents,
    named_weights,
    cyclic_weights,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)
SOURCES = {"B": 10, "a": 40, "c": 300, "é": 60, None: 120}
ROWS = [
    *(
        (1_000 * index + n, generate_text(1_000 * index + n, 3 + n % 17), source)
        for index, (source, count) in enumerate(SOURCES.items())
        for n in range(count)
    ),
    (9_000, None, "a"),
    (9_001, "", "c"),
    (9_002, " one\ttwo\x0bthree\u00a0three\n", "c"),
    (9_003, "twice over", "c"),
    (9_003, "twice over", "c"),
    (None, "no id", "c"),
]


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_mix_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else budget_per_weight * weights[source]
            )
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_sources_reach_redistributed_targets_using_full_epochs_first(spark):
    input_df = with_conflicting_columns(documents(spark, ROWS), "target", "copies")
    quality = lexical_diversity(col("text"))
    allocations = allocate_copies(input_df, MIX, quality).collect()
    sizes = {
        source: sum(size(text) for _, text, row_source in ROWS if row_source == source)
        for source in SOURCES
    }
    targets = reference_mix_targets(sizes, dict(zip(SOURCES, [5, 2, 1, 5, 2])), 1.5)
    assert Counter((row.doc_id, row["size"]) for row in allocations) == Counter(
        (n, size(text)) for n, text, _ in ROWS
    )
    for source in SOURCES:
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = targets[source] // sizes[source]
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}

    mixed_df = mix_documents(input_df.repartition(5), MIX, quality)
    assert mixed_df.columns == input_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in allocations for _ in range(r.copies)
    )
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sampling_is_weighted_by_quality_and_excludes_unweighted_sources(spark):
    rows = [(n, "same size", "web") for n in range(3_000)] + [
        (-1, generate_text(1, 50_000), "other")
    ]
    quality = get(
        array(lit(4.0), lit(1.0), lit(float("nan"))), pmod("doc_id", lit(4)).cast("int")
    )
    allocations_df = allocate_copies(
        documents(spark, rows),
        MixConfig(named_weights({"web": 1}), budget=0.01),
        quality,
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in allocations_df.where("copies > 0").collect()
    )
    assert (
        set(sample_counts) == {0, 1}
        and sample_counts.total() == 280
        and 2.5 < sample_counts[0] / sample_counts[1] < 5
    )


def test_empty_input_returns_no_rows(spark):
    assert allocate_copies(documents(spark, []), MIX).count() == 0
