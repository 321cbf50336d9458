import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starwake.llm import vantage
from starwake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(0, 400)
ROWS = [
    *((n, generate_text(n)) for n in range(1, 30)),
    *((100 + n, f"{LONG_TEXT} {generate_text(n, 1 + n % 7)}") for n in range(25)),
    *((200 + n, generate_text(5)) for n in range(20)),
    (300, None),
    (301, ""),
    (302, " \t\n\x0b\x0c\r"),
    (303, "Two WORDS"),
    (304, "two\twords"),
    (305, "É\u00a0x"),
    (306, "é\u00a0x"),
    (307, generate_text(40, 40_000)),
    (308, generate_text(41)),
    (308, generate_text(41)),
    (None, generate_text(7)),
    (None, generate_text(42)),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    hashes = [reference_simhash(text) for _, text in ROWS]
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(ROWS)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    assert any(hashes[a] != hashes[b] for a, b in near_pairs)
    roots = find_connected_components(range(len(ROWS)), near_pairs)
    ids = {
        root: [ROWS[n][0] for n in roots if roots[n] == root and ROWS[n][0] is not None]
        for root in roots.values()
    }
    return [
        (doc_id, hashes[n], min(ids[roots[n]], default=None))
        for n, (doc_id, _) in enumerate(ROWS)
    ]


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(trees=1, shard_size=3)]
)
def test_groups_match_brute_force(spark, expected, settings):
    df = with_conflicting_columns(documents(spark, ROWS), "fingerprint", "component_id")
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in near_duplicate_groups(df, settings).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    df = with_conflicting_columns(documents(spark, ROWS), "kept")
    deduped = drop_near_duplicates(df)
    assert deduped.columns == df.columns
    assert sorted((row.doc_id for row in deduped.collect()), key=repr) == sorted(
        {row[2] for row in expected}, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("trees", "max_distance"), [(1, 4), (2, 4), (3, 4), (5, 4), (3, 0), (3, 7)]
)
def test_vp_trees_find_all_near_pairs_across_shard_boundaries(
    monkeypatch, trees, max_distance
):
    monkeypatch.setattr(vantage, "LEAF_PAIRS", 400)
    rng = np.random.default_rng(trees)
    centres = rng.integers(0, 2**64, 150, np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (900, 2), np.uint64), axis=1
    )
    points = np.unique(
        np.concatenate([np.repeat(centres, 4), np.repeat(centres[0], 300)]) ^ flip_masks
    )
    actual = set()
    for metric in vantage.Metric.covering(max_distance, trees):
        shards = list(
            vantage.route_to_shards(
                points, vantage.build_top_tree(points[::3], metric, 25)
            )
        )
        assert len(shards) > 8 and sum(
            len(primaries) for _, primaries, _ in shards
        ) == len(points)
        for _, primaries, replicas in shards:
            for left, right in vantage.search(
                primaries, np.concatenate([primaries, replicas]), metric, max_distance
            ):
                actual |= {
                    frozenset(pair) for pair in zip(left.tolist(), right.tolist())
                }
    near_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    assert actual == {frozenset(pair) for pair in points[near_pairs].tolist()}
