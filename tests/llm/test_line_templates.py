import math
import random
import re
from collections import Counter, defaultdict

from starwake.llm import frames
from starwake.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TREE = TemplateTreeConfig(min_documents=3)
NAMES = ["ada", "ada", "ada", "bo", "cy", "di", "ed", "flo"]
DAYS = ["Monday", "Friday", "Sunday", "Monday", "Monday", "Tuesday", "Friday", "Friday"]
POSTS = [
    (
        n,
        f"Posted by {name} on {day} in the main forum\n{generate_text(n)}\r\n\nPage {n} of 9",
    )
    for n, (name, day) in enumerate(zip(NAMES, DAYS))
]


def reference_remove_templates(rows: list[tuple], config: TemplateTreeConfig) -> dict:
    def get_min_matches(tokens: list[str]) -> int:
        lower_bounds = [
            math.ceil(len(tokens) * config.similarity),
            config.leading_tokens + 2,
        ]
        return min(len(tokens), max(lower_bounds))

    def get_min_support(leaf: tuple) -> int:
        return 2 if leaf[0] >= config.long_line else config.min_documents

    def split_segments(leaf: tuple, tokens: list[str]) -> list[tuple]:
        suffix = tokens[config.leading_tokens :]
        count = len(tokens) - get_min_matches(tokens) + 1
        return [
            (
                leaf,
                n,
                *suffix[len(suffix) * n // count : len(suffix) * (n + 1) // count],
            )
            for n in range(count)
        ]

    parsed_lines = {}
    for doc_id, text in rows:
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9]", token) else token for token in line.split()
            ]
            if tokens := line.split() if set(masked) == {"<*>"} else masked:
                parsed_lines[doc_id, line_no] = (
                    (len(tokens), *tokens[: config.leading_tokens]),
                    tokens,
                )
    segment_counts = Counter(
        segment for line in parsed_lines.values() for segment in split_segments(*line)
    )
    distinct_lines = {(leaf, tuple(tokens)) for leaf, tokens in parsed_lines.values()}
    variant_counts = Counter(
        segment for variant in distinct_lines for segment in split_segments(*variant)
    )
    shared_segments = {
        segment
        for segment, count in segment_counts.items()
        if count >= get_min_support(segment[0]) and variant_counts[segment] > 1
    }
    candidates = {
        key: line
        for key, line in parsed_lines.items()
        if shared_segments.intersection(split_segments(*line))
    }
    field_counts = Counter(
        (leaf, *field)
        for leaf, tokens in candidates.values()
        for field in enumerate(tokens)
    )
    lines_by_template = defaultdict(set)
    for line_key, (leaf, tokens) in parsed_lines.items():
        if line_key not in candidates:
            lines_by_template[leaf, *enumerate(tokens)].add(line_key)
            continue
        support = sorted(
            (field_counts[leaf, *field] for field in enumerate(tokens)), reverse=True
        )[get_min_matches(tokens) - 1]
        if support >= get_min_support(leaf):
            min_count = max(0.8 * support, min(support, config.min_documents))
            lines_by_template[
                leaf,
                *(
                    field
                    for field in enumerate(tokens)
                    if field_counts[leaf, *field] >= min_count
                ),
            ].add(line_key)
    dropped_keys = set()
    for (leaf, *_), line_keys in lines_by_template.items():
        doc_ids = {doc_id for doc_id, _ in line_keys}
        if len(doc_ids) >= get_min_support(leaf):
            dropped_keys |= {
                line_key
                for line_key in line_keys
                if len(doc_ids) >= config.min_documents or line_key[0] != min(doc_ids)
            }
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in dropped_keys
        )
        for doc_id, text in rows
    }


def test_replaces_variable_fields_with_wildcards(spark):
    assert sorted(
        map(tuple, find_recurring_templates(documents(spark, POSTS), TREE).collect())
    ) == [
        ("Page <*> of <*>", 8),
        ("Posted by <*> on <*> in the main forum", 8),
    ]


def test_variable_token_limit_scales_with_line_length(spark):
    def generate_line(seed: int, length: int, num_variables: int) -> str:
        tokens = generate_text(length + num_variables, length).split()
        for n, word in enumerate(generate_text(seed, num_variables).split()):
            tokens[2 + n * (length - 2) // num_variables] = word
        return " ".join(tokens)

    within_limit = [(20, 5), (20, 8), (60, 24), (500, 200)]
    over_limit = (20, 9)
    rows = [
        (
            n,
            "\n".join(
                generate_line(n, *shape) for shape in [*within_limit, over_limit]
            ),
        )
        for n in range(6)
    ]
    cleaned_rows = drop_recurring_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in cleaned_rows} == {
        n: generate_line(n, *over_limit) for n in range(6)
    }


def test_drops_only_lines_matching_recurring_templates(spark):
    long_text = "\n".join(generate_text(1_000 + n, 8) for n in range(5_000))
    unchanged_rows = [
        (20, None),
        (21, ""),
        (22, "\n \n"),
        (23, "again and again and again\n" * 5),
        (24, "Posted by nobody with nothing else in common here"),
        *[(25, "one row three times")] * 3,
        *((30 + n, f"{n} {n * n}") for n in range(5)),
    ]
    rows = [
        *POSTS,
        *unchanged_rows,
        (None, "Page 1 of 2"),
        (40, f"{long_text}\nPage 7 of 7"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "dropped", "n_dropped")
    cleaned_df = drop_recurring_lines(input_df, TREE)
    assert cleaned_df.columns == input_df.columns
    assert Counter(
        (row.doc_id, row.text, row.n_dropped, row.dropped)
        for row in cleaned_df.collect()
    ) == Counter(
        [
            *((n, f"{generate_text(n)}\r\n", 2, "mine") for n, _ in POSTS),
            *((*row, 0, "mine") for row in unchanged_rows),
            (None, "", 1, "mine"),
            (40, long_text, 1, "mine"),
        ]
    )


def test_keep_first_preserves_lines_in_lowest_doc_id(spark):
    cleaned_df = drop_recurring_lines(
        documents(spark, [(n, "copied text") for n in (4, 2, 9)]), TREE, keep_first=True
    )
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        2: "copied text",
        4: "",
        9: "",
    }


def test_deduplicates_long_lines_in_two_or_more_documents_keeping_first(spark):
    passage = generate_text(1, 77)
    sentence = generate_text(2, 8)
    short_line = generate_text(3, 7)
    boilerplate = generate_text(4, 30)
    rows = [
        (1, f"{passage} ada\n{sentence}\n{short_line}\n{boilerplate} ada"),
        (2, f"{passage} bo\n{sentence}\n{short_line}\n{boilerplate} ada"),
        *((n, f"{sentence}\n{short_line}\n{boilerplate} ada") for n in (3, 4)),
        (5, f"{boilerplate} bo"),
    ]
    input_df = documents(spark, rows)
    cleaned_texts = {
        row.doc_id: row.text for row in drop_recurring_lines(input_df).collect()
    }
    assert cleaned_texts == {
        1: f"{passage} ada\n{sentence}\n{short_line}",
        2: short_line,
        3: short_line,
        4: short_line,
        5: "",
    }
    assert dict(find_recurring_templates(input_df).collect()) == {
        f"{passage} <*>": 2,
        sentence: 4,
        f"{boilerplate} <*>": 5,
    }


def test_large_leaves_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_line() -> str:
        return " ".join(
            rng.choices("abcde78", [20, 3, 2, 2, 2, 1, 1], k=rng.randrange(12))
        )

    rows = [(n, "\n".join(generate_line() for _ in range(6))) for n in range(120)]
    cleaned_texts = {
        row.doc_id: row.text
        for row in drop_recurring_lines(documents(spark, rows), TREE).collect()
    }
    assert cleaned_texts == reference_remove_templates(rows, TREE) != dict(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_long_templates_do_not_shuffle_all_lines(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    shuffle_join_keys = []
    split_join = frames.skew.split_join
    monkeypatch.setattr(
        frames.skew,
        "split_join",
        lambda *args: shuffle_join_keys.append(args[2]) or split_join(*args),
    )
    rows = [(n, f"{generate_text(1, 500)} {name}") for n, name in enumerate(NAMES)]
    assert [
        row.text for row in drop_recurring_lines(documents(spark, rows)).collect()
    ] == [""] * len(rows)
    # Counting token support in oversized leaves always joins on field. No other join may shuffle.
    assert shuffle_join_keys == [["field"]]


def test_leaves_split_across_tasks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("starwake.llm.line_templates.MAX_LEAF_ITEMS", 30)
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices("abcd7", [12, 3, 2, 2, 1], k=rng.randrange(12)))
        for _ in range(500)
    ]
    rows = [(n, "\n".join(lines[n::100])) for n in range(100)]
    cleaned_texts = {
        row.doc_id: row.text
        for row in drop_recurring_lines(documents(spark, rows), TREE).collect()
    }
    assert cleaned_texts == reference_remove_templates(rows, TREE) != dict(rows)
