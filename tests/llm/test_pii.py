"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from starwake.llm import boosting
from starwake.llm.pii import PiiModel, find_min_cost_threshold, find_pii, fit_pii_model
from starwake.llm.pii_examples import generate_example_sentences
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans: list, by_rule: bool = False) -> list[tuple]:
    return [
        (span.kind, span.start, span.end)
        for span in spans
        if not by_rule or span.by_rule
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return fit_pii_model(generate_example_sentences(spark))


def test_rule_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    parts = [*"a@.+- (😀\n_", "0", "00255", "256", "17", "0000"]
    parts += ["1.2.3.4", "x@y.z", "4111111111111111", "+1 555 010 9999"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(600)]
    rows += [
        (600, None),
        (601, "a@b.c_d@e.f"),
        (None, "1.1.1.1"),
        (5, "other text, same id 2.2.2.2"),
        rows[7],
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "spans")
    result_df = find_pii(input_df, model)
    assert result_df.columns == [*input_df.columns, "redacted"]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    results = result_df.collect()
    assert len(results) == len(rows) and {
        span.kind for row in results for span in row.spans
    } == set(RULES)
    assert [listed(row.spans, by_rule=True) for row in results] == [
        plain_spans(row.text) for row in results
    ]


def test_model_redacts_pii_missed_by_rules_without_false_positives(spark, model):
    redactions = {
        "Ring (415) 555-0134 after six.": "Ring [PHONE] after six.",
        "Please call 555-0134 soon": "Please call [PHONE] soon",
        "mail kim [at] example [dot] org now": "mail [EMAIL] now",
        "An jürgen@müller.de schreiben": "An [EMAIL] schreiben",
        "card 4111 1111 1111 1111 12/29": "card [CARD] 12/29",
        "ba 4944339490429606 ce": "ba [CARD] ce",
        "from 2001:db8:85a3::8a2e:370 and 10[.]0[.]0[.]7": "from [IP] and [IP]",
        "😀 kim@example.org, +1 (415) 555-0134": "😀 [EMAIL], [PHONE]",
        generate_text(1, 30_000) + " 10.0.0.1": generate_text(1, 30_000) + " [IP]",
    }
    non_pii = [
        None,
        "",
        generate_text(2),
        "Built on 2024-03-15 at 12:30:45",
        "Your order 4944339490429606 is here",
    ]
    non_pii += [
        "pi is 3.1415926535",
        "about 12 345 678 people",
        "see us at example.com",
        "from 1914-1918",
    ]
    non_pii += ["a" * 200_000 + "@", "7" * 200_000, "1 " * 50_000, "999.1.1.1.1"]
    expected = {**{text: text for text in non_pii}, **redactions}
    results = find_pii(documents(spark, enumerate(expected)), model).collect()
    assert {row.text: row.redacted for row in results} == expected


def test_accuracy_on_held_out_sentences(spark, model):
    sentences_df = generate_example_sentences(
        spark, per_combination=1, seed=7
    ).withColumnRenamed("spans", "truth")
    results = find_pii(sentences_df, model, id_column="text").collect()
    assert np.mean([listed(row.spans) == listed(row.truth) for row in results]) > 0.93


def test_empty_input_returns_no_rows(spark, model):
    assert find_pii(documents(spark, []), model).count() == 0


def test_boosted_trees_learn_feature_interaction_and_predict_in_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (500, 2))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features, ["a", "b"], labels.astype(float))
    predictions_df = spark.createDataFrame(features.tolist(), "a int, b int").select(
        boosting.predict_margin(trees) > 0
    )
    assert [row[0] for row in predictions_df.collect()] == labels.tolist()


def test_higher_false_negative_cost_lowers_threshold():
    probabilities = np.array([0.205, 0.305, 0.405, 0.9])
    labels = np.array([1, 0, 0, 1])
    assert find_min_cost_threshold(probabilities, labels, miss_cost=1) == 0.5
    assert find_min_cost_threshold(probabilities, labels, miss_cost=3) == 0.2
