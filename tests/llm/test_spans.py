import random

from pyspark.sql.functions import col, expr, lit, repeat

from starwake.llm.spans import redact

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def reference_redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    redacted, offset = "", 0
    for kind, start, end in spans:
        if start >= offset:
            redacted += f"{text[offset:start]}[{kind.upper()}]"
        offset = max(offset, end)
    return redacted + text[offset:]


def test_redaction_counts_code_points_and_merges_overlaps(spark):
    spans = expr("array(('a', 1, 4), ('b', 2, 5), ('c', 6, 7))").cast(SPANS_TYPE)
    assert (
        spark.range(1).select(redact(lit("😀1234 x!"), spans)).first()[0]
        == "😀[A] [C]!"
    )


def test_nested_and_adjacent_spans_match_brute_force(spark):
    rng = random.Random(0)
    rows = [("", []), (None, [])]
    for _ in range(300):
        text, step = "".join(rng.choices("ab é😀\n\r", k=2_048)), rng.choice([1, 128])
        starts = sorted(rng.choices(range(0, len(text), step), k=rng.randrange(8)))
        ends = [
            min(start + rng.randrange(step, 700, step), len(text)) for start in starts
        ]
        rows.append((text, list(zip("stuvwxyz", starts, ends))))
    df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}").coalesce(2)
    for text, spans, redacted in df.select(
        "*", redact(col("text"), col("spans"))
    ).collect():
        assert redacted == (text and reference_redact(text, spans))


def test_redacts_long_text_with_many_spans(spark):
    count = 200_000
    spans = expr(
        f"transform(sequence(0, {count - 1}), n -> ('a', 10 * n + 2, 10 * n + 9))"
    ).cast(SPANS_TYPE)
    df = spark.range(1).select(
        repeat(lit("é 1234567,"), count).alias("text"), spans.alias("spans")
    )
    assert df.select(redact(col("text"), col("spans"))).first()[0] == "é [A]," * count
