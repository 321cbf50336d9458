import random
import sys
from collections import Counter

import pytest
import tiktoken

from starwake.llm import byte_bpe
from starwake.llm.byte_bpe import ChunkingConfig, Vocabulary
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="module")
def whole_text_encoder(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "whole", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(stride=17, overlap=13)]
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, whole_text_encoder, chunking
):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "'",
        "'ll",
        "'s",
        "re",
        "the",
        "é",
        "😀",
        "语",
        "42",
        "!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(300)]
    texts += [
        None,
        "",
        "x" * 100,
        " " * 100 + "a",
        "ab " * 17,
        "é" * 17,
        generate_text(1, chunking.stride // 2),
    ]
    rows = [*enumerate(texts), (0, texts[1]), (None, texts[-1]), (None, texts[-1])]
    input_df = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded_df = byte_bpe.encode(input_df, vocabulary, chunking)
    assert encoded_df.columns == input_df.columns
    results = encoded_df.select(
        "doc_id", "text", "token_ids", byte_bpe.decode("token_ids", vocabulary)
    ).collect()
    assert Counter(row[:2] for row in results) == Counter(rows)
    for _, text, token_ids, decoded in results:
        assert (token_ids, decoded) == (
            whole_text_encoder.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    round_trip_df = byte_bpe.encode_and_decode(input_df, vocabulary, chunking).select(
        "doc_id", "text", "token_ids", "decoded"
    )
    assert Counter(repr(tuple(row)) for row in round_trip_df.collect()) == Counter(
        repr(tuple(row)) for row in results
    )


def test_chunked_encoding_merges_prose_and_skips_oversized_word(
    spark, vocabulary, whole_text_encoder
):
    texts_df = spark.createDataFrame(
        [(1, generate_text(1, 500)), (2, "x" * 500)], "document int, text string"
    )
    encoded_df = byte_bpe._encode_in_chunks(
        texts_df, vocabulary, ChunkingConfig(stride=50, overlap=20)
    )
    assert dict(encoded_df.collect()) == {
        1: whole_text_encoder.encode_ordinary(generate_text(1, 500))
    }


def test_pretokenization_matches_tiktoken_across_code_points(
    vocabulary, whole_text_encoder
):
    split = vocabulary.splitter()
    encode_pieces = vocabulary.piece_encoder()
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 5)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter, digit or whitespace.
    for start in range(0, len(characters), 2_000):
        text = "'s".join(characters[start : start + 2_000])
        assert encode_pieces(
            split(text)
        ).tolist() == whole_text_encoder.encode_ordinary(text), hex(start)


@pytest.mark.parametrize("operator", [byte_bpe.encode, byte_bpe.encode_and_decode])
def test_empty_input_returns_no_rows(spark, vocabulary, operator):
    assert operator(documents(spark, []), vocabulary).collect() == []
