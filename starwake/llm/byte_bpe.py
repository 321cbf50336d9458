"""Byte-level BPE encoding and decoding with a given vocabulary.

Long texts are split into overlapping chunks and pre-tokenized in parallel. A chunk may start inside a pre-token, so
its first boundaries can be wrong. Once it shares a boundary with the previous chunk, all its later boundaries match
those of the full text. Each chunk is encoded between these shared boundaries, and the results are concatenated.

A text that fits in one chunk is encoded whole, without a shuffle. A text with no shared boundary in some overlap,
for example inside a very long word, is also encoded whole. Token ids never depend on how a text was chunked.
"""

import os
import re
import sys
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    flatten,
    get,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from starwake.llm.arrays import flatten_lists, parts_to_list_array, lengths_to_offsets
from starwake.llm.frames import (
    document_key,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from starwake.operators import skew

# Pre-tokenizer pattern for the 50k byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern looks ahead fewer characters than this, so truncating a chunk can't affect boundaries further back.
LOOKAHEAD = 4
_PRETOKEN_CACHE_SIZE = 2**16
_CODE_POINTS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (which is also the merge rank), and the pre-tokenizer pattern.

    The pattern must match every character and must not use lookbehind.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN
    # Letters and digits that the pattern must treat as symbols, as a regex character class without the brackets.
    unassigned: str = ""

    @classmethod
    def read(
        cls, filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError(
                f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR."
            )
        fields = Path(directory, filename).read_bytes().split()
        tokens_by_rank = {
            int(rank): b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        tokens = tuple(
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        )
        return cls(tokens, unassigned=_find_tiktoken_unsupported_ranges())

    def splitter(self) -> Callable[..., list[str]]:
        """Return a function that splits text into pre-tokens, optionally starting at a given boundary."""
        split = regex.compile(self.pattern).findall
        if not self.unassigned:
            return split
        unassigned_re = regex.compile(f"[{self.unassigned}]")
        fast_path_re = re.compile(f"[^{self.unassigned[0]}-\U0010ffff]*")

        def split_unassigned_as_symbols(text: str, start: int = 0) -> list[str]:
            if fast_path_re.fullmatch(text) or not unassigned_re.search(text):
                return split(text, start)
            boundaries = accumulate(
                map(len, split(unassigned_re.sub("\ufffd", text), start)), initial=start
            )
            return [text[begin:end] for begin, end in pairwise(boundaries)]

        return split_unassigned_as_symbols

    def piece_encoder(self) -> Callable[[list[str]], np.ndarray]:
        """Return a function that encodes pre-tokens to ids, applying BPE to each separately with an LRU cache."""
        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        id_bytes = [rank.to_bytes(4, "little") for rank in range(len(self.tokens))]

        @lru_cache(_PRETOKEN_CACHE_SIZE)
        def encode_pretoken(pretoken: str) -> bytes:
            return b"".join(
                [id_bytes[rank] for rank in encoding.encode_ordinary(pretoken)]
            )

        return lambda pretokens: np.frombuffer(
            b"".join(map(encode_pretoken, pretokens)), "<i4"
        )

    def text_encoder(self) -> Callable[..., np.ndarray]:
        """Return a function that encodes UTF-8 bytes to ids, optionally between two boundaries in the decoded text."""
        split = self.splitter()
        encode_pretokens = self.piece_encoder()

        def encode_text(
            text: bytes, start: int = 0, end: int | None = None
        ) -> np.ndarray:
            pretokens = split(text.decode(errors="replace"), start)
            if end is not None:
                pretokens = pretokens[
                    : list(accumulate(map(len, pretokens), initial=start)).index(end)
                ]
            return encode_pretokens(pretokens)

        return encode_text


@cache
def _find_tiktoken_unsupported_ranges() -> str:
    """Return the letter and digit ranges recognized by ``regex`` but missing from tiktoken's older Unicode tables."""
    letter_or_digit = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=letter_or_digit, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = []
    for start in range(0, sys.maxunicode + 1, _CODE_POINTS_PER_BATCH):
        matched = "".join(
            regex.findall(
                letter_or_digit,
                "".join(map(chr, range(start, start + _CODE_POINTS_PER_BATCH))),
            )
        )
        unsupported += sorted(
            set(matched) - set(encoding.decode(encoding.encode_ordinary(matched)))
        )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported), lambda entry: ord(entry[1]) - entry[0]
        )
    )
    return "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``stride`` characters and extend ``overlap`` characters into the next chunk."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self):
        if not LOOKAHEAD < self.overlap <= self.stride:
            raise ValueError(
                f"The overlap must be above {LOOKAHEAD} and at most the stride."
            )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text into a ``token_ids`` column, without special tokens.

    Null and empty texts yield empty arrays. Only texts longer than a chunk are shuffled. Duplicate rows and rows with
    a null id are encoded normally. Other columns pass through, but an existing ``token_ids`` is replaced. Empty input
    yields empty output.
    """
    full_text_ids = _make_range_encoder(vocabulary)(
        "unstitched", lit(0), lit(None).cast("int")
    )
    packed_df = _with_stitched_ids(
        documents, vocabulary, chunking, id_column, text_column
    )
    return unpack_columns(packed_df, token_ids=coalesce("ids", full_text_ids))


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column with the round-tripped bytes.

    Equivalent to calling ``encode`` and then ``decode``, but uses one Python worker per task instead of two.
    """
    token_bytes = pa.array(vocabulary.tokens, pa.binary())

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def round_trip(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = None
        for texts, stitched_ids in batches:
            encoder = encoder or vocabulary.text_encoder()
            ids = pc.coalesce(
                stitched_ids,
                parts_to_list_array(
                    [encoder(text.as_py()) for text in texts], np.int32
                ),
            )
            yield pa.StructArray.from_arrays(
                [ids, _concat_token_bytes(ids, token_bytes)], ["ids", "decoded"]
            )

    packed_df = _with_stitched_ids(
        documents, vocabulary, chunking, id_column, text_column
    )
    round_trip_df = packed_df.select(
        "row", round_trip("unstitched", "ids").alias("both")
    )
    return unpack_columns(
        round_trip_df, token_ids=col("both.ids"), decoded=col("both.decoded")
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. Null and empty lists yield empty bytes; an unknown id raises an error."""
    token_bytes = pa.array(vocabulary.tokens, pa.binary())

    @arrow_udf("binary")
    def concatenate(id_lists: pa.Array) -> pa.Array:
        return _concat_token_bytes(id_lists, token_bytes)

    return concatenate(token_ids)


def _concat_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, lengths = flatten_lists(id_lists)
    _, token_offsets, data_buffer = token_bytes.take(ids).buffers()
    offsets = np.frombuffer(token_offsets, np.int32)[lengths_to_offsets(lengths)]
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), data_buffer]
    )


def _with_stitched_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return packed rows with either ``ids`` from chunked encoding or ``unstitched`` bytes to be encoded whole."""
    packed_df = pack_columns(documents, document=document_key(id_column, text_column))
    text = null_to_empty(col("row")[text_column])
    is_long = octet_length(text) > chunking.stride
    encoded_df = _encode_in_chunks(
        packed_df.filter(is_long).select("document", text.alias("text")),
        vocabulary,
        chunking,
    )
    joined_df = skew.split_join(
        packed_df.filter(is_long),
        encoded_df.hint("shuffle_merge"),
        ["document"],
        "left",
    )
    combined_df = packed_df.filter(~is_long).unionByName(
        joined_df, allowMissingColumns=True
    )
    return combined_df.withColumn(
        "unstitched", when(col("ids").isNull(), text).otherwise("").cast("binary")
    )


def _encode_in_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    """Return the ``ids`` of each ``document`` whose adjacent chunks all share a pre-token boundary."""
    chunks_df = _split_into_chunks(texts_df, chunking)
    ranges_df = chunks_df.join(
        _find_chunk_boundaries(chunks_df, vocabulary, chunking), ["document", "number"]
    )
    ids = _make_range_encoder(vocabulary)(col("chunk").cast("binary"), "start", "end")
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    encoded_df = ranges_df.select("document", "number", ids.alias("ids"))
    return encoded_df.groupBy("document").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )


def _split_into_chunks(texts_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split documents into numbered chunks and deduplicate them, which also distributes them across the cluster."""
    strides = col("strides")
    overlapping_chunks = transform(
        strides,
        lambda segment, i: concat(
            segment, substring(null_to_empty(get(strides, i + 1)), 1, chunking.overlap)
        ),
    )
    segments = regexp_extract_all("text", lit(f"(?s).{{1,{chunking.stride}}}+"), 0)
    chunks_df = texts_df.select("document", segments.alias("strides")).select(
        "document", posexplode(overlapping_chunks).alias("number", "chunk")
    )
    return chunks_df.dropDuplicates(["document", "number"])


def _find_chunk_boundaries(
    chunks_df: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    """Return the ``start`` and ``end`` to encode per chunk, for documents with a shared boundary in every overlap."""
    split = vocabulary.splitter()
    stride = chunking.stride
    overlap = chunking.overlap

    @arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        """Return the pre-token boundaries in each chunk's two overlaps, relative to the start of each overlap."""
        heads, tails = [], []
        for chunk in texts.to_pylist():
            offsets = lengths_to_offsets([len(pretoken) for pretoken in split(chunk)])
            stable_offsets = offsets[offsets <= stride + overlap - LOOKAHEAD]
            heads.append(stable_offsets[stable_offsets <= overlap])
            tails.append(stable_offsets[stable_offsets >= stride] - stride)
        return pa.StructArray.from_arrays(
            [parts_to_list_array(parts, np.int32) for parts in (heads, tails)],
            ["head", "tail"],
        )

    document_window = Window.partitionBy("document")
    ordered_window = document_window.orderBy("number")
    next_head = lead("boundaries.head").over(ordered_window)
    shared_boundary = array_min(array_intersect("boundaries.tail", "next_head"))
    return (
        chunks_df.select(
            "document", "number", find_overlap_boundaries("chunk").alias("boundaries")
        )
        .withColumn("next_head", next_head)
        .select(
            "document",
            "number",
            shared_boundary.alias("seam"),
            col("next_head").isNull().alias("is_last"),
        )
        .select(
            "document",
            "number",
            lag("seam", default=0).over(ordered_window).alias("start"),
            (col("seam") + stride).alias("end"),
            every(col("is_last") | col("seam").isNotNull())
            .over(document_window)
            .alias("stitched"),
        )
        .filter("stitched")
    )


def _make_range_encoder(vocabulary: Vocabulary) -> Callable[..., Column]:
    """Return a UDF that encodes text between two pre-token boundaries. A null end means the end of the text."""

    @arrow_udf("array<int>")
    def encode_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = None
        for texts, starts, ends in batches:
            encoder = encoder or vocabulary.text_encoder()
            ranges = zip(texts, starts.to_pylist(), ends.to_pylist())
            yield parts_to_list_array(
                [encoder(text.as_py(), start, end) for text, start, end in ranges],
                np.int32,
            )

    return encode_ranges
