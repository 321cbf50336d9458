"""Secret detection using known formats and sliding-window Shannon entropy.

Each run of a character class is a candidate string. Character counts are updated incrementally as a window slides over
the run, so each step takes constant time regardless of window size. Windows that reach their class's entropy threshold
form a span, unless the candidate matches the allow-list. A run shorter than its class's window is scored as a single
window, against a threshold scaled to its length.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import comb, log2, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from starwake.llm.frames import null_to_empty, pack_columns, unpack_columns
from starwake.llm.spans import redact

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_ARROW_SPAN_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("by_rule", pa.bool_()),
        ]
    )
)
ENTROPY = "entropy"
# Number of characters before a candidate that are checked against the allow-list contexts.
_CONTEXT_CHARS = 24


@dataclass(frozen=True)
class SecretFormat:
    """A known kind of secret: a match of ``pattern`` whose ``value`` group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``characters`` whose entropy over a ``window`` is at least ``min_bits`` per character.

    Runs shorter than the window are scored as a whole if they have at least ``min_length`` characters.
    """

    name: str
    characters: str
    window: int
    min_bits: float
    min_length: int = 16

    @property
    def shortest(self) -> int:
        return min(self.min_length, self.window)


@dataclass(frozen=True)
class AllowList:
    """Candidates to ignore, matched by exact ``values``, regex ``patterns``, or immediately preceding ``contexts``."""

    values: frozenset[str] = frozenset()
    patterns: tuple[str, ...] = (
        # Words, and identifiers or paths made of words and short numbers.
        r"^(?:[-_/+]|(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)?+[0-9]{0,4}+(?:[-_/+]|$))++$",
        # UUIDs, integrity hashes, placeholders, and sequential letters or digits.
        r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"^sha(?:1|256|384|512)-",
        r"(?i)example|placeholder|changeme|redacted|x{6}",
        r"(?i)abcdefgh|01234567|12345678",
    )
    contexts: tuple[str, ...] = (
        r";base64,$",
        r"(?i)\b(?:commit|checksum|md5|sha-?(?:1|256|512))[\s:=]{1,3}$",
    )

    def allows(self, candidate: str, preceding_text: str) -> bool:
        return (
            candidate in self.values
            or any(re.search(pattern, candidate) for pattern in self.patterns)
            or any(re.search(context, preceding_text) for context in self.contexts)
        )


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretFormat("access", r"(?P<value>AKIA[A-Z0-9]+)", 18),
    SecretFormat("hex", r"(?P<value>[0-9a-f]{16,})", 16),
)
# About 95% of windows of random characters reach these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 32, 3.35),
    CharacterClass("base36", "0-9A-Z", 20, 3.55),
    CharacterClass("lower_base36", "0-9a-z", 20, 3.55),
    CharacterClass("base64", r"0-9A-Za-z+/_\-", 20, 3.75),
)


@dataclass(frozen=True)
class ScannerConfig:
    """Secret scanner settings. The allow-list suppresses only entropy findings; known formats are always reported."""

    formats: tuple[SecretFormat, ...] = SECRET_FORMATS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: AllowList = AllowList()

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return the secret spans in ``text``, sorted by start, then by format order with entropy findings last."""
        findings = [
            (secret_format.kind, *match.span(), True)
            for secret_format in self.formats
            for match in re.finditer(secret_format.pattern, text)
            if len(match["value"]) >= secret_format.min_length
        ]
        if entropy_spans := list(self._random_stretches(text)):
            covered = bytearray(len(text))
            for _, start, end, _ in findings:
                covered[start:end] = b"\1" * (end - start)
            findings += [
                (ENTROPY, start, end, False)
                for start, end in entropy_spans
                if covered.find(0, start, end) >= 0
            ]
        return sorted(findings, key=lambda span: span[1])

    def _random_stretches(self, text: str) -> Iterator[tuple[int, int]]:
        if not self.classes:
            return
        class_pattern = "|".join(f"[{group.characters}]" for group in self.classes)
        min_length = min(group.shortest for group in self.classes)
        for candidate in re.finditer(f"(?:{class_pattern}){{{min_length},}}", text):
            offset = candidate.start()
            if not self.allow_list.allows(
                candidate[0], text[max(0, offset - _CONTEXT_CHARS) : offset]
            ):
                intervals = sorted(
                    span
                    for group in self.classes
                    for span in _find_high_entropy_intervals(candidate[0], group)
                )
                yield from (
                    (offset + start, offset + end)
                    for start, end in _merge_intervals(intervals)
                )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over ``text``."""
    if len(text) < window_size:
        return
    n_log_n = [
        count * log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts = Counter(text[:window_size])
    total = sum(n_log_n[count] for count in counts.values())
    yield log2(window_size) - total / window_size
    for outgoing, incoming in zip(text, text[window_size:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            count = counts[character]
            total += n_log_n[count + delta] - n_log_n[count]
            counts[character] = count + delta
        yield log2(window_size) - total / window_size


def secret_spans(
    text: Column | str, scanner: ScannerConfig = ScannerConfig()
) -> Column:
    """Return the secret spans in ``text``. ``by_rule`` is true for known formats and false for entropy findings."""

    @arrow_udf(SPAN_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text.as_py().decode(errors="replace")) for text in texts],
            _ARROW_SPAN_TYPE,
        )

    return scan(null_to_empty(text).cast("binary"))


def find_secrets(
    documents: DataFrame,
    scanner: ScannerConfig = ScannerConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add the detected secret ``spans`` and the ``redacted`` text to each row. Requires no shuffle.

    Null and empty texts have no spans and are returned unchanged. Texts are scanned in linear time, without truncation.
    Rows are processed independently, so duplicates get identical results. Other columns pass through, including nulls,
    unless their names collide with an output column. Empty input produces empty output.
    """
    scanned = pack_columns(documents, spans=secret_spans(text_column, scanner))
    return unpack_columns(
        scanned,
        spans=col("spans"),
        redacted=redact(col("row")[text_column], col("spans")),
    )


def _find_high_entropy_intervals(
    candidate: str, group: CharacterClass
) -> Iterator[tuple[int, int]]:
    """Yield merged high-entropy windows, extending each interval to any run boundary less than one window away."""
    for run in re.finditer(f"[{group.characters}]{{{group.shortest},}}", candidate):
        if (length := len(run[0])) < group.window:
            # Skip digit-only runs: they can't reach a full window's threshold, but ids and timestamps could reach a scaled one.
            if not run[0].isdigit() and next(
                window_entropies(run[0], length)
            ) >= _scaled_entropy_threshold(group, length):
                yield run.span()
            continue
        entropies = enumerate(window_entropies(run[0], group.window), run.start())
        for start, end in _merge_intervals(
            (pos, pos + group.window)
            for pos, bits in entropies
            if bits >= group.min_bits
        ):
            yield (
                run.start() if start - run.start() < group.window else start,
                run.end() if run.end() - end < group.window else end,
            )


@cache
def _scaled_entropy_threshold(group: CharacterClass, length: int) -> float:
    """Return the threshold that random runs of ``length`` reach about as often as full windows reach ``min_bits``.

    Its margin below the expected entropy scales like the standard deviation, with the inverse square root of the length.
    """
    alphabet_size = _alphabet_size(group.characters)
    margin = _expected_entropy(alphabet_size, group.window) - group.min_bits
    return _expected_entropy(alphabet_size, length) - margin * sqrt(
        group.window / length
    )


@cache
def _alphabet_size(characters: str) -> int:
    return sum(
        1
        for _ in filter(
            re.compile(f"[{characters}]").match, map(chr, range(sys.maxunicode + 1))
        )
    )


def _expected_entropy(alphabet_size: int, length: int) -> float:
    """Return the expected entropy of ``length`` characters sampled uniformly from ``alphabet_size`` symbols."""
    p = 1 / alphabet_size
    binomial_pmf = {
        n: comb(length, n) * p**n * (1 - p) ** (length - n)
        for n in range(1, length + 1)
    }
    return alphabet_size * sum(
        probability * n / length * log2(length / n)
        for n, probability in binomial_pmf.items()
    )


def _merge_intervals(
    intervals: Iterator[tuple[int, int]] | list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
