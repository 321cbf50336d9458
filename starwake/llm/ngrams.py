"""The hashed n-grams of texts, for code that runs inside tasks.

There are two families: 1- and 2-grams of lower-cased words, and 1- to 3-grams of word shapes. A shape keeps a word's
symbols, and says only where it has a capital, several capitals, other letters or digits. Shapes show shouting, symbol
noise and repetition in any language. Many texts are worked on at once, with no Python object per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starwake.llm.arrays import lengths_to_offsets

# Features are numbered from 0: those of words first, then those of shapes.
WORD_BITS, SHAPE_BITS = 20, 16
SHAPE_FEATURE_OFFSET = 2**WORD_BITS
NUM_FEATURES = SHAPE_FEATURE_OFFSET + 2**SHAPE_BITS

_CODE_UNITS_PER_BATCH = 2**17
# Text is read as UTF-16 code units. These four stand for classes, and every other unit is shifted above them.
_SPACE, _CAPITAL, _LETTER, _DIGIT = range(4)
_SHAPE_CODE_OFFSET = 4
_BASE = 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0x9E3779B97F4A7C15)


class NgramFeaturizer:
    def __init__(self):
        units = list(map(chr, range(2**16)))
        self._lowered = np.array(
            [ord(unit.lower()[0]) + _SHAPE_CODE_OFFSET for unit in units], np.uint32
        )
        self._shapes = np.array([_shape_code(unit) for unit in units], np.uint32)
        self._lowered[self._shapes == _SPACE] = _SPACE

    def features(self, texts: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
        """The sorted distinct features of each whole UTF-8 text."""
        step, size = [], 0
        for text in texts:
            step.append(
                np.frombuffer(
                    f"{text.as_py().decode(errors='replace')} ".encode("utf-16-le"),
                    "<u2",
                )
            )
            size += len(step[-1])
            if size >= _CODE_UNITS_PER_BATCH:
                yield from self._of_step(step)
                step, size = [], 0
        if step:
            yield from self._of_step(step)

    def _of_step(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        units = np.concatenate(texts)
        starts, words = _word_hashes(self._lowered.take(units))
        _, shapes = _word_hashes(_collapse_runs(self._shapes.take(units)))
        word_counts = np.diff(
            np.searchsorted(starts, lengths_to_offsets([len(text) for text in texts]))
        )
        owners = np.repeat(np.arange(len(texts)) * NUM_FEATURES, word_counts)
        # A word that repeats the one before has a shape of its own.
        shapes[1:] += ((words[1:] == words[:-1]) & (owners[1:] == owners[:-1])) * _MIX

        grams = [
            *_hash_ngrams(words, owners, 2, WORD_BITS),
            *_hash_ngrams(shapes, owners + SHAPE_FEATURE_OFFSET, 3, SHAPE_BITS),
        ]
        keys = np.sort(np.concatenate(grams))
        distinct = keys[np.diff(keys, prepend=-1) > 0]
        parts = np.split(
            distinct, np.searchsorted(distinct, np.arange(1, len(texts)) * NUM_FEATURES)
        )
        return [
            (part - index * NUM_FEATURES).astype(np.int32)
            for index, part in enumerate(parts)
        ]


def _shape_code(unit: str) -> int:
    if unit in " \t\n\v\f\r":
        return _SPACE
    if unit.isalpha():
        return _CAPITAL if unit.isupper() else _LETTER
    return _DIGIT if unit.isnumeric() else ord(unit) + _SHAPE_CODE_OFFSET


def _collapse_runs(shapes: np.ndarray) -> np.ndarray:
    """Shorten each run of letters or digits to one, and each run of capitals to at most two."""
    repeats = np.concatenate([[False], shapes[1:] == shapes[:-1]])
    surplus = (
        repeats
        & (shapes < _SHAPE_CODE_OFFSET)
        & ((shapes != _CAPITAL) | np.roll(repeats, 1))
    )
    return shapes[~surplus]


def _word_hashes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its polynomial hash modulo 2**64."""
    starts = np.flatnonzero(np.diff(units != _SPACE, prepend=False))[::2]
    powers, inverses = (
        np.full(len(units), base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    return starts, np.add.reduceat(units * powers, starts) * inverses[starts]


def _hash_ngrams(
    hashes: np.ndarray, owners: np.ndarray, longest: int, bits: int
) -> Iterator[np.ndarray]:
    """For each length, the n-grams that lie within one text, each as a number of ``bits`` added to its ``owners``."""
    grams = np.zeros(len(hashes) + 1, np.uint64)
    for extra in range(longest):
        grams = (grams[:-1] + hashes[extra:]) * _MIX
        own = owners[extra:]
        yield (own + (grams >> np.uint64(64 - bits)).view(np.int64))[
            own == owners[: len(own)]
        ]
