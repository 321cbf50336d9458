"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. A null list has length 0."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths).astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def parts_to_list_array(parts: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per array in ``parts``."""
    values = np.concatenate([np.empty(0, dtype), *parts]).astype(dtype, copy=False)
    return to_list_array(values, [len(part) for part in parts])


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to ``width``."""
    values, lengths = flatten_lists(lists)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width).astype(dtype)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
