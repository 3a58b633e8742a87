"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix."""
    values, lengths = flatten(vectors)
    return values.astype(np.float64, copy=False).reshape(
        len(lengths), lengths.max(initial=0)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_lists(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def locate(sorted_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``ids`` in non-empty ``sorted_ids``; return a match mask and the matched indices."""
    positions = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    found = sorted_ids[positions] == ids
    return found, positions[found]


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
