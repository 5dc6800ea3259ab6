"""NumPy helpers shared by the executor-side code of several operators."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def to_blob(array: np.ndarray) -> bytes:
    """Serialize an array to `.npy` bytes for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_blob(content: bytes) -> np.ndarray:
    """Deserialize an array written by `to_blob`."""
    return np.load(io.BytesIO(content))
