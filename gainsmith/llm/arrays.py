"""NumPy and Arrow helpers for processing record batches within tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to uniform 64-bit values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map uniform 64-bit hashes onto ``range(size)``, preserving their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``, giving 0 if empty. The last offset must be ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slice_by_text_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of at most ``max_bytes`` plus one text, to bound task memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // max_bytes))
    ]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"], max_bytes):
            yield batch[row_slice]
