"""Moving between Arrow batches and flat numpy arrays inside tasks.

Ragged data is flat ``values`` and ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of the given ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat value, the row that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours in ``values``."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Ragged data as an Arrow list column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text or binary column. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of ``to_bytes``; the data is not copied."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def row_ranges(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose ``sizes`` add up to about ``budget``. A row is never cut."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``budget`` bytes of ``column``, which bounds working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in row_ranges(sizes, budget):
            yield batch[rows]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
