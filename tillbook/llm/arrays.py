"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin fingerprint of each sliding window of ``width`` uint64 values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of several ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return select(values, offsets, is_first[:-1])


def select(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by the boolean ``mask``, and the new offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array, viewing uint64 as int64 because Spark has no unsigned types."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, which must have no nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values as raw bytes, which Spark transfers much faster than lists."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(rows: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary column. Nulls become empty rows."""
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest id in its connected component, given undirected edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
