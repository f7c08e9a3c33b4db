"""NumPy and Arrow helpers for ragged arrays: concatenated sequences delimited by offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all `keys` are constant. The arrays must have equal length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty one."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or zero for null."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most `limit` bytes of `text`, to bound a task's working memory.

    Each row adds `row_bytes` of overhead, so that a batch of empty texts is bounded too.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        *full_slices, last_slice = slice_by_size(
            byte_lengths(batch["text"]) + row_bytes, limit
        )
        yield from (batch[row_slice] for row_slice in full_slices)
        pending = batch[last_slice]
    if pending is not None:
        yield pending


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a column from a buffer and offsets. Inverse of `flatten_bytes`, for elements of any width."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_column(values, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the offsets into a list column's flattened values, treating nulls as empty."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset from 0 to `len(data)`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice."""
    word_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, word_counts) << 3
    remaining_bytes = np.repeat(lengths, word_counts) - byte_offsets
    words = (
        sliding_uint64_words(data)[np.repeat(starts, word_counts) + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return sums(
        mix(mix(words) + remaining_bytes.astype(np.uint64) * ODD_MULTIPLIER),
        lengths_to_offsets(word_counts),
    )


def hash_values(column: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string or binary value."""
    data, offsets = flatten_bytes(column)
    return hash_slices(data, offsets[:-1], np.diff(offsets)).view(np.int64)


def compress_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them for a shuffle or storage."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8", order="C").reshape(-1, 1).view(np.uint8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of `compress_ints` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for index, plane in enumerate(planes):
        value_bytes[:, index] = plane
    return value_bytes.view("<i8").ravel()
