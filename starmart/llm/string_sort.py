"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) and longest common prefixes for short byte strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as matrix rows, zero-padded to a whole number of 64-bit words."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Strings":
        """Build from slices of a byte array."""
        width = lengths.max(initial=0) // 8 * 8 + 8
        rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        rows *= _length_mask(lengths, width)
        return cls(rows, lengths)

    @classmethod
    def of_column(cls, column: pa.Array) -> "Strings":
        """Build from an Arrow binary column."""
        data, offsets = flatten_bytes(column)
        return cls.cut(data, offsets[:-1], np.diff(offsets))

    def __getitem__(self, indices: np.ndarray) -> "Strings":
        return Strings(self.rows[indices], self.lengths[indices])

    def column(self) -> pa.Array:
        """Convert to an Arrow binary column."""
        return binary_column(
            self.rows[_length_mask(self.lengths, self.rows.shape[1])],
            lengths_to_offsets(self.lengths),
        )

    def shared_with_previous(self) -> np.ndarray:
        """Return the byte length of the longest common prefix (LCP) of each string and its predecessor."""
        words = self.rows.view("<u8")
        diffs = words[1:] ^ words[:-1]
        diffs[:, -1] |= np.uint64(2**63)
        word_indices = (diffs != 0).argmax(axis=1)
        first_diffs = diffs[np.arange(len(word_indices)), word_indices]
        lcp_lengths = (
            8 * word_indices
            + np.bitwise_count((first_diffs - np.uint64(1)) & ~first_diffs) // 8
        )
        return np.append(
            0, np.minimum(lcp_lengths, np.minimum(self.lengths[1:], self.lengths[:-1]))
        )[: len(words)]


def multikey_quicksort(strings: Strings) -> np.ndarray:
    """Return the indices that sort the strings lexicographically.

    Each range of strings with a common prefix is three-way partitioned around a pivot on the next eight bytes. Only
    the equal partition advances to the following eight bytes. All unsorted ranges are partitioned in the same pass.
    """
    # Use the length as the final key to distinguish strings that differ only by trailing zero bytes.
    keys = np.column_stack(
        [strings.rows.view(">u8").astype(np.uint64), strings.lengths.astype(np.uint64)]
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        row_indices = order[positions]
        key = keys.take(row_indices * keys.shape[1] + depths[range_ids])
        pivot = key[
            lengths_to_offsets(sizes)[:-1]
            + (rng.random(len(sizes)) * sizes).astype(np.int64)
        ][range_ids]
        partition_ids = 3 * range_ids + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            row_indices[permutation],
            partition_ids[permutation],
        )
        bounds = run_offsets(partition_ids)
        parent_ranges, pivot_sides = np.divmod(partition_ids[bounds[:-1]], 3)
        starts = positions[bounds[:-1]]
        sizes = np.diff(bounds)
        depths = depths[parent_ranges] + (pivot_sides == 1)
    return order


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool)[lengths]
