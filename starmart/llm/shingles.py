"""Vectorized word shingling and one-permutation MinHash signatures for batches of texts."""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_bytes,
    hash_slices,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from starmart.llm.text import split_on_whitespace


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with too few words forms one shingle.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths = split_on_whitespace(data, offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that shingles never cross into the next one.
    padded_offsets = lengths_to_offsets(word_counts + words_per_shingle)
    word_hashes = np.zeros(padded_offsets[-1] + words_per_shingle, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_slices(
        data, starts, lengths
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(words_per_shingle):
        hashes = mix(hashes + word_hashes[i : i + padded_offsets[-1]])
    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    shingle_offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(shingle_offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = run_offsets(hashes, parent_indices(shingle_offsets))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, shingle_offsets)


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return MinHash signatures with shape (sets, bins). An empty set's signature is all zeros.

    Two sets collide in a bin with probability equal to their Jaccard similarity. The hash range is split into bins,
    each keeping its minimum value. With optimal densification (Shrivastava, ICML 2017), an empty bin probes the
    others in its own random order, which is the same for every set, and copies the first non-empty one.
    """
    bin_indices = parent_indices(offsets) * bins + (
        (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    ).view(np.int64)
    min_indices = run_offsets(bin_indices)[:-1]
    signatures = np.zeros((len(offsets) - 1) * bins, np.uint64)
    is_filled = np.repeat(np.diff(offsets) == 0, bins)
    signatures[bin_indices[min_indices]], is_filled[bin_indices[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_indices = np.flatnonzero(~is_filled)
    empty_bins = empty_indices % bins
    for steps in _probe_steps(bins):
        if not len(empty_indices):
            break
        probe_indices = empty_indices + steps[empty_bins]
        is_hit = is_filled[probe_indices]
        signatures[empty_indices[is_hit]] = signatures[probe_indices[is_hit]]
        empty_indices = empty_indices[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures.reshape(-1, bins)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return LSH keys with shape (sets, bands), each a hash of the band's index and bin values."""
    keys = np.arange(bands, dtype=np.uint64) * ODD_MULTIPLIER
    for values in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = mix(keys + values)
    return keys


@cache
def _probe_steps(bins: int) -> np.ndarray:
    """Return the relative offset that each bin probes on each attempt, with shape (attempts, bins)."""
    random_keys = mix(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * ODD_MULTIPLIER
    ).reshape(bins, bins)
    return np.argsort(random_keys, axis=0) - np.arange(bins)
