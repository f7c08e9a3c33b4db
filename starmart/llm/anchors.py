"""Minimizer sampling: select a sparse set of suffixes from which every repeated window of a text can be found.

A *window* is any substring of the minimum repeat length, and a *lead* is a much shorter k-gram. The *anchor*
(minimizer) of a window is the position of its k-gram with the smallest hash. It depends only on the window's bytes,
so identical windows have their anchors at the same offset. Adjacent windows usually share an anchor, which gives
about two anchors per window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from starmart.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    mix,
    run_offsets,
    sliding_uint64_words,
)

_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays of each anchor's text index, position, k-gram hash and the byte range its windows cover."""

    text: np.ndarray
    place: np.ndarray
    lead_hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Anchors":
        return Anchors(*(values[index] for values in vars(self).values()))


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, lead: int
) -> Iterator[Anchors]:
    """Yield the anchors of concatenated texts in bounded batches. Each window belongs to exactly one entry."""
    pending = []
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _prefix_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1], lead
        )
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - lead + 1,
        )
        runs = run_offsets(minimizers)
        positions = (minimizers[runs[:-1]] & _POSITION_MASK).view(np.int64)
        text_indices = np.searchsorted(offsets, batch_start + positions, "right") - 1
        starts = np.maximum(batch_start + runs[:-1], offsets[text_indices])
        ends = np.minimum(
            batch_start + runs[1:] - 1 + window, offsets[text_indices + 1]
        )
        entries = np.stack(
            [
                text_indices,
                batch_start + positions,
                hashes[positions].view(np.int64),
                starts,
                ends,
            ]
        )
        pending.append(entries[:, ends - starts >= window])
        if sum(part.shape[1] for part in pending) >= _WINDOWS_PER_BATCH:
            yield Anchors(*np.concatenate(pending, axis=1))
            pending = []
    yield Anchors(
        *np.concatenate(
            [*pending, np.zeros((len(fields(Anchors)), 0), np.int64)], axis=1
        )
    )


def _prefix_hashes(data: np.ndarray, lead: int) -> np.ndarray:
    word_hashes = mix(sliding_uint64_words(data) & LOW_BYTE_MASKS[min(lead, 8)])
    count = len(data) - lead + 1
    hashes = word_hashes[max(lead - 8, 0) :][:count].copy()
    for offset in range(0, lead - 8, 8):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
