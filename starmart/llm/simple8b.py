"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers into each 64-bit word as their bit widths allow.

The top four bits of a word are a selector that describes its 60-bit payload:

    0        one value repeated RUN_LENGTH times, such as padding
    1        an escape: half of a value wider than 60 bits; bit 32 marks the high half, which follows the low half
    2 to 15  LAYOUTS[selector] values of equal width, the first in the lowest bits

Words never span blocks, so each block can be decoded independently. Encoding and decoding are vectorized per selector.
"""

import numpy as np

from starmart.llm.arrays import lengths_to_offsets

RUN, ESCAPE = 0, 1
RUN_LENGTH = 120
# Number of values per word, keyed by selector.
LAYOUTS = dict(enumerate((60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1), start=2))

_PAYLOAD_BITS = 60
_HIGH_HALF = np.uint64(2**32)
_HALF_MASK = np.uint64(2**32 - 1)
_VALUES_PER_SELECTOR = np.array([RUN_LENGTH, 1, *LAYOUTS.values()])
# Number of values that fit in one word, indexed by bit width.
_CAPACITY_BY_WIDTH = np.array(
    [_PAYLOAD_BITS // max(width, 1) for width in range(66)], np.uint8
)


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode arbitrary 64-bit integers, returning the words and the word offsets of blocks of `block_size` values."""
    values = values.astype(np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values, block_size)
    starts = _word_starts(
        _VALUES_PER_SELECTOR.astype(np.uint8).take(best_selectors), block_size
    )
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(_PAYLOAD_BITS)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = (
            values[value_starts] & _HALF_MASK
            if selector == ESCAPE
            else values[value_starts]
        )
        for slot in range(1, LAYOUTS.get(selector, 1)):
            payload |= values[value_starts + slot] << np.uint64(
                slot * (_PAYLOAD_BITS // LAYOUTS[selector])
            )
        words[word_indices] |= payload

    escape_indices = np.flatnonzero(selectors == ESCAPE)
    high_halves = (
        np.uint64(ESCAPE << _PAYLOAD_BITS)
        | _HIGH_HALF
        | values[starts[escape_indices]] >> np.uint64(32)
    )
    offsets = np.searchsorted(
        starts, np.append(np.arange(0, len(values), block_size), len(values))
    )
    return np.insert(words, escape_indices + 1, high_halves), offsets + np.searchsorted(
        escape_indices, offsets
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any number of complete blocks into integers."""
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    is_high_half = (selectors == ESCAPE) & (words & _HIGH_HALF > 0)
    offsets = lengths_to_offsets(_VALUES_PER_SELECTOR.take(selectors) - is_high_half)
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero((selectors == selector) & ~is_high_half)
        value_starts = offsets[word_indices]
        payload = words[word_indices] & np.uint64(2**_PAYLOAD_BITS - 1)
        width = _PAYLOAD_BITS // LAYOUTS.get(selector, 1)
        for slot in range(_VALUES_PER_SELECTOR[selector]):
            shift = 0 if selector == RUN else slot * width
            values[value_starts + slot] = payload >> np.uint64(shift) & np.uint64(
                2**width - 1
            )
    values[offsets[:-1][is_high_half] - 1] |= words[is_high_half] << np.uint64(32)
    return values.view(np.int64)


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    size = len(values)
    remaining_in_block = np.resize(
        np.minimum(np.arange(block_size, 0, -1), 255).astype(np.uint8), size
    )
    capacity = np.pad(
        _CAPACITY_BY_WIDTH.take(np.frexp(values.astype(np.float64))[1]), (0, RUN_LENGTH)
    )
    selectors = np.full(size, 16, np.uint8)
    window_size = 1
    # If a layout fits, so do all with fewer values. `capacity` is updated to a rolling minimum over growing windows.
    for count in reversed(LAYOUTS.values()):
        capacity[:size] = np.minimum(
            capacity[:size], capacity[count - window_size :][:size]
        )
        window_size = count
        selectors -= np.minimum(capacity[:size], remaining_in_block) >= count

    run_ids = np.cumsum(values != np.roll(values, 1), dtype=np.int32)
    run_starts = np.flatnonzero(
        run_ids[RUN_LENGTH - 1 :] == run_ids[: max(size - RUN_LENGTH + 1, 0)]
    )
    needs_escape = selectors == 16
    selectors[run_starts[remaining_in_block[run_starts] >= RUN_LENGTH]] = RUN
    selectors[needs_escape] = ESCAPE
    return selectors


def _word_starts(steps: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of each word's first value, advancing through all blocks in lockstep."""
    is_word_start = np.zeros(len(steps) + 1, bool)
    positions = np.arange(0, len(steps), block_size)
    block_ends = np.minimum(positions + block_size, len(steps))
    while (positions < block_ends).any():
        is_word_start[positions] = True
        positions = np.minimum(
            positions + steps.take(positions, mode="clip"), block_ends
        )
    return np.flatnonzero(is_word_start[:-1])
