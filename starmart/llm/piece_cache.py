"""Cache the token ids of short text pieces so that a task encodes each distinct piece roughly once."""

from collections.abc import Callable

import numpy as np

from starmart.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    mix,
    lengths_to_offsets,
    concat_ranges,
    sliding_uint64_words,
)

# Returns the concatenated token ids of the given pieces and the token count of each piece.
PieceEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# A key is three 64-bit words: the piece's bytes, with its length in the last byte. Longer pieces always miss the cache.
_KEY_WORDS, _KEY_BYTES = 3, 23
_SLOTS_PER_ENTRY, _IDS_PER_ENTRY = 4, 6


class PieceCache:
    """Hash table of token ids with vectorized lookups. Keys are compared in full, so results are exact.

    The cache is cleared when it reaches `capacity` pieces, which must be a power of two. Each takes about 70 bytes.
    The encoder is passed on every call because storing it would create a reference cycle between the cache and its
    owner, keeping both alive in the worker after the job ends.
    """

    def __init__(self, capacity: int = 2**21):
        self._capacity = capacity
        self._slot_shift = np.uint64(65 - (capacity * _SLOTS_PER_ENTRY).bit_length())
        self._clear()

    def encode(
        self,
        encoder: PieceEncoder,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte slices, returning the concatenated token ids and each slice's offsets into them."""
        words = sliding_uint64_words(data)
        batch_size = self._capacity // 32
        token_ids = [np.zeros(0, np.int32)]
        token_counts = [np.zeros(0, np.int64)]
        for i in range(0, len(starts), batch_size):
            entries = self._entries(
                encoder,
                data,
                words,
                starts[i : i + batch_size],
                lengths[i : i + batch_size],
            )
            token_starts = self._offsets.take(entries)
            token_counts.append(self._offsets.take(entries + 1) - token_starts)
            token_ids.append(
                self._ids.take(concat_ranges(token_starts, token_counts[-1]))
            )
        return np.concatenate(token_ids), lengths_to_offsets(
            np.concatenate(token_counts)
        )

    def _clear(self) -> None:
        # Empty slots point to sentinel entry 0, whose zero-length key never matches a piece.
        self._slots = np.zeros(self._capacity * _SLOTS_PER_ENTRY, np.int32)
        self._keys = np.zeros((self._capacity, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros(self._capacity + 1, np.int64)
        self._ids = np.zeros(self._capacity * _IDS_PER_ENTRY, np.int32)
        self._size = 1

    def _entries(
        self,
        encoder: PieceEncoder,
        data: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        if (
            self._size + len(starts) > self._capacity
            or self._offsets[self._size] > self._capacity * _IDS_PER_ENTRY
        ):
            self._clear()
        key_words = [
            words[np.minimum(starts + byte_offset, len(data))]
            & LOW_BYTE_MASKS.take(lengths - byte_offset, mode="clip")
            for byte_offset in range(0, _KEY_BYTES, 8)
        ]
        key_words[-1] |= lengths.astype(np.uint64) << np.uint64(56)
        hashes = mix(
            (key_words[2] * ODD_MULTIPLIER + key_words[1]) * ODD_MULTIPLIER
            + key_words[0]
        )
        slots = (hashes >> self._slot_shift).view(np.int64)
        entries = self._slots.take(slots).astype(np.int64)
        misses = lengths > _KEY_BYTES
        for key_word, cached_word in zip(key_words, self._keys.take(entries, axis=0).T):
            misses |= key_word != cached_word
        misses = np.flatnonzero(misses)
        if len(misses):
            entries[misses] = self._add(encoder, data, starts[misses], lengths[misses])
            misses = misses[lengths[misses] <= _KEY_BYTES]
            self._keys[entries[misses]] = np.column_stack(
                [word[misses] for word in key_words]
            )
            self._slots[slots[misses]] = entries[misses]
        return entries

    def _add(
        self,
        encoder: PieceEncoder,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> list[int]:
        view, entry_by_piece = data.data, {}
        entries = [
            entry_by_piece.setdefault(
                view[start:end].tobytes(), self._size + len(entry_by_piece)
            )
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        token_ids, token_counts = encoder(list(entry_by_piece))
        write_offset = self._offsets[self._size]
        if write_offset + len(token_ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[:write_offset], token_ids])
        else:
            self._ids[write_offset : write_offset + len(token_ids)] = token_ids
        self._offsets[self._size : self._size + len(entry_by_piece) + 1] = (
            write_offset + lengths_to_offsets(token_counts)
        )
        self._size += len(entry_by_piece)
        return entries
