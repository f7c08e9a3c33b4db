"""Vectorized text normalization and word tokenization."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from starmart.llm.arrays import (
    binary_column,
    byte_lengths,
    lengths_to_offsets,
    slice_by_size,
    sums,
)

SPACE = ord(" ")
# Text chunk size at which the working arrays fit in the CPU cache.
CACHE_SIZED_BYTES = 2**18


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated texts as code points. Each text has one leading space and one space after every word."""

    codes: np.ndarray
    offsets: np.ndarray

    def __str__(self) -> str:
        return str(self.codes.data, "utf-32-le")

    def has_letter(self) -> np.ndarray:
        """Return whether each text contains at least one letter."""
        return sums(_letter_mask().take(self.codes), self.offsets)


def normalize_texts(texts: pa.Array, keep_digits: bool = True) -> NormalizedTexts:
    """Normalize texts to lowercase words (runs of Unicode letters, marks and digits), treating null as empty."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    codes = _normalization_table(keep_digits).take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_word_char = codes != SPACE
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[offsets[:-1]] = True
    return NormalizedTexts(
        codes[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a non-empty text column into a flat array of normalized words and per-text offsets into it."""
    word_arrays, word_counts = [], []
    for chunk in slice_by_size(byte_lengths(texts), CACHE_SIZED_BYTES):
        normalized = normalize_texts(texts[chunk])
        data = np.frombuffer(str(normalized).encode(), np.uint8)
        is_space = data == SPACE
        lengths = np.diff(np.flatnonzero(is_space)) - 1
        word_arrays.append(
            binary_column(
                data[~is_space], lengths_to_offsets(lengths[lengths > 0]), pa.string()
            )
        )
        word_counts.append(
            sums(normalized.codes == SPACE, normalized.offsets, np.int32) - 1
        )
    return pa.concat_arrays(word_arrays), lengths_to_offsets(
        np.concatenate(word_counts)
    )


def split_on_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split bytes on ASCII whitespace and at each offset, returning the start and length of every word."""
    is_non_space = np.zeros(len(data) + 2, bool)
    is_non_space[1:-1] = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = is_non_space[1:] != is_non_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & is_non_space[1:])
    return starts, np.flatnonzero(is_boundary & is_non_space[:-1]) - starts


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@cache
def _normalization_table(keep_digits: bool) -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if keep_digits else _letter_mask().copy()
    )
    is_word_char[
        [
            ord(mark)
            for mark in regex.findall(
                r"\p{M}", str(codes.data, "utf-32-le", "surrogatepass")
            )
        ]
    ] = True
    uppercase_codes = np.flatnonzero(np.strings.istitle(characters))
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    codes[ord("ς")] = ord("σ")
    codes[~is_word_char] = SPACE
    return codes
