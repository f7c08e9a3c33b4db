import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import (
    flatten_bytes,
    hash_slices,
    compress_ints,
    rebatch_by_bytes,
    sums,
    decompress_ints,
)
from starmart.llm.piece_cache import PieceCache
from starmart.llm.text import normalize_texts, split_on_whitespace, words
from tests.llm.support import random_words, plain_words

quick_settings = settings(deadline=None, database=None, derandomize=True)


@quick_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_integer_compression_round_trips(values):
    assert decompress_ints(compress_ints(np.array(values, np.int64))).tolist() == values


def test_empty_sequences_sum_to_zero():
    assert sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_rebatch_merges_and_splits_by_text_size():
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in (["aa"], [], [None, "b" * 9, "c"])
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(batches, limit=5, row_bytes=1)
    ]
    assert rebatched == [["aa", None], ["b" * 9], ["c"]]


@quick_settings
@given(st.lists(st.text("ab\0", max_size=20), min_size=1))
def test_slice_hashes_match_iff_slices_are_equal(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    hashes = hash_slices(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))


@quick_settings
@given(st.lists(st.none() | st.text("aBé ß7,\n\0字"), min_size=1))
def test_words_returns_lowercase_alphanumeric_tokens(texts):
    tokens, offsets = words(pa.array(texts, pa.string()))
    assert [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_words, texts))


def test_combining_marks_are_preserved_but_not_counted_as_letters():
    normalized = normalize_texts(pa.array(["हिन्दी!", "́ 12"]))
    assert str(normalized) == " हिन्दी  ́ 12 "
    assert normalized.has_letter().tolist() == [True, False]


@quick_settings
@given(st.lists(st.text("a \x1f \t\n\x0b\x0c\r")))
def test_splits_only_on_ascii_whitespace(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    tokens = [
        data[start : start + length].tobytes()
        for start, length in zip(*split_on_whitespace(data, offsets))
    ]
    assert tokens == [word for text in texts for word in text.encode().split()]


def test_piece_cache_encodes_correctly_over_capacity(rng):
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces)
        return np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32), np.array(
            list(map(len, pieces))
        )

    cache = PieceCache(capacity=256)
    edge_case_pieces = [
        "a",
        "a\0",
        "x" * 22 + "1",
        "x" * 22 + "2",
        "x" * 23 + "1",
        "x" * 23 + "2",
        "y" * 5_000,
    ]
    pieces = rng.choices(["the", "of"], k=3_000) + rng.choices(
        random_words(rng, 600) + edge_case_pieces * 5, k=3_000
    )
    data, offsets = flatten_bytes(pa.array(pieces))
    ids, id_offsets = cache.encode(
        encode_as_bytes, data, offsets[:-1], np.diff(offsets)
    )
    assert np.array_equal(ids, data) and np.array_equal(id_offsets, offsets)
    assert cache_misses.count(b"the") == 1
