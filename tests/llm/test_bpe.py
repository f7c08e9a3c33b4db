import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.bpe import BytePairCodec, Vocabulary, tokenize
from tests.llm.support import create_df, sorted_rows, random_text

EDGE_CASE_FRAGMENTS = [
    *"astremvld'  \n\t  \x1f\x85.é字😀1²<|",
    "<|endoftext|>",
    "'ll",
    "'re",
    " the",
    "\0",
]
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=600
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@thorough_settings
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text or "" for text in texts]


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 23),
        *range(0xE000, sys.maxunicode, 97),
    ]
    # Whether "'s" remains a single piece reveals the character class of the preceding code point.
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


@thorough_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=8))
def test_decode_matches_reference(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_very_long_piece_is_merged_without_rescanning(vocabulary, library):
    text = "ab" * 100_000 + "a" * 50_001
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(queries.tokenizer_path(queries.WORD_TOKENIZER))


def test_tokenize_handles_edge_case_rows(spark, path, library, rng):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(rng, 200_000)),
    ]
    expected = [
        (doc_id, ids := reference_token_ids(library, text), len(ids), True)
        for doc_id, text in rows
    ]
    assert sorted_rows(tokenize(create_df(spark, rows), path).collect()) == sorted_rows(
        expected
    )
    assert tokenize(create_df(spark, []), path).collect() == []


def test_codec_column_functions_round_trip(spark, path):
    codec = BytePairCodec(spark, path)
    decoded_df = create_df(spark, [(1, "Grüße, 世界"), (2, None)]).select(
        codec.decode(codec.encode("text"))
    )
    assert sorted_rows(decoded_df.collect()) == [("",), ("Grüße, 世界",)]


def test_bpe_round_trip_query_matches_reference(spark, small_dir, library):
    expected = []
    for doc in queries.read_table(spark, small_dir, "documents").collect():
        ids = reference_token_ids(library, doc.text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted_rows(
        queries.bpe_round_trip(spark, small_dir).collect()
    ) == sorted_rows(expected)
