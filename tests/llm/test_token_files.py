import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries, simple8b
from starmart.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from starmart.llm.tokenizer import BatchTokenizer
from starmart.session import overridden
from tests.llm.support import create_df, random_text

EDGE_CASE_FRAGMENTS = [
    *"aJΣİÉs' \n\t\x0b\x1c\x85 ̸́̌.,!=<|7字\0",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)
values_of_any_width = st.integers(0, 63).flatmap(
    lambda bits: st.integers(-(bits == 63) * 2**63, 2**bits - 1)
)
runs = st.lists(
    st.tuples(values_of_any_width, st.sampled_from([1, 1, 2, 7, 61, 130])), max_size=12
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def by_word(path):
    return BatchTokenizer(path, end_id=1, by_word=True)


@thorough_settings
@given(runs, st.sampled_from([5, 128, 512]))
def test_simple8b_blocks_decode_independently(runs, block_size):
    values = [value for value, count in runs for _ in range(count)]
    words, offsets = simple8b.encode(np.array(values, np.int64), block_size)
    assert simple8b.decode(words).tolist() == values
    for block in {0, len(offsets) - 2} if values else ():
        decoded = simple8b.decode(words[offsets[block] : offsets[block + 1]])
        assert decoded.tolist() == values[block * block_size :][:block_size]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 2**15 - 1], [12 << 60 | 2**15 - 1 << 45 | 3 << 30 | 2 << 15 | 1]),
        ([1, 2, 3, 2**15], [13 << 60 | 3 << 40 | 2 << 20 | 1, 15 << 60 | 2**15]),
        ([1] * 60, [3 * 2**60 - 1]),
        ([49_407] * 120, [49_407]),
        ([2**60 + 5], [1 << 60 | 5, 1 << 60 | 1 << 32 | 2**28]),
    ],
)
def test_simple8b_uses_densest_packing(values, expected):
    assert simple8b.encode(np.array(values), 512)[0].tolist() == expected


@thorough_settings
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(by_word, library_ids, texts):
    ids, offsets = by_word(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        BatchTokenizer(queries.tokenizer_path(queries.BYTE_TOKENIZER), by_word=True)


def test_reader_supports_range_reads_and_rejects_truncated_file():
    sink = pa.BufferOutputStream()
    ids = np.arange(100) ** 9
    writer = TokenFileWriter(sink, block_size=16)
    writer.add(pa.array([None, 4]), ids[:30], np.array([0, 0, 30]))
    writer.add(pa.array([9]), ids[30:], np.array([0, 70]))
    assert writer.finish() == (3, 100)
    content = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [None, 4, 9] and reader.offsets.tolist() == [
        0,
        0,
        30,
        100,
    ]
    for start, end in [(0, 0), (0, 100), (15, 17), (32, 48), (99, 100)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(content[:-8]))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, path, library_ids, rng
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(rng, 100_000)),
    ]
    rows += [(doc_id, random_text(rng, 20)) for doc_id in range(10, 200)]
    output_dir = tmp_path / "token files"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            create_df(spark, rows[::-1]),
            BatchTokenizer(path, end_id=1),
            str(output_dir),
        )
    assert manifest_df.count() > 3
    # Simulate a partial file left by a failed task.
    (output_dir / "abandoned.s8b").write_bytes(b"half a file")

    actual = sorted(
        read_token_files(spark, str(output_dir), "<u2").collect(),
        key=lambda row: row.start,
    )
    expected = [(doc_id, library_ids(text)) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u2").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected),
    ][:-1]
    with pytest.raises(Exception, match="do not fit"):
        read_token_files(spark, str(output_dir), "u1").collect()


def test_empty_input_writes_no_token_files(spark, tmp_path, by_word):
    assert (
        write_token_files(create_df(spark, []), by_word, str(tmp_path)).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir, library_ids):
    expected, start = [], 0
    for doc in sorted(queries.read_table(spark, small_dir, "documents").collect()):
        ids = np.array(library_ids(doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, small_dir).collect()))
        == expected
    )
