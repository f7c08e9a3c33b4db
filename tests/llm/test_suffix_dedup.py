import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.anchors import find_anchors
from starmart.llm.arrays import flatten_bytes
from starmart.llm.string_sort import Strings, multikey_quicksort
from starmart.llm.suffix_dedup import remove_repeats
from tests.llm.support import create_df, sorted_rows, random_text


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(duplicate_mask), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def run_suffix_dedup(spark, rows, width, **options):
    result = remove_repeats(
        create_df(spark, rows, partitions=4), width, **options
    ).collect()
    return sorted_rows(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"12345678"]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_sort_order_and_common_prefix_lengths_match_reference(values):
    strings = Strings.of_column(pa.array(values))
    sorted_strings = strings[multikey_quicksort(strings)]
    assert sorted_strings.column().to_pylist() == (expected := sorted(values))
    assert sorted_strings.shared_with_previous()[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(expected)
    ]


def test_every_window_has_one_anchor_and_anchors_are_sparse(rng):
    data, offsets = flatten_bytes(
        pa.array([random_text(rng, 9_000), "short", random_text(rng, 9_000)])
    )
    (anchors,) = find_anchors(data, offsets, window=200, lead=32)
    window_starts = [
        start
        for first, end in zip(anchors.start, anchors.end)
        for start in range(first, end - 199)
    ]
    assert window_starts == [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - 199)
    ]
    assert len(anchors.place) < len(data) / 70


def test_repeat_must_reach_min_length_within_one_document(spark, rng):
    at_threshold = random_text(rng, 60)[:200]
    below_threshold = random_text(rng, 60)[:199]
    split_passage = random_text(rng, 90)[:300]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
    ]
    texts += [split_passage[:150], split_passage[150:], split_passage]
    result = run_suffix_dedup(spark, list(enumerate(texts)), 200)
    assert [row[3] for row in result] == [[(1, 201)], [(1, 201)], [], [], [], [], []]
    assert result[0][4] == b"AB"


def test_edge_case_rows_match_brute_force(spark, rng):
    passage = random_text(rng, 70, "aé字")
    long_text = random_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "tiny"),
        (4, "tiny"),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, "xyz" * 30_000),
    ]
    rows += [
        (8, duplicate_text := random_text(rng, 80)),
        (8, duplicate_text),
        (8, random_text(rng, 80)),
        (None, passage),
        (None, random_text(rng, 80)),
    ]
    rows += [
        (9, f"{long_text} {passage} {long_text[5_000:5_400]}"),
        (10, "\0" * 199 + "x"),
        (11, "\0" * 230),
    ]
    assert run_suffix_dedup(spark, rows, 200) == sorted_rows(
        brute_force_dedup(rows, 200)
    )
    assert run_suffix_dedup(spark, [], 200) == []


@pytest.mark.parametrize("width, letters", [(14, "ab"), (9, "a\0c"), (40, "abcdef")])
def test_finds_repeats_across_bucket_boundaries(spark, width, letters):
    rng = random.Random(width)

    def generate_noise(max_length):
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    shared_substring = "".join(rng.choices(letters, k=width - 3))
    rows = [
        (
            doc_id,
            generate_noise(25)
            + (shared_substring if doc_id % 3 else "")
            + generate_noise(25),
        )
        for doc_id in range(300)
    ]
    expected = sorted_rows(brute_force_dedup(rows, width))
    assert (
        0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.95
    )
    assert run_suffix_dedup(spark, rows, width, bucket_suffixes=60) == expected


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_dedup(rows, 200)
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sorted_rows(expected)
