import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.decontamination import (
    ItemMatcher,
    decontaminate,
    find_leaks,
    with_passages,
)
from starmart.llm.edit_distance import min_substring_distance
from tests.llm.support import create_df, sorted_rows, plain_words, random_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    """Corrupt `text` with `num_edits` random character deletions, substitutions or insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", f"q{text[pos]}"]) + text[pos + 1 :]
    return text


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "rate, letters",
    [(0.0, "abc"), (0.02, "abc"), (0.1, "ab"), (0.1, "a¡á字"), (0.3, "abcdef")],
)
def test_matches_iff_edit_distance_is_within_threshold(rate, letters):
    rng = random.Random(5)
    items = [random_text(rng, rng.randint(7, 20), letters) for _ in range(4)]
    texts = [
        random_text(rng, rng.randint(0, 3), letters)
        + apply_random_edits(rng, item, rng.randint(0, int(2 * rate * len(item)) + 1))
        for item in items * 12
    ]
    expected = {}
    for row_idx, text in enumerate(texts):
        for item_idx, item in enumerate(" ".join(plain_words(item)) for item in items):
            if (
                distance := reference_edit_distance(item, " ".join(plain_words(text)))
            ) <= rate * len(item):
                expected[row_idx, item_idx] = distance
    assert 5 < len({row_idx for row_idx, _ in expected}) < len(texts)
    assert (
        ItemMatcher(pa.array(items), rate, min_chars=1).find(pa.array(texts))
        == expected
    )


def test_handles_edge_case_rows_across_item_blocks(spark, rng):
    first_item, second_item, third_item = (random_text(rng, 30) for _ in range(3))
    items_df = create_df(
        spark,
        [
            (1, first_item),
            (2, second_item),
            (None, third_item),
            (4, None),
            (5, ""),
            (6, "?!"),
            (7, "Yes."),
        ],
        ITEMS_SCHEMA,
    )
    reformatted_item = "!! | ".join(first_item.upper().split())
    contaminated_rows = [
        (1, f"{random_text(rng, 100_000)} {reformatted_item}"),
        (2, apply_random_edits(rng, second_item, 5) + third_item),
        (None, "YES"),
        (3, second_item),
    ]
    clean_rows = [
        (4, None),
        (5, ""),
        (6, "yes and no"),
        (7, first_item[:90]),
        (8, first_item[90:]),
        (9, "twice"),
        (9, "twice"),
    ]
    docs_df = create_df(spark, [*contaminated_rows, *clean_rows, (3, second_item)])
    leaks_df = find_leaks(docs_df, items_df, block_chars=200).select(
        "doc_id", "item_id"
    )
    assert sorted_rows(leaks_df.collect()) == sorted_rows(
        [(1, 1), (2, 2), (2, None), (None, 7), (3, 2), (3, 2)]
    )
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted_rows(
        clean_df.select("doc_id", "text").collect()
    ) == sorted_rows(clean_rows)


def test_decontaminate_keeps_clean_rows_with_duplicate_or_null_ids(spark, rng):
    item = random_text(rng, 30)
    clean_rows = [
        (1, random_text(rng, 30)),
        (1, None),
        (None, random_text(rng, 30)),
        (None, None),
    ]
    clean_df = decontaminate(
        create_df(spark, [(1, item), (None, item), *clean_rows]),
        create_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        clean_rows
    )


def test_passages_overlap_by_half_and_cover_full_text(spark):
    short_items = [
        (2, None),
        (3, ""),
        (4, "a, b!!"),
        (None, "abcd"),
        (5, "yes"),
        (5, "yes"),
    ]
    passages_df = with_passages(
        create_df(spark, [(1, "ab,\n𝐜d字fgh?"), *short_items], ITEMS_SCHEMA),
        passage_chars=4,
    )
    expected = [
        (1, text) for text in ("ab,\n𝐜d字fgh?", "ab 𝐜", " 𝐜d字", "d字fg", "字fgh")
    ]
    assert sorted_rows(passages_df.collect()) == sorted_rows(expected + short_items)
    assert with_passages(create_df(spark, [], ITEMS_SCHEMA)).collect() == []


def test_contamination_query_detects_long_excerpts_at_any_offset(spark, tmp_path, rng):
    item = random_text(rng, 120)
    excerpts = [
        apply_random_edits(rng, item[start : start + 225], 8)
        for start in range(0, len(item) - 225, 17)
    ]
    quotes = [item, *excerpts, item[-225:], item[:60], item[300:400], ""]
    docs = [
        (doc_id, f"{random_text(rng, 40)} {quote} {random_text(rng, 40)}")
        for doc_id, quote in enumerate(quotes)
    ]
    create_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [(7, item)], ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    actual = sorted(queries.benchmark_contamination(spark, str(tmp_path)).collect())
    assert [row.n_items for row in actual] == [1] * (len(excerpts) + 2) + [0] * 3
    assert tuple(actual[0]) == (0, True, 1, 7, 0, len(item))
    assert all(row.matched_chars <= 150 for row in actual[1:-3])


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            create_df(spark, []), create_df(spark, [(1, "some item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_df(spark, [(1, "some text")]), create_df(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_contamination_query_matches_substring_search(spark, medium_dir):
    docs, items = (
        queries.read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(plain_words(item.text)) for item in items]
    texts = {doc.doc_id: " ".join(plain_words(doc.text)) for doc in docs}
    expected = {
        doc_id: any(passage in text for passage in passages)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    actual_df = queries.benchmark_contamination(spark, medium_dir)
    assert dict(actual_df.select("doc_id", "contaminated").collect()) == expected
