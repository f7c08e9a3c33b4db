"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    filter_random_tokens,
    with_p_values,
)
from starmart.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import create_df, sorted_rows, random_text

HEX = "9f3c07a1e54b8d26c0b7f19e4a63d852"
RANDOM_KEY = "q7Zk2VbN9xLw4TfR0pHs8MdYc3JgA6uE"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_randomness_tests(spark, tokens):
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    return with_p_values(
        tokens_df.withColumn("encoding", infer_encoding(F.col("token"))).dropna()
    )


def test_pattern_spans_match_reference_regexes(spark, rng):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "ABCD1234",
        HEX[:16],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        None,
        "token=token: abcdefgh",
        f"{random_text(rng, 100_000)} secret = {HEX}",
        f"{HEX} " * 3_000,
    ]
    rows = [*enumerate(texts), (None, HEX), (None, f" {HEX}"), (-1, HEX), (-1, HEX)]
    actual = find_secrets(create_df(spark, rows)).collect()
    pattern_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in actual
    ]
    assert sorted_rows(pattern_spans) == sorted_rows(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in pattern_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_flags_random_tokens_and_ignores_structured_tokens(spark):
    structured_tokens = [
        "getElementsByClassName2AndMore",
        "src/main/java/org/example/v2/util",
        "Donaudampfschifffahrtskapitän",
    ]
    structured_tokens += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdef0123",
        "aZ9aZ9aZ9aZ9aZ9aZ9aZ9aZ9",
        "12345678901234567890123",
    ]
    spans_by_doc = dict(
        find_secrets(
            create_df(
                spark, [(0, f"see {RANDOM_KEY}."), (1, " ".join(structured_tokens))]
            )
        ).collect()
    )
    assert [list(map(tuple, spans_by_doc[doc_id])) for doc_id in (0, 1)] == [
        [("random", 4, 36)],
        [],
    ]


def test_random_token_p_values_are_approximately_uniform(spark, rng):
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 90)))
        for alphabet in sorted([*ENCODINGS.values()] * 300)
    ]
    p_values = run_randomness_tests(spark, tokens).toPandas()
    assert set(p_values["encoding"]) == set(ENCODINGS)
    for column in ("p_symbols", "p_classes", "p_runs", "p_serial"):
        assert (
            0.03 < np.mean(p_values[column] < 0.05) < 0.07
            and 0.45 < p_values[column].mean() < 0.55
        )
    assert np.mean(p_values["p_value"] < 0.05) < 0.06


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "p_symbols": "0f0ff00f0f000ff0f0ff0f00ff0f0f00",
        "p_classes": "qzkvbnxlwtfrphsmdycjgaueioQ7",
        "p_runs": "08192a3b4c5d6e7f7f6e5d4c3b2a1908",
        "p_serial": "0123456789abcdeffedcba9876543210",
    }
    p_values = {
        row.token: row for row in run_randomness_tests(spark, tokens.values()).collect()
    }
    assert all(p_values[token][column] < 1e-4 for column, token in tokens.items())
    assert all(
        p_values[tokens[column]].p_symbols > 0.5
        for column in ("p_classes", "p_runs", "p_serial")
    )


def test_thresholds_follow_benjamini_hochberg_per_token_length(spark):
    # At a false discovery rate of 0.05, p = 1/32 is significant at rank 3 of 4, but not at rank 1.
    short_p_values = [2**-9, 2**-5, 2**-5, 0.5]
    long_p_values = [2**-5, 0.25, 0.5, 1.0]
    rows = [
        ("x" * length, "hex", p_value)
        for length, p_values in ((20, short_p_values), (40, long_p_values))
        for p_value in p_values
    ]
    random_tokens_df = filter_random_tokens(
        spark.createDataFrame(rows, "token string, encoding string, p_value double"),
        0.05,
    )
    assert sorted_rows(random_tokens_df.collect()) == sorted_rows(rows[3:])


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark):
    text_with_secrets = f'😀 token = "{HEX}" and {RANDOM_KEY}'
    rows = [
        (1, text_with_secrets, 0),
        (1, text_with_secrets, 0),
        (1, "clean", 7),
        (None, f"{HEX}!", None),
        (2, None, None),
        (3, "", 0),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(docs_df, "#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, '😀 #" and #', 10)] * 2 + [rows[2], (None, "#!", 2), *rows[4:]]
    assert sorted_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(create_df(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.secret_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        row.n_hex for row in actual
    )
    for row in actual:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
