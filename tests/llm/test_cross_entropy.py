import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import create_df, random_words, plain_words, zipf_text

FLAGGED_DOCS_SCHEMA = "doc_id long, text string, good boolean"


def brute_force_cross_entropy(rows, order=2, min_count=2, prior_weight=1_000.0):
    target_counts = Counter(
        word for _, text, in_target in rows if in_target for word in plain_words(text)
    )
    vocabulary = {word for word, count in target_counts.items() if count >= min_count}

    def extract_ngrams(text):
        tokens = (
            ["<s>"] * (order - 1)
            + [word if word in vocabulary else "<?>" for word in plain_words(text)]
            + ["</s>"]
        )
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
            for end in range(order, len(tokens) + 1)
        ]

    def fit(texts):
        counts = Counter(
            ngram
            for text in texts
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        )
        context_counts = Counter()
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
        return counts, context_counts

    def compute_loss(text, held_out_count, counts, context_counts):
        token_losses = []
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            prob = (counts[unigram] - held_out_count + 1) / (
                context_counts[()] - held_out_count + len(vocabulary) + 2
            )
            for ngram in higher_order_ngrams:
                prob = (counts[ngram] - held_out_count + prior_weight * prob) / (
                    context_counts[ngram[:-1]] - held_out_count + prior_weight
                )
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)

    target_model = fit(text for _, text, in_target in rows if in_target)
    corpus_model = fit(text for _, text, _ in rows)
    for doc_id, text, in_target in rows:
        losses = compute_loss(text, bool(in_target), *target_model), compute_loss(
            text, 1, *corpus_model
        )
        yield doc_id, bool(in_target), len(plain_words(text)) + 1, *losses, losses[
            0
        ] - losses[1]


def assert_rows_approx_equal(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(tuple(row[:3])))
        for rows in (actual.collect(), expected)
    )
    assert [tuple(row) for row in actual] == [
        (*row[:3], *map(pytest.approx, row[3:])) for row in expected
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_matches_brute_force_across_chunks_and_shards(spark, rng, order):
    words = random_words(rng, 200)
    target_flags = [True, False, None]
    rows = [
        (doc_id, zipf_text(rng, words, rng.randint(1, 60)), rng.choice(target_flags))
        for doc_id in range(150)
    ]
    rows += [
        (200, None, True),
        (201, "", False),
        (None, "no id", True),
        rows[0],
        (202, "hot " * 5_000, False),
    ]
    options = {
        "min_count": 4,
        "prior_weight": 5.0,
        "chunk_bytes": 4_000,
        "shard_tokens": 1_500,
    }
    scored_df = cross_entropy_difference(
        create_df(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("good"), order, **options
    )
    assert_rows_approx_equal(scored_df, brute_force_cross_entropy(rows, order, 4, 5.0))


def test_vocabulary_has_no_size_limit(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 10_000))
        for start in range(0, 270_000, 10_000)
    ]
    rows = [(doc_id, text, True) for doc_id, text in enumerate(texts)]
    rows += [
        (100, "w10 w11", False),
        (101, "w99997 w99998", False),
        (102, "never seen", False),
    ]
    scored_df = cross_entropy_difference(
        create_df(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("good"), min_count=1
    )
    losses = dict(scored_df.select("doc_id", "target_loss").collect())
    assert losses[101] == pytest.approx(losses[100]) and losses[100] < losses[102]


def test_unlabelled_in_domain_documents_score_lowest(spark, rng):
    words = random_words(rng, 300)
    domain_vocabularies = [words, words[::-1]]
    rows = [
        (doc_id, zipf_text(rng, domain_vocabularies[doc_id % 2], 120), doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    scored_rows = (
        cross_entropy_difference(
            create_df(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("good")
        )
        .filter("NOT in_target")
        .collect()
    )
    in_domain_scores, out_of_domain_scores = (
        [row.score for row in scored_rows if row.doc_id % 2 == domain]
        for domain in (0, 1)
    )
    assert max(in_domain_scores) < 0 < min(out_of_domain_scores)


def test_handles_empty_target_set_and_empty_input(spark):
    rows = [(1, "one two", False), (2, None, None)]
    assert_rows_approx_equal(
        cross_entropy_difference(
            create_df(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("good")
        ),
        brute_force_cross_entropy(rows),
    )
    assert (
        cross_entropy_difference(
            create_df(spark, [], FLAGGED_DOCS_SCHEMA), F.col("good")
        ).collect()
        == []
    )


def test_target_likeness_query_matches_brute_force(spark, small_dir):
    docs, labels = (
        queries.read_table(spark, small_dir, name).collect()
        for name in ("documents", "labels")
    )
    target_ids = {
        label.doc_id for label in labels if (label.quality, label.toxic) == (1, 0)
    }
    rows = [(doc.doc_id, doc.text, doc.doc_id in target_ids) for doc in docs]
    assert_rows_approx_equal(
        queries.target_likeness(spark, small_dir), brute_force_cross_entropy(rows)
    )
