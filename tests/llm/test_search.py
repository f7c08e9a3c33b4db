import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries, search
from starmart.llm.arrays import hash_values, decompress_ints
from starmart.llm.search import SearchIndex
from starmart.llm.wand import BLOCK_DOCS, ShardSearcher, build_shard
from tests.llm.support import create_df, random_words, plain_words, zipf_text

QUERIES_SCHEMA = "query_id long, text string"


def brute_force_bm25(docs, query_rows, k, k1=1.2, b=0.75):
    doc_term_freqs = [(doc_id, Counter(plain_words(text))) for doc_id, text in docs]
    doc_freqs = Counter(word for _, term_freqs in doc_term_freqs for word in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in doc_term_freqs) / len(
        doc_term_freqs
    )
    for query_id, text in query_rows:
        query_term_freqs, scored_docs = Counter(plain_words(text)), []
        for doc_id, term_freqs in doc_term_freqs:
            saturation = k1 * (1 - b + b * term_freqs.total() / avg_doc_length)
            term_scores = [
                query_term_freqs[word]
                * math.log(
                    1
                    + (len(doc_term_freqs) - doc_freqs[word] + 0.5)
                    / (doc_freqs[word] + 0.5)
                )
                * (term_freqs[word] * (k1 + 1) / (term_freqs[word] + saturation))
                for word in query_term_freqs.keys() & term_freqs.keys()
            ]
            if term_scores:
                scored_docs.append((-round(math.fsum(term_scores), 6), doc_id))
        for rank, (neg_score, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=2e-6)


def test_searching_shards_in_waves_returns_exact_top_k(
    spark, tmp_path, rng, monkeypatch
):
    monkeypatch.setattr(
        search, "_waves", lambda parts, cores: [(0, 1), (1, 2), (2, parts)]
    )
    topics = [random_words(rng, 300) for _ in range(3)]
    duplicate_text = zipf_text(rng, topics[0], 40)
    texts = [
        (
            zipf_text(rng, rng.choice(topics), rng.randint(1, 90))
            if i % 3
            else duplicate_text
        )
        for i in range(1_500)
    ]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    query_rows = sorted(docs)[::37]
    index = SearchIndex.build(
        create_df(spark, docs), str(tmp_path), shard_bytes=150_000
    )
    assert index.shards.count() > 4
    hits_df = SearchIndex.load(spark, str(tmp_path)).search(
        create_df(spark, query_rows, QUERIES_SCHEMA), k=7, k1=0.9, b=0.4
    )
    assert sorted(map(tuple, hits_df.collect())) == list(
        brute_force_bm25(docs, query_rows, 7, 0.9, 0.4)
    )


def test_edge_case_documents_and_queries(spark, tmp_path, rng):
    long_text = zipf_text(rng, random_words(rng, 5_000), 100_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "Red fox!"),
        (3, "Red fox!"),
        (4, "red red hen"),
        (5, long_text),
    ]
    query_rows = [
        (1, None),
        (2, "?"),
        (3, "unheard"),
        (4, "RED, red fox"),
        (5, long_text),
    ]
    index = SearchIndex.build(create_df(spark, [*docs, (None, "red")]), str(tmp_path))
    hits_df = index.search(
        create_df(spark, [*query_rows, query_rows[3], (None, "red")], QUERIES_SCHEMA)
    )
    assert sorted(map(tuple, hits_df.collect())) == list(
        brute_force_bm25(docs, query_rows, 10)
    )
    assert index.search(create_df(spark, [], QUERIES_SCHEMA)).collect() == []


def test_empty_corpus_returns_no_results(spark, tmp_path):
    hits_df = SearchIndex.build(create_df(spark, []), str(tmp_path)).search(
        create_df(spark, [(1, "word")], QUERIES_SCHEMA)
    )
    assert (
        hits_df.columns == ["query_id", "rank", "doc_id", "score"]
        and hits_df.collect() == []
    )


def test_skips_blocks_with_max_score_below_threshold():
    # Longer documents come first, and only the first few contain the query term more than once.
    texts = [
        "filler " * 50 + "word " * (9 if i < 3 else 1) for i in range(10 * BLOCK_DOCS)
    ]
    searcher = ShardSearcher(
        build_shard(pa.array(range(len(texts))), pa.array(texts)), 0, 51.0, 1.2, 0.75
    )
    query = hash_values(pa.array(["word"])), np.ones(1), np.array([0, 1])
    (section,) = searcher.sections
    assert (
        searcher.top_k(*query, floors=np.array([99.0]), k=3)[1].tolist() == []
        and section.blocks_opened == 0
    )
    assert (
        searcher.top_k(*query, floors=np.zeros(1), k=3)[1].tolist() == [0, 1, 2]
        and section.blocks_opened == 1
    )


def test_shard_with_multiple_sections_and_blocks_matches_brute_force(
    spark, tmp_path, rng
):
    common_words = random_words(rng, 30)
    topics = [random_words(rng, 400) for _ in range(3)]
    docs = [
        (
            n,
            f"{zipf_text(rng, topics[n % 3], rng.randint(1, 70))} {rng.choice(common_words)}",
        )
        for n in range(2_400)
    ]
    index = SearchIndex.build(create_df(spark, docs, partitions=1), str(tmp_path))
    assert len(decompress_ints(index.shards.first().sections)) > 4
    hits_df = index.search(create_df(spark, docs[::61], QUERIES_SCHEMA))
    assert sorted(map(tuple, hits_df.collect())) == list(
        brute_force_bm25(docs, docs[::61], 10)
    )


def test_shards_from_one_partition_are_searched_in_separate_tasks(
    spark, tmp_path, rng, monkeypatch
):
    vocabulary = random_words(rng, 300)
    shards_per_task = []
    map_batches = search.map_batches

    def spy_map_batches(df, func, schema):
        if schema == search.HIT_SCHEMA:
            shards_per_task.extend(
                Counter(df.selectExpr("spark_partition_id()").collect()).values()
            )
        return map_batches(df, func, schema)

    monkeypatch.setattr(search, "map_batches", spy_map_batches)
    monkeypatch.setattr(search, "_QUERIES_PER_READ", 4)
    docs = [
        (doc_id, zipf_text(rng, vocabulary, rng.randint(1, 60)))
        for doc_id in range(400)
    ]
    index = SearchIndex.build(
        create_df(spark, docs, partitions=1), str(tmp_path), shard_bytes=20_000
    )
    hits_df = index.search(create_df(spark, docs[::20], QUERIES_SCHEMA))
    assert sorted(map(tuple, hits_df.collect())) == list(
        brute_force_bm25(docs, docs[::20], 10)
    )
    assert len(shards_per_task) > 4 and shards_per_task == [1] * index.shards.count()


def test_long_queries_read_short_posting_lists_with_bounded_memory(rng):
    vocabulary = [f"w{i}" for i in range(5_000)]
    num_queries = 100
    texts = pa.array([" ".join(rng.sample(vocabulary, 101)) for _ in range(500)])
    searcher = ShardSearcher(
        build_shard(pa.array(range(500)), texts), 0, 101.0, 1.2, 0.75
    )
    hashes = np.tile(hash_values(pa.array(vocabulary[:2_000])), num_queries)
    tracemalloc.start()
    try:
        hits = searcher.top_k(
            hashes,
            np.ones(len(hashes)),
            np.arange(num_queries + 1) * 2_000,
            np.zeros(num_queries),
            k=1,
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    max_overlap = max(
        len(set(text.split()) & set(vocabulary[:2_000])) for text in texts.to_pylist()
    )
    # The queries match four million postings; materializing one value per posting would take 32 MB.
    assert hits[2].tolist() == [max_overlap] * num_queries and peak_bytes < 32e6


def test_waves_cover_all_partitions_and_increase_in_size():
    assert search._waves(parts=5_000, cores=100) == [(0, 78), (78, 625), (625, 5_000)]
    assert search._waves(parts=1, cores=1) == [(0, 1)]


def test_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_bm25(docs, [doc for doc in docs if doc.doc_id % 20 == 0], 10)
    assert sorted(
        map(tuple, queries.similar_documents(spark, small_dir).collect())
    ) == list(expected)
