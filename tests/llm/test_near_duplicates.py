import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import near_duplicates, queries
from starmart.llm.components import connected_components
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.shingles import shingle_sets, minhash_signatures
from tests.llm.support import create_df, sorted_rows, random_words, random_text


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(ids, edges):
    min_ids = {node: node for node in ids}
    while any(min_ids[a] != min_ids[b] for a, b in edges):
        for a, b in edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def brute_force_near_duplicates(rows, width):
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    min_ids = reference_connected_components(dict(doc_shingles), edges)
    return sorted_rows(
        (doc_id, len(shingles), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    )


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_minhash_match_rate_estimates_jaccard_similarity(rng, size):
    match_rates = []
    for _ in range(40):
        words = [f"{rng.random()}" for _ in range(size)]
        texts = [" ".join(words[: 3 * size // 4]), " ".join(words[size // 4 :])]
        hashes, offsets = shingle_sets(pa.array(texts), 1)
        first, second = minhash_signatures(hashes, offsets, 288)
        assert np.isin(first, hashes[: offsets[1]]).all()
        match_rates.append((first == second).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_connected_components_resolves_long_chains_and_hubs_to_min_id(spark, rng):
    chain = rng.sample(range(-50, 150), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1_000, 1_000),
    ]
    min_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        item for item in min_ids.items() if item[0] != item[1]
    )


def test_edge_case_rows_and_threshold_boundary(spark, rng):
    words = [f"w{i}" for i in range(104)]
    long_text = random_text(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\nwords"),
        (6, "twó words"),
        (7, "TWÓ words"),
    ]
    rows += [
        (None, "two words"),
        (8, "twice"),
        (8, "twice"),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    # Sharing 80 of 100 shingles meets the similarity threshold; 79 does not.
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    rows += [
        (30, "one text"),
        (30, "another text"),
        (31, "another text"),
        (29, "one text"),
    ]
    actual = sorted_rows(near_duplicate_groups(create_df(spark, rows)).collect())
    assert actual == brute_force_near_duplicates(rows, 5)
    assert {(21, 80, 20, False), (22, 79, 22, True)} <= set(actual)


def test_blank_rows_with_duplicate_ids_do_not_link_documents(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (1, None), (2, " ".join(words[:82])), (2, " ")]
    actual = sorted_rows(near_duplicate_groups(create_df(spark, rows)).collect())
    assert actual == brute_force_near_duplicates(rows, 5) and all(
        is_kept for *_, is_kept in actual
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_finds_edges_between_star_graph_leaves(spark, monkeypatch):
    rng, leaf_edge_dfs = random.Random(3), []
    original = random_words(rng, 120)
    passage = random_text(rng, 80)
    find_leaf_edges = near_duplicates._links_between_tips
    monkeypatch.setattr(
        near_duplicates,
        "_links_between_tips",
        lambda *args: leaf_edge_dfs.append(find_leaf_edges(*args)) or leaf_edge_dfs[0],
    )

    def replace_words(positions):
        return " ".join(
            f"edit{i}" if i in positions else word for i, word in enumerate(original)
        )

    texts = [replace_words(rng.sample(range(5, 120, 8), 4)) for _ in range(90)]
    texts += [
        f"{passage} {random_text(rng, rng.randint(6, 40))}" for _ in range(90)
    ] + [passage[::-1]] * 90
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        create_df(spark, rows),
        shingle_words=4,
        bands=12,
        bins_per_band=1,
        tile_shingles=4_000,
    )
    assert sorted_rows(groups_df.collect()) == brute_force_near_duplicates(rows, 4)
    assert not leaf_edge_dfs[0].isEmpty()


def test_near_duplicate_cluster_is_compared_once_across_bands(spark, monkeypatch):
    rng, calls = random.Random(5), []
    original = random_words(rng, 120)
    find_leaf_edges = near_duplicates._links_between_tips
    monkeypatch.setattr(
        near_duplicates,
        "_links_between_tips",
        lambda *args: calls.append(args) or find_leaf_edges(*args),
    )
    edits = [
        rng.sample(range(45, 115, 8), 3) if n % 5 == 4 else [rng.randrange(5, 40)]
        for n in range(150)
    ]
    rows = [
        (n, " ".join(f"edit{n}" if i in edits[n] else original[i] for i in range(120)))
        for n in range(150)
    ]
    assert sorted_rows(
        near_duplicate_groups(create_df(spark, rows), shingle_words=4).collect()
    ) == brute_force_near_duplicates(rows, 4)
    ((leaves_df, *_),) = calls
    assert 0 < leaves_df.count() < 2 * len(rows)


def test_near_duplicate_tile_emits_one_edge_per_component():
    sets = [[*range(100), 1_000 + i] for i in range(50)]
    tile = pa.table(
        {
            "shingles": sets * 2,
            "is_stray": [True] * 50 + [False] * 50,
            "component": [*range(50)] * 2,
        }
    )
    assert near_duplicates._tile_links(tile, Fraction(4, 5)).num_rows == 49


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(
        queries.near_duplicate_components(spark, small_dir).collect()
    ) == brute_force_near_duplicates(rows, 4)
