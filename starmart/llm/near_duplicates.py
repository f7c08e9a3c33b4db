"""Cluster near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Split each set's one-permutation MinHash signature into bands. Sets with an identical band share a bucket.
3. Pair each bucket member with only the bucket's smallest id. This forms a star graph whose edge count is
   linear in the bucket size. Verify each edge against the full shingle sets.
4. A star graph can miss an edge between two of its leaves (`tips`). Where leaves remain in different components,
   prune those that share too few shingles with other components, and compare the rest exactly in tiles of
   bounded size. No match within a bucket is missed, and only edges that merge components are emitted.
   Near-duplicates collide in most bands, so such buckets are merged first to avoid repeated comparisons.

Large buckets, high-degree nodes and frequent shingles only go through aggregations and joins, so Spark can
handle the skew with partial aggregation and partition splitting.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import list_column, list_offsets, mix, rebatch_by_bytes, sums
from starmart.llm.components import connected_components
from starmart.llm.runtime import (
    Batches,
    broadcast_if_small,
    select_id_and_text,
    join_summary,
    map_batches,
    materialize_to_storage,
    exclude_doc_ids,
)
from starmart.llm.shingles import band_keys, shingle_sets, minhash_signatures

_BATCH_BYTES = 2**19
# Each shingle set is fingerprinted by two independent 64-bit sums.
_FINGERPRINT_COLUMNS = ["set_sum", "set_mix"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 48,
    bins_per_band: int = 6,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets, compared as 64-bit hashes, is at
    least `similarity`. LSH misses a pair of similarity s with probability (1 - s ** bins_per_band) ** bands.
    With the defaults, that is one in two million at 0.8 and one in seven billion at 0.85.

    Texts that are null or contain no words are never linked. Rows with a null id are not linked either, and are
    kept with a null component. Rows sharing an id are treated as one document with the edges of all its texts.

    Args:
        tile_shingles: Approximate number of shingles a task holds for each side of an exact comparison.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    sketches = materialize_to_storage(
        _compute_sketches(select_id_and_text(docs), shingle_words, bands, bins_per_band)
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = materialize_to_storage(
        valid_sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    members = materialize_to_storage(_shared_bucket_members(distinct_sketches))
    sets = materialize_to_storage(
        _shingle_sets_for_nodes(
            docs,
            materialize_to_storage(members.select("node").distinct()),
            shingle_words,
        )
    )
    roots = connected_components(
        _verify_star_edges(members, sets, threshold).union(
            _links_by_id(valid_sketches, distinct_sketches)
        )
    )
    candidate_leaves = _find_candidate_leaves(members, sets, roots, threshold)
    if not candidate_leaves.isEmpty():
        roots = connected_components(
            roots.union(
                _links_between_tips(
                    _merge_buckets(candidate_leaves), sets, threshold, tile_shingles
                )
            )
        )

    components = _with_component(distinct_sketches.drop("buckets"), roots)
    joined = sketches.drop("buckets").join(
        components.hint("merge"), _FINGERPRINT_COLUMNS, "left"
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs` to one document per group from `near_duplicate_groups`, preserving all columns."""
    return exclude_doc_ids(
        docs,
        materialize_to_storage(
            near_duplicate_groups(docs, **options).filter("NOT kept").select("doc_id")
        ),
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, bins_per_band: int
) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["text"], shingle_words)
            bucket_keys = band_keys(
                minhash_signatures(hashes, offsets, bands * bins_per_band), bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_sum": sums(hashes, offsets).view(np.int64),
                    "set_mix": sums(mix(hashes), offsets).view(np.int64),
                    "buckets": list_column(
                        bucket_keys.ravel().view(np.int64),
                        np.arange(len(offsets)) * bands,
                    ),
                }
            )

    return map_batches(
        docs,
        sketch_partition,
        "doc_id long, n_shingles long, set_sum long, set_mix long, buckets array<long>",
    )


def _shared_bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return (bucket, node, centre) for buckets with more than one member."""
    members = distinct_sketches.select("node", F.explode("buckets").alias("bucket"))
    node_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    return join_summary(
        members, node_bounds.filter("centre < last").drop("last"), "bucket"
    )


def _shingle_sets_for_nodes(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return non-empty (node, shingles) rows for `nodes` only, to avoid shingling the rest of the corpus."""

    def shingle_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": list_column(hashes.view(np.int64), offsets),
                }
            )

    texts = (
        select_id_and_text(docs)
        .toDF("node", "text")
        .join(broadcast_if_small(nodes), "node", "left_semi")
        .distinct()
    )
    return map_batches(
        texts, shingle_partition, "node long, shingles array<long>"
    ).filter(F.size("shingles") > 0)


def _is_similar(intersection_size, size, other_size, threshold: Fraction):
    """Return whether the Jaccard similarity meets the threshold. Accepts Spark columns or NumPy arrays."""
    return (
        intersection_size * threshold.denominator
        >= (size + other_size - intersection_size) * threshold.numerator
    )


def _size(shingles: Column | str) -> Column:
    return F.size(shingles).cast("long")


def _verify_star_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    edges = members.filter("node <> centre").select("node", "centre").distinct()
    pairs = edges.join(sets.hint("merge"), "node").join(
        sets.toDF("centre", "others").hint("merge"), "centre"
    )
    intersection_size = _size(F.array_intersect("shingles", "others"))
    is_match = F.exists(
        F.array(intersection_size),
        lambda size: _is_similar(size, _size("shingles"), _size("others"), threshold),
    )
    return pairs.filter(is_match).select("node", "centre")


def _links_by_id(valid_sketches: DataFrame, distinct_sketches: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct shingle sets to the representative node of each set."""
    multi_set_ids = (
        valid_sketches.groupBy("doc_id")
        .agg((F.min("set_sum") < F.max("set_sum")).alias("differ"))
        .filter("differ")
    )
    return (
        valid_sketches.join(multi_set_ids, "doc_id", "left_semi")
        .join(distinct_sketches, _FINGERPRINT_COLUMNS)
        .select("doc_id", "node")
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in more than one component."""
    shared_keys = (
        rows.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return join_summary(rows, shared_keys.select(key), key, "left_semi")


def _find_candidate_leaves(
    members: DataFrame, sets: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (bucket, node, component, size) for leaves that could still match a leaf in another component."""
    leaves = _with_component(members.filter("node <> centre").drop("centre"), roots)
    buckets = F.collect_set("bucket").alias("buckets")
    leaves = materialize_to_storage(
        _filter_cross_component(leaves, "bucket")
        .groupBy("node", "component")
        .agg(buckets)
    )
    candidate_sets = sets.join(leaves.drop("buckets").hint("merge"), "node")
    shingles = candidate_sets.withColumn("size", _size("shingles")).withColumn(
        "hash", F.explode("shingles")
    )
    # A set's overlap with all sets in other components is an upper bound on its overlap with any one of them.
    shared_counts = (
        _filter_cross_component(shingles, "hash")
        .groupBy("node", "size")
        .agg(F.count("*").alias("shared"))
    )
    size, max_overlap = F.col("size"), F.col("shared")
    leaves = materialize_to_storage(
        join_summary(
            leaves,
            shared_counts.filter(
                _is_similar(max_overlap, size, max_overlap, threshold)
            ),
            "node",
        )
    )
    leaves = leaves.withColumn("bucket", F.explode("buckets"))
    min_sizes = leaves.groupBy("bucket").agg(F.min("size").alias("smallest"))
    leaves = join_summary(leaves, min_sizes, "bucket").filter(
        _is_similar(max_overlap, size, F.col("smallest"), threshold)
    )
    return materialize_to_storage(leaves.select("bucket", "node", "component", "size"))


def _merge_buckets(tips: DataFrame) -> DataFrame:
    """Merge buckets with the same largest component (by size across all buckets) if that lowers the comparison cost."""
    size = F.col("size").cast("double")
    component_sizes = tips.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    component_totals = tips.groupBy("component").agg(F.sum("size").alias("overall"))
    component_sizes = join_summary(component_sizes, component_totals, "component")
    bucket_costs = materialize_to_storage(
        component_sizes.groupBy("bucket").agg(
            F.max(F.struct("overall", "component"))["component"].alias("largest"),
            ((F.sum(size) - F.max(size)) * F.sum(size)).alias("work"),
        )
    )
    tips = tips.join(broadcast_if_small(bucket_costs), "bucket").filter("work > 0")
    unmerged_costs = bucket_costs.groupBy("largest").agg(
        F.min("bucket").alias("pool"), F.sum("work").alias("apart")
    )
    cost = F.sum(F.when(F.col("component") != F.col("largest"), size)) * F.sum(size)
    merged_costs = (
        tips.drop("bucket", "work")
        .distinct()
        .groupBy("largest")
        .agg(cost.alias("together"))
    )
    merge_targets = (
        unmerged_costs.join(merged_costs, "largest")
        .filter("together < apart")
        .select("largest", "pool")
    )
    merged = join_summary(tips, merge_targets, "largest", "left").withColumn(
        "bucket", F.coalesce("pool", "bucket")
    )
    return _drop_redundant_buckets(
        materialize_to_storage(
            merged.select("bucket", "node", "component", "size").distinct()
        )
    )


def _drop_redundant_buckets(tips: DataFrame) -> DataFrame:
    """Drop a bucket if all its leaves have the same other bucket as their largest, since they are compared there."""
    with_counts = join_summary(tips, tips.groupBy("bucket").count(), "bucket")
    largest_buckets = with_counts.groupBy("node", "size").agg(
        F.max(F.struct("count", "bucket"))["bucket"].alias("home"),
        F.collect_set("bucket").alias("buckets"),
    )
    bounds = largest_buckets.select(
        "home", F.explode("buckets").alias("bucket")
    ).groupBy("bucket")
    bounds = bounds.agg(F.min("home").alias("low"), F.max("home").alias("high"))
    return materialize_to_storage(
        join_summary(
            tips,
            bounds.filter("low < high OR low = bucket").select("bucket"),
            "bucket",
            "left_semi",
        )
    )


def _links_between_tips(
    tips: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find edges by comparing each bucket's probes (leaves outside its largest component) to all its leaves, in tiles."""
    component_stats = tips.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("node", "size")).alias("membership"),
    )
    layouts = component_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("rows"),
        F.ceil(F.sum("size") / tile_shingles).alias("columns"),
        F.struct(F.bit_xor("membership"), F.min("component")).alias("membership"),
    )
    # Deduplicate buckets by membership, since buckets from different bands often have the same members.
    layout = F.min(F.struct("bucket", "largest", "rows", "columns")).alias("layout")
    tips = join_summary(
        tips,
        layouts.filter("rows > 0").groupBy("membership").agg(layout).select("layout.*"),
        "bucket",
    )

    def hash_to_tile(num_tiles_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), num_tiles_col)

    def replicate_to_tiles(num_tiles_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_tiles_col) - 1))

    probes = tips.filter("component <> largest")
    probes = probes.select(
        "bucket",
        hash_to_tile("rows"),
        replicate_to_tiles("columns"),
        F.lit(True),
        "node",
        "component",
    )
    candidates = tips.select(
        "bucket",
        replicate_to_tiles("rows"),
        hash_to_tile("columns"),
        F.lit(False),
        "node",
        "component",
    )
    tiles = probes.union(candidates).toDF(
        "bucket", "row", "column", "is_stray", "node", "component"
    )
    tiles = tiles.join(sets.hint("merge"), "node").groupBy("bucket", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _tile_links(tile, threshold), "node long, root long"
    )


def _tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each probe (`is_stray`) with the tile's candidates and emit one edge per component it merges with."""
    shingles = tile["shingles"].combine_chunks()
    offsets = list_offsets(shingles)
    sizes = np.diff(offsets)
    hashes, shingle_ids = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    is_probe = tile["is_stray"].to_numpy()
    components = tile["component"].to_numpy().copy()
    candidates = np.flatnonzero(~is_probe)
    candidate_shingle_ids = shingle_ids[np.repeat(~is_probe, sizes)]
    candidate_offsets = np.append(0, np.cumsum(sizes[candidates]))

    edges = []
    for probe in np.flatnonzero(is_probe):
        in_other_component = components[candidates] != components[probe]
        if not in_other_component.any():
            continue
        in_probe = np.zeros(len(hashes), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        intersection_sizes = sums(
            in_probe.take(candidate_shingle_ids), candidate_offsets
        ).astype(np.int64)
        matches = candidates[
            in_other_component
            & _is_similar(
                intersection_sizes, sizes[probe], sizes[candidates], threshold
            )
        ]
        if len(matched_components := np.unique(components[matches])):
            edges += [
                (component, components[probe]) for component in matched_components
            ]
            components[np.isin(components, matched_components)] = components[probe]
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "root": roots})
