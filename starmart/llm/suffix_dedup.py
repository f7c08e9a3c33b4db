"""Exact substring deduplication using a distributed sort of a sparse suffix array.

Sorting the suffix at every byte would shuffle hundreds of times the corpus size. Only suffixes at anchors are
needed (see `starmart.llm.anchors`), and only if their fixed-length prefix (`lead`) is duplicated. Each carries the
bytes its windows cover: `ahead`, read forwards from the start of that prefix, and `behind`, read backwards from
its end. A window consists of a prefix of each, and is a duplicate if and only if another suffix shares both.

1. Range-partition the suffixes by their leading bytes using sampled boundaries. This spreads a frequent passage
   over as many buckets as it needs.
2. Sort each bucket with multikey quicksort. Duplicates are runs of adjacent suffixes with a long enough longest
   common prefix (LCP) in both directions.
3. A window can have a duplicate in another bucket only if its `ahead` part is a prefix of the bucket's first or
   last suffix. Repeat steps 1 and 2 in the reverse direction with one suffix per such window.
4. Compare the few windows that touch a bucket boundary in both passes by grouping on their bytes.

Hashes are only used to select and filter suffixes; every duplicate is verified by byte comparison.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.anchors import Anchors, find_anchors
from starmart.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    list_offsets,
    parent_indices,
    rebatch_by_bytes,
    sums,
)
from starmart.llm.runtime import Batches, map_batches, row_key, materialize_to_storage
from starmart.llm.string_sort import Strings, multikey_quicksort
from starmart.operators.sizing import get_shuffle_partitions
from starmart.session import overridden

PREFIX_BYTES = 32
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

_ROW_KEY_FIELD = "row struct<doc_id: long, text_hash: long>"
# Output of each stage: a row is either a suffix that still needs comparing or a duplicate span.
_FINDINGS_SCHEMA = (
    f"{_ROW_KEY_FIELD}, place long, ahead binary, behind binary, start long, end long"
)
_BATCH_BYTES = 2**21
# Spark samples three times this many suffixes per bucket, so bucket sizes vary by about 20%.
_RANGE_SAMPLE_CONF = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "10"}


@dataclass(frozen=True)
class _SuffixConfig:
    """Window length, anchor prefix length (`lead`), and whether `ahead` runs towards the start of the text."""

    window: int
    lead: int
    mirrored: bool = False

    def other_part(self, part_length):
        """Return the length of a window's `behind` part given that of its `ahead` part, or vice versa."""
        return self.window + self.lead - part_length

    def window_start(self, position, ahead_length):
        """Return the start offset of the window extending `ahead_length` bytes from the anchor at `position`."""
        return (
            position + self.lead - ahead_length
            if self.mirrored
            else position + ahead_length - self.window
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, even overlapping ones and those within one document; substrings never cross
    documents. Each output row has `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (end-exclusive),
    and the `kept` bytes, which may contain partial characters. Null text is treated as empty. Every row is a
    separate document regardless of its id, so duplicate rows match each other.

    Args:
        bucket_suffixes: approximate number of suffixes a task sorts at once.
    """
    texts = docs.select(row_key(docs).alias("row"), F.col("text").cast("string"))
    shape = _SuffixConfig(min_bytes, min(PREFIX_BYTES, math.ceil(min_bytes / 4)))
    findings = [materialize_to_storage(_candidate_suffixes(texts, shape))]
    for mirrored in (False, True):
        shape = _SuffixConfig(shape.window, shape.lead, mirrored)
        suffixes = (
            findings[-1]
            .dropna(subset="place")
            .select("row", "place", "ahead", "behind")
        )
        if mirrored:
            suffixes = suffixes.toDF("row", "place", "behind", "ahead")
        findings.append(_compare_in_buckets(suffixes, shape, bucket_suffixes))

    spans = [df.dropna(subset="start").select("row", "start", "end") for df in findings]
    spans.append(_repeats_across_boundaries(findings[-1].dropna(subset="place"), shape))
    spans_by_doc = (
        reduce(DataFrame.union, spans)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return map_batches(
        texts.join(spans_by_doc.hint("merge"), "row", "left"),
        _remove_spans,
        RESULT_SCHEMA,
    )


def _candidate_suffixes(texts: DataFrame, shape: _SuffixConfig) -> DataFrame:
    """Extract the suffixes at anchors, skipping those whose prefix is unique among all anchors in the corpus."""

    def emit_prefix_hashes(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            for anchors in find_anchors(data, offsets, shape.window, shape.lead):
                positions = anchors.place - offsets[anchors.text]
                yield pa.record_batch(
                    {
                        "lead": anchors.lead_hash,
                        "row": batch["row"].take(anchors.text),
                        "place": positions,
                    }
                )

    def emit_suffixes(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            is_unique = np.zeros(len(data), bool)
            is_unique[
                offsets[parent_indices(list_offsets(batch["lone"]))]
                + batch["lone"].flatten().to_numpy()
            ] = True
            for anchors in find_anchors(data, offsets, shape.window, shape.lead):
                yield from _extract_suffixes(
                    batch["row"],
                    data,
                    offsets,
                    anchors[~is_unique[anchors.place]],
                    shape.lead,
                )

    location_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "place")
    ]
    anchors_df = map_batches(
        texts, emit_prefix_hashes, f"lead long, {_ROW_KEY_FIELD}, place long"
    ).select("lead", "row.*", "place")
    unique_df = (
        anchors_df.groupBy("lead")
        .agg(F.count("*").alias("count"), *location_aggs)
        .filter("count = 1")
    )
    unique_by_doc = unique_df.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg(
        F.collect_list("place").alias("lone")
    )
    return map_batches(
        texts.join(unique_by_doc.hint("merge"), "row", "left"),
        emit_suffixes,
        _FINDINGS_SCHEMA,
    )


def _extract_suffixes(
    row_keys: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: Anchors,
    prefix_length: int,
) -> Batches:
    """Emit spans for local duplicates (e.g. copied or periodic text) and one copy of each distinct suffix."""
    if not len(anchors.place):
        return
    chunk_start = anchors.start.min()
    chunk_end = anchors.end.max()
    chunk = data[chunk_start:chunk_end]
    prefix_ends = anchors.place + prefix_length
    doc_starts = offsets[anchors.text]
    ahead = Strings.cut(
        chunk, anchors.place - chunk_start, anchors.end - anchors.place
    ).column()
    behind = Strings.cut(
        chunk[::-1], chunk_end - prefix_ends, prefix_ends - anchors.start
    ).column()
    ahead_codes, behind_codes = (
        column.dictionary_encode().indices.to_numpy().astype(np.int64)
        for column in (ahead, behind)
    )
    is_duplicate, is_first = _flag_duplicates(ahead_codes * len(ahead) + behind_codes)

    doc_indices, starts, ends = _merged(
        anchors.text[is_duplicate],
        anchors.start[is_duplicate],
        anchors.end[is_duplicate],
    )
    yield _span_findings(
        row_keys.take(doc_indices),
        starts - offsets[doc_indices],
        ends - offsets[doc_indices],
    )
    yield _suffix_findings(
        row_keys.take(anchors.text), anchors.place - doc_starts, ahead, behind
    ).filter(is_first)


def _compare_in_buckets(
    suffixes: DataFrame, shape: _SuffixConfig, bucket_suffixes: int
) -> DataFrame:
    """Run and materialize one pass. Range keys are kept short because Spark collects their sample on the driver."""
    n_buckets = max(
        get_shuffle_partitions(suffixes), math.ceil(suffixes.count() / bucket_suffixes)
    )
    partitioned_df = suffixes.repartitionByRange(
        n_buckets, "ahead", F.xxhash64("behind"), F.xxhash64("row", "place")
    )
    with overridden(suffixes.sparkSession, _RANGE_SAMPLE_CONF):
        return materialize_to_storage(
            map_batches(
                partitioned_df, partial(_compare_bucket, shape), _FINDINGS_SCHEMA
            )
        )


def _compare_bucket(shape: _SuffixConfig, batches: Batches) -> Batches:
    """Emit the duplicate spans within a bucket, and trimmed suffixes for its distinct boundary windows."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    bucket = bucket.take(multikey_quicksort(Strings.of_column(bucket["ahead"])))
    ahead = Strings.of_column(bucket["ahead"])
    behind = Strings.of_column(bucket["behind"])
    behind_order = multikey_quicksort(behind)
    behind_rank = np.argsort(behind_order)
    ahead_lcp = ahead.shared_with_previous()
    behind_lcp = behind[behind_order].shared_with_previous()

    lcp_with_first = np.minimum.accumulate(np.append(ahead.lengths[0], ahead_lcp[1:]))
    lcp_with_last = np.minimum.accumulate(
        np.append(ahead_lcp[1:], ahead.lengths[-1])[::-1]
    )[::-1]
    boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)
    # Bound the `ahead` lengths of windows that may have a duplicate in this bucket, then in another bucket.
    min_local_length = shape.other_part(
        np.maximum(behind_lcp, np.roll(behind_lcp, -1))[behind_rank]
    )
    max_local_length = np.maximum(ahead_lcp, np.roll(ahead_lcp, -1))
    min_length = shape.other_part(behind.lengths)
    boundary_indices = np.flatnonzero(min_length <= boundary_lcp)

    duplicates = _LengthRanges(len(bucket))
    unresolved = _LengthRanges(len(bucket))
    for length in range(shape.lead, shape.window + 1):
        candidates = np.flatnonzero(
            (min_local_length <= length) & (length <= max_local_length)
        )
        ahead_groups = np.cumsum(ahead_lcp < length)
        behind_groups = np.cumsum(behind_lcp < shape.other_part(length))
        is_duplicate, is_first = _flag_duplicates(
            ahead_groups[candidates] * (len(bucket) + 1)
            + behind_groups[behind_rank[candidates]]
        )
        duplicates.add(candidates[is_duplicate], length)
        boundary_matches = boundary_indices[
            (min_length[boundary_indices] <= length)
            & (length <= boundary_lcp[boundary_indices])
        ]
        unresolved.add(
            boundary_matches[
                np.isin(
                    boundary_matches, candidates[~is_first], invert=True, kind="table"
                )
            ],
            length,
        )

    positions = bucket["place"].to_numpy()
    indices, lengths = duplicates.filled()
    starts = shape.window_start(positions[indices], lengths)
    yield _span_findings(
        bucket["row"].take(indices),
        starts.min(axis=0),
        starts.max(axis=0) + shape.window,
    )
    indices, (min_ahead, max_ahead) = unresolved.filled()
    parts = Strings(ahead.rows[indices], max_ahead), Strings(
        behind.rows[indices], shape.other_part(min_ahead)
    )
    yield _suffix_findings(
        bucket["row"].take(indices),
        positions[indices],
        *(part.column() for part in parts),
    )


class _LengthRanges:
    """Tracks the minimum and maximum length per suffix. Lengths must be added in ascending order."""

    def __init__(self, n_suffixes: int):
        self._least, self._greatest = self._both = np.zeros((2, n_suffixes), np.int64)

    def add(self, indices: np.ndarray, length: int) -> None:
        self._least[indices[self._least[indices] == 0]] = length
        self._greatest[indices] = length

    def filled(self) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(self._least)
        return indices, self._both[:, indices]


def _repeats_across_boundaries(suffixes: DataFrame, shape: _SuffixConfig) -> DataFrame:
    """Find duplicate spans across buckets. Groups stay small since each bucket emits few copies of a window."""
    length = F.col("length")
    lengths = F.sequence(shape.other_part(F.length("behind")), F.length("ahead"))
    windows = suffixes.withColumn("length", F.explode(lengths))
    window_spec = Window.partitionBy(
        F.substring("ahead", 1, length),
        F.substring("behind", 1, shape.other_part(length)),
    )
    duplicates = windows.withColumn("copies", F.count("*").over(window_spec)).filter(
        "copies > 1"
    )
    start = shape.window_start(F.col("place"), length)
    return duplicates.select(
        "row", start.alias("start"), (start + shape.window).alias("end")
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        doc_indices = parent_indices(list_offsets(batch["spans"]))
        starts, ends = (
            offsets[doc_indices] + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()
        )
        doc_indices, starts, ends = _merged(doc_indices, starts, ends)
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        n_removed = sums(ends - starts, span_offsets)
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["row"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": list_column(spans, span_offsets),
                "kept": binary_column(
                    data[keep_mask], offsets - np.append(0, np.cumsum(n_removed))
                ),
            }
        )


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs more than once, and whether it is the first occurrence."""
    order = np.argsort(keys, kind="stable")
    adjacent_equal = np.diff(keys[order]) == 0
    has_later_duplicate = np.zeros(len(keys), bool)
    is_first = np.ones(len(keys), bool)
    is_first[order[1:][adjacent_equal]] = False
    has_later_duplicate[order[:-1][adjacent_equal]] = True
    return has_later_duplicate | ~is_first, is_first


def _merged(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans over concatenated documents, merging overlapping or adjacent ones within each document."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return doc_indices[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _span_findings(
    row_keys: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    null_bytes = pa.nulls(len(row_keys), pa.binary())
    suffix_columns = {
        "place": pa.nulls(len(row_keys), pa.int64()),
        "ahead": null_bytes,
        "behind": null_bytes,
    }
    return pa.record_batch(
        {"row": row_keys, **suffix_columns, "start": starts, "end": ends}
    )


def _suffix_findings(
    row_keys: pa.Array, positions: np.ndarray, ahead: pa.Array, behind: pa.Array
) -> pa.RecordBatch:
    span_columns = dict.fromkeys(["start", "end"], pa.nulls(len(row_keys), pa.int64()))
    return pa.record_batch(
        {
            "row": row_keys,
            "place": positions,
            "ahead": ahead,
            "behind": behind,
            **span_columns,
        }
    )
