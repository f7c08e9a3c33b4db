"""Build an inverted index shard and search it with block-max WAND (Ding and Suel, SIGIR 2011).

A shard's documents are ordered so that similar ones form *sections*, and each section is split into blocks shared
by all its posting lists. Each query tracks a threshold, its k-th best score so far, and prunes at two levels:

- If the maximum scores of its posting lists sum to less than the threshold, it skips the section unread.
- Otherwise it scans the blocks in order. WAND may advance the lists in any order; here the short ones are
  always scored first, while the long ones, which hold most postings, are bounded by their block maximum. A
  document whose upper bound reaches the threshold is a pivot. Blocks without a pivot are skipped; in the rest the
  long lists are scored, and the resulting hits raise the threshold.

Queries are processed in batches so that each step is one vectorized operation. Pruning uses single precision with
a margin for rounding error, and the remaining candidates are rescored in double precision.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starmart.llm.arrays import (
    hash_values,
    list_column,
    lengths_to_offsets,
    parent_indices,
    compress_ints,
    slice_by_size,
    concat_ranges,
    run_offsets,
    sums,
    decompress_ints,
)
from starmart.llm.text import words

SHARD_SCHEMA = (
    "doc_ids array<long>, n_words long, lengths binary, sections binary, terms array<string>, "
    "doc_counts array<int>, documents binary, frequencies binary"
)
SCORE_DECIMALS = 6
BLOCK_DOCS = 256
# A posting list is long if it contains at least 1 / LONG_LIST_DIVISOR of its section's documents.
LONG_LIST_DIVISOR = 20
# Approximate number of (query, document) scores per query batch when searching a section.
SCORES_PER_BATCH = 2**20
# Short lists are accumulated in batches of about this many postings and scores, to fit in the CPU cache.
POSTINGS_PER_BATCH = 2**15

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_HITS = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


def build_shard(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build an inverted index as one row of `SHARD_SCHEMA`. Within a section, longer documents come first."""
    tokens, offsets = words(texts)
    encoded = tokens.dictionary_encode()
    n_docs = len(texts)
    term_doc_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * n_docs + parent_indices(offsets)
    )
    runs = run_offsets(term_doc_keys)
    (terms, documents), frequencies = np.divmod(
        term_doc_keys[runs[:-1]], n_docs
    ), np.diff(runs)

    lengths = np.diff(offsets)
    doc_counts = np.bincount(terms).astype(np.int32)
    is_frequent = frequencies * 100 >= lengths[documents]
    sections = _assign_sections(terms[is_frequent], documents[is_frequent], n_docs)
    order = np.lexsort([-lengths, sections])
    return pa.record_batch(
        {
            "doc_ids": list_column(doc_ids.take(order), [0, n_docs]),
            "n_words": [len(tokens)],
            "lengths": [compress_ints(lengths[order])],
            "sections": [compress_ints(run_offsets(sections[order]))],
            "terms": list_column(encoded.dictionary, [0, len(doc_counts)]),
            "doc_counts": list_column(doc_counts, [0, len(doc_counts)]),
            "documents": [compress_ints(np.argsort(order)[documents])],
            "frequencies": [compress_ints(frequencies)],
        }
    )


def _assign_sections(
    terms: np.ndarray, documents: np.ndarray, n_docs: int
) -> np.ndarray:
    """Greedily assign sections by the term frequent in the most unassigned documents, often grouping by language."""
    sections = np.full(n_docs, n_docs)
    while len(terms) and (counts := np.bincount(terms)).max() >= BLOCK_DOCS:
        sections[documents[terms == counts.argmax()]] = np.count_nonzero(
            sections < n_docs
        )
        is_unassigned = sections[documents] == n_docs
        terms = terms[is_unassigned]
        documents = documents[is_unassigned]
    return sections


class ShardSearcher:
    """Searches a shard using precomputed impacts: a term's BM25 score in a document, excluding the term weight."""

    def __init__(
        self,
        shards: pa.RecordBatch,
        row: int,
        average_length: float,
        k1: float,
        b: float,
    ):
        self._doc_ids = shards["doc_ids"][row].values.to_numpy()
        self._terms = pd.Index(hash_values(shards["terms"][row].values))
        lengths, section_offsets, documents, frequencies = (
            decompress_ints(shards[name][row].as_py())
            for name in ("lengths", "sections", "documents", "frequencies")
        )
        terms = parent_indices(
            lengths_to_offsets(shards["doc_counts"][row].values.to_numpy())
        )
        saturation = k1 * (1 - b + b * lengths / average_length)
        impacts = frequencies * (k1 + 1) / (frequencies + saturation[documents])
        self.sections = []
        for first, end in pairwise(section_offsets):
            postings = np.flatnonzero((first <= documents) & (documents < end))
            self.sections.append(
                _Section(
                    first,
                    end,
                    len(self._terms),
                    terms[postings],
                    documents[postings],
                    impacts[postings],
                )
            )

    def top_k(
        self,
        term_hashes: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        floors: np.ndarray,
        k: int,
        term_indices: np.ndarray | slice = slice(None),
    ) -> Hits:
        """Return (query index, doc_id, score) for each query's top k documents that reach its score floor.

        Args:
            term_hashes, weights, offsets: the flattened terms of all queries, with per-query offsets.
            floors: per query, a score that k documents in other shards are known to reach, or 0.
            term_indices: flattened per-query indices into `term_hashes` and `weights`, if queries share entries.
        """
        terms, weights = (
            self._terms.get_indexer(term_hashes)[term_indices],
            weights[term_indices],
        )
        section_hits = [
            hits
            for section in self.sections
            for hits in section.search(terms, weights, offsets, floors, k)
        ]
        queries, documents, scores = map(np.concatenate, zip(_NO_HITS, *section_hits))
        doc_ids = self._doc_ids[documents]
        scores = scores.round(SCORE_DECIMALS)
        ranked = np.lexsort([doc_ids, -scores, queries])
        ranked = ranked[concat_ranges(0, np.diff(run_offsets(queries[ranked]))) < k]
        return queries[ranked], doc_ids[ranked], scores[ranked]


class _Section:
    """Posting lists for a range of documents. Per-term arrays end with an empty sentinel for unknown terms (-1)."""

    def __init__(
        self,
        first: int,
        end: int,
        n_terms: int,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self._first = first
        self._size = end - first
        self.blocks_opened = 0
        self._maxima = np.zeros(n_terms + 1)
        np.maximum.at(self._maxima, terms, impacts)
        doc_counts = np.bincount(terms, minlength=n_terms + 1)
        is_long = doc_counts >= max(self._size / LONG_LIST_DIVISOR, 2)
        in_long_list = is_long[terms]

        is_short = ~is_long & (doc_counts > 0)
        # Long lists are numbered from 0 upwards, short ones from -1 downwards.
        self._list_of = np.where(
            is_long, np.cumsum(is_long) - 1, -np.cumsum(is_short)
        ).astype(np.int32)
        self._short_offsets = lengths_to_offsets(doc_counts[is_short]).astype(np.int32)
        self._short_documents = (documents[~in_long_list] - first).astype(
            np.min_scalar_type(-self._size)
        )
        self._short_impacts = impacts[~in_long_list]
        self._long_impacts = np.zeros((self._size, is_long.sum()))
        self._long_impacts[
            documents[in_long_list] - first, self._list_of[terms[in_long_list]]
        ] = impacts[in_long_list]
        self._block_starts = np.arange(0, self._size, BLOCK_DOCS)
        self._blocks = np.split(
            self._long_impacts.astype(np.float32), self._block_starts[1:]
        )
        self._block_maxima = np.array([block.max(axis=0) for block in self._blocks])
        # Twice the worst-case single-precision relative error of summing one positive product per long list.
        self._margin = (is_long.sum() + 4) * 2.0**-23

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> list[Hits]:
        """Return (query, document, score) for every candidate for a query's top k."""
        maxima = self._maxima.take(terms)
        is_present = maxima > 0
        is_active = sums(
            np.multiply(maxima, weights, out=maxima), offsets
        ) >= self._threshold(floors)
        active_queries = np.flatnonzero(is_active)
        term_indices = np.flatnonzero(
            is_present & np.repeat(is_active, np.diff(offsets))
        )
        offsets = np.append(
            np.searchsorted(term_indices, offsets[active_queries]), len(term_indices)
        )
        hits = []
        batch_size = max(SCORES_PER_BATCH // max(self._long_impacts.shape), 1)
        for start in range(0, len(active_queries), batch_size):
            batch_queries = active_queries[start : start + batch_size]
            batch_offsets = offsets[start : start + batch_size + 1]
            batch_indices = term_indices[batch_offsets[0] : batch_offsets[-1]]
            list_ids = self._list_of.take(terms.take(batch_indices))
            queries, documents, scores = self._walk(
                list_ids,
                weights.take(batch_indices),
                batch_offsets - batch_offsets[0],
                floors[batch_queries],
                k,
            )
            hits.append((batch_queries[queries], self._first + documents, scores))
        return hits

    def _walk(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Hits:
        long_indices = np.flatnonzero(list_ids >= 0)
        short_indices = np.flatnonzero(list_ids < 0)
        long_weights = np.zeros((len(floors), self._long_impacts.shape[1]))
        long_weights[
            parent_indices(np.searchsorted(long_indices, offsets)),
            list_ids.take(long_indices),
        ] = weights.take(long_indices)
        long_weights_f32 = long_weights.astype(np.float32)
        short_scores, short_maxima = self._short_list_scores(
            ~list_ids.take(short_indices),
            weights.take(short_indices),
            np.searchsorted(short_indices, offsets),
        )
        upper_bounds = self._block_maxima @ long_weights_f32.T + short_maxima

        top_scores = np.repeat(floors[:, None], k, axis=1)
        thresholds = self._threshold(floors)
        hits = [_NO_HITS]
        for start, block, upper_bound, short_maximum in zip(
            self._block_starts, self._blocks, upper_bounds, short_maxima
        ):
            active_queries = np.flatnonzero(upper_bound >= thresholds)
            self.blocks_opened += len(active_queries)
            long_scores = block @ long_weights_f32.take(active_queries, axis=0).T
            competitive = np.flatnonzero(
                long_scores.max(axis=0) + short_maximum[active_queries]
                >= thresholds[active_queries]
            )
            active_queries = active_queries[competitive]
            scores = (
                short_scores[active_queries, start : start + BLOCK_DOCS]
                + long_scores[:, competitive].T
            )
            has_hit = scores.max(axis=1) >= thresholds[active_queries]
            if has_hit.any():
                hit_queries, scores = active_queries[has_hit], scores[has_hit]
                top_scores[hit_queries] = np.partition(
                    np.hstack([top_scores[hit_queries], scores]), -k, axis=1
                )[:, -k:]
                thresholds[hit_queries] = self._threshold(top_scores[hit_queries, 0])
                rows, columns = np.nonzero(scores >= thresholds[hit_queries, None])
                hits.append((hit_queries[rows], start + columns, scores[rows, columns]))

        queries, documents, scores = map(np.concatenate, zip(*hits))
        queries, documents = (
            indices[scores >= thresholds[queries]] for indices in (queries, documents)
        )
        (rows, row_inverse), (columns, column_inverse) = np.unique_inverse(
            queries
        ), np.unique_inverse(documents)
        long_scores = long_weights[rows] @ self._long_impacts[columns].T
        return (
            queries,
            documents,
            long_scores[row_inverse, column_inverse] + short_scores[queries, documents],
        )

    def _short_list_scores(
        self, list_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the short-list score per (query, document) and its maximum per (block, query)."""
        n_queries = len(offsets) - 1
        starts = self._short_offsets.take(list_ids)
        lengths = self._short_offsets[1:].take(list_ids).astype(np.int64) - starts
        scores = np.empty((n_queries, self._size))
        maxima = np.empty((n_queries, len(self._blocks)))
        postings_per_query = sums(lengths, offsets)
        for query_slice in slice_by_size(
            postings_per_query + self._size, POSTINGS_PER_BATCH
        ):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            batch_scores = scores[query_slice]
            postings = concat_ranges(starts[term_slice], lengths[term_slice])
            flat_indices = np.repeat(
                np.arange(0, batch_scores.size, self._size),
                postings_per_query[query_slice],
            )
            flat_indices += self._short_documents.take(postings)
            contributions = np.repeat(weights[term_slice], lengths[term_slice])
            contributions *= self._short_impacts.take(postings)
            batch_scores[:] = np.bincount(
                flat_indices, contributions, batch_scores.size
            ).reshape(batch_scores.shape)
            np.maximum.reduceat(
                batch_scores, self._block_starts, axis=1, out=maxima[query_slice]
            )
        return scores, maxima.T

    def _threshold(self, scores: np.ndarray) -> np.ndarray:
        """Return the minimum score that could tie with each of `scores` after rounding; always positive."""
        return np.maximum(
            scores * (1 - self._margin) - 10.0**-SCORE_DECIMALS, np.finfo(float).tiny
        )
