"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models share the same order, smoothing and vocabulary. The target model is trained on the target
documents and the background model on all documents. A document's score is its mean per-token target loss minus its
background loss, so a lower score means it is closer to the target than to the corpus as a whole.

The vocabulary and models grow with the corpus, so they stay distributed. The text is read once, in chunks. A join
gives each chunk its lexicon: the ids and corpus-wide counts of only the words it contains. Each chunk's n-gram
counts are then pre-aggregated and hash-partitioned into shards; each shard sums the partial counts and returns the
totals to each chunk. This limits skew: a word or n-gram costs one entry per chunk regardless of its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    list_column,
    mix,
    lengths_to_offsets,
    compress_ints,
    rebatch_by_bytes,
    run_offsets,
    sums,
    decompress_ints,
)
from starmart.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    materialize_to_storage,
)
from starmart.llm.text import words
from starmart.operators.ordering import with_row_number
from starmart.operators.sizing import get_shuffle_partitions

SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double, score double"

# Vocabulary ids start after these reserved ids. Id 0 is unused, so that n-grams of different orders do not collide.
_START, _UNKNOWN = 1, 2
_END_TOKEN = ""
_NGRAM_MASK = 2**62 - 1
_MODELS = ("target", "background")
_TARGET, _BACKGROUND = 0, 1


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size (including the end token) and per-model counts of tokens, unknown words and documents."""

    vocabulary: int
    tokens: list[int]
    unknown: list[int]
    documents: list[int]


@dataclass(frozen=True)
class _Chunk:
    """A batch of concatenated documents, dictionary-encoded as chunk-local word indices in `numbers`.

    These index into `ids`, the vocabulary ids (all below `base`), and `counts`, the per-model corpus-wide counts.
    """

    doc_ids: pa.Array
    in_target: np.ndarray
    offsets: np.ndarray
    numbers: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    base: int

    @classmethod
    def of_row(
        cls, batch: pa.Table | pa.RecordBatch, row_index: int, stats: _CorpusStats
    ) -> "_Chunk":
        compressed_cols = ("lengths", "in_target", "numbers", "lexicon")
        lengths, in_target, word_indices, known = (
            decompress_ints(batch[name][row_index].as_py()) for name in compressed_cols
        )
        deltas, ranks, *counts = known.reshape(4, -1)
        lexicon = np.array([_UNKNOWN, *stats.unknown])[:, None].repeat(
            word_indices.max() + 1, axis=1
        )
        lexicon[:, np.cumsum(deltas)] = _UNKNOWN + ranks, *counts
        doc_fields = (
            batch["doc_ids"][row_index].values,
            in_target.astype(bool),
            lengths_to_offsets(lengths),
        )
        return cls(
            *doc_fields,
            word_indices,
            lexicon[0],
            lexicon[1:],
            (_UNKNOWN + stats.vocabulary + 1) | 1,
        )

    @property
    def target_tokens(self) -> np.ndarray:
        return np.repeat(self.in_target, np.diff(self.offsets))

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For n from 2 to `order`, yield the n-gram ending at each token as an integer whose digits are word ids."""
        ngrams = lagged_ids = self.ids.take(self.numbers)
        for _ in range(1, order):
            lagged_ids = self.before(lagged_ids, _START)
            ngrams = (ngrams * self.base + lagged_ids) & _NGRAM_MASK
            yield ngrams


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 1_000.0,
    chunk_bytes: int = 8 * 2**20,
    shard_tokens: int = 3_000_000,
) -> DataFrame:
    """Return both mean losses in bits per token and their difference, `score`, for each row (see `SCORE_SCHEMA`).

    Tokens are a text's lowercased words plus an end token, so a null or empty text has one token. Each is scored
    with leave-one-out counts, so that a model does not favour its training data. Every row is counted and scored,
    including duplicates and null ids. With no target rows, the vocabulary is empty and the target model is uniform.
    Empty input gives an empty result.

    Args:
        is_target: true for the rows used to train the target model; null is treated as false.
        order: n-gram order, at least 2. N-grams are encoded as 62-bit integers, which is exact up to two billion
            distinct words for bigrams and 1.6 million for trigrams. Beyond that the encoding wraps and acts as a hash.
        min_count: minimum count in the target for a word to enter the vocabulary. Both models count and score
            all out-of-vocabulary words as a single unknown token.
        prior_weight: Dirichlet smoothing strength, as the pseudo-count given to the next lower order.
        chunk_bytes, shard_tokens: limits on the data a task holds in memory. They do not affect the results.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    docs = select_id_and_text(docs, is_target.eqNullSafe(True).alias("in_target"))
    chunks = materialize_to_storage(
        _encode_chunks(docs, chunk_bytes).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    lexicons, stats = _build_lexicons(_word_counts(chunks), min_count)
    chunks = chunks.drop("words", "counts").join(lexicons.hint("merge"), "chunk")

    num_shards = max(
        get_shuffle_partitions(docs),
        math.ceil(stats.tokens[_BACKGROUND] * (order - 1) / shard_tokens),
    )
    requests = _build_count_requests(chunks, stats, order, num_shards).repartitionById(
        num_shards, "shard"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "chunk long, shard int, totals binary"
    )

    def score(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return _score_chunk(
            _Chunk.of_row(chunk, 0, stats),
            chunk_responses,
            stats,
            order,
            num_shards,
            prior_weight,
        )

    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score, SCORE_SCHEMA)
    )


def _encode_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk with its dictionary-encoded documents, its distinct `words` and their local `counts`."""

    def encode(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            tokens, offsets = words(batch["text"])
            encoded = tokens.dictionary_encode()
            in_target = batch["in_target"].to_numpy(zero_copy_only=False)
            dictionary = pa.concat_arrays([pa.array([_END_TOKEN]), encoded.dictionary])
            word_indices = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0)
            lengths = np.diff(offsets) + 1
            counts = np.bincount(
                word_indices[in_target.repeat(lengths)], minlength=len(dictionary)
            ), np.bincount(word_indices)
            yield pa.record_batch(
                {
                    "doc_ids": list_column(batch["doc_id"], [0, batch.num_rows]),
                    "in_target": [compress_ints(in_target)],
                    "lengths": [compress_ints(lengths)],
                    "numbers": [compress_ints(word_indices)],
                    "words": pc.binary_join(
                        list_column(dictionary, [0, len(dictionary)]), " "
                    ),
                    "counts": [compress_ints(np.stack(counts))],
                }
            )

    schema = "doc_ids array<long>, in_target binary, lengths binary, numbers binary, words string, counts binary"
    return map_batches(docs, encode, schema)


def _word_counts(chunks: DataFrame) -> DataFrame:
    """Return one row of per-model counts for each chunk and distinct word."""

    def explode_words(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id, joined_words, counts in zip(*batch.columns):
                dictionary = pc.split_pattern(joined_words, " ").values
                key_cols = {
                    "chunk": pa.repeat(chunk_id, len(dictionary)),
                    "number": np.arange(len(dictionary)),
                    "word": dictionary,
                }
                yield pa.record_batch(
                    key_cols
                    | dict(zip(_MODELS, decompress_ints(counts.as_py()).reshape(2, -1)))
                )

    schema = "chunk long, number long, word string, target long, background long"
    return map_batches(chunks.select("chunk", "words", "counts"), explode_words, schema)


def _build_lexicons(
    chunk_counts: DataFrame, min_count: int
) -> tuple[DataFrame, _CorpusStats]:
    """Return a materialized `lexicon` of each chunk's in-vocabulary words, and the corpus statistics."""
    counts = materialize_to_storage(
        chunk_counts.groupBy("word").agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
    )
    is_end = F.col("word") == _END_TOKEN
    is_known = (F.col("target") >= min_count) | is_end

    def sum_counts(condition: Column) -> Column:
        return F.array(
            *(F.zeroifnull(F.sum(F.when(condition, F.col(model)))) for model in _MODELS)
        )

    stats = _CorpusStats(
        *counts.agg(
            F.count_if(is_known),
            sum_counts(F.lit(True)),
            sum_counts(~is_known),
            sum_counts(is_end),
        ).first()
    )
    # Assign the smallest ids to the most frequent words, so that n-gram deltas are small and compress well.
    vocabulary = with_row_number(
        counts.filter(is_known), [F.desc("background"), "word"], "rank"
    )
    known = chunk_counts.select("chunk", "number", "word").join(
        vocabulary.hint("merge"), "word"
    )
    return (
        materialize_to_storage(
            known.drop("word")
            .groupBy("chunk")
            .applyInArrow(_pack_lexicon, "chunk long, lexicon binary")
        ),
        stats,
    )


def _pack_lexicon(known: pa.Table) -> pa.Table:
    known = known.sort_by("number")
    word_indices, *entries = (
        known[name].to_numpy() for name in ("number", "rank", *_MODELS)
    )
    return pa.table(
        {
            "chunk": known["chunk"][:1],
            "lexicon": [
                compress_ints(np.stack([np.diff(word_indices, prepend=0), *entries]))
            ],
        }
    )


def _sort_by_shard(
    ngrams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably group sorted n-grams by shard, and the shard ids in that order."""
    shard_ids = (mix(ngrams.view(np.uint64)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _build_count_requests(
    chunks: DataFrame, stats: _CorpusStats, order: int, num_shards: int
) -> DataFrame:
    """Return one row per chunk and shard with its sorted, delta-encoded distinct n-grams and per-model counts."""

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, chunk_id in enumerate(batch["chunk"]):
                chunk = _Chunk.of_row(batch, row_index, stats)
                flagged_ngrams = np.sort(
                    np.concatenate(
                        [
                            ngrams << 1 | chunk.target_tokens
                            for ngrams in chunk.ngrams(order)
                        ]
                    )
                )
                runs = run_offsets(flagged_ngrams >> 1)
                ngrams, counts = flagged_ngrams[runs[:-1]] >> 1, np.stack(
                    [sums(flagged_ngrams & 1, runs), np.diff(runs)]
                )
                sort_indices, shard_ids = _sort_by_shard(ngrams, num_shards)
                bounds = run_offsets(shard_ids)
                indices_by_shard = [
                    sort_indices[start:end] for start, end in pairwise(bounds)
                ]
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk_id, len(indices_by_shard)),
                        "shard": shard_ids[bounds[:-1]].astype(np.int32),
                        "gaps": [
                            compress_ints(np.diff(ngrams[indices], prepend=0))
                            for indices in indices_by_shard
                        ],
                        "counts": [
                            compress_ints(counts.take(indices, axis=1))
                            for indices in indices_by_shard
                        ],
                    }
                )

    return map_batches(
        chunks, build_requests, "chunk long, shard int, gaps binary, counts binary"
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts across the corpus and return each chunk's totals in request order."""
    ngrams_by_chunk = [
        np.cumsum(decompress_ints(deltas)) for deltas in requests["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [
            decompress_ints(counts).reshape(2, -1)
            for counts in requests["counts"].to_pylist()
        ],
        axis=1,
    )
    _, inverse = np.unique(np.concatenate(ngrams_by_chunk), return_inverse=True)
    for model_counts in counts:
        model_counts[:] = np.bincount(inverse, model_counts).take(inverse)
    bounds = lengths_to_offsets([len(ngrams) for ngrams in ngrams_by_chunk])
    totals = pa.array(
        [compress_ints(counts[:, start:end]) for start, end in pairwise(bounds)]
    )
    return requests.select(["chunk", "shard"]).append_column("totals", totals)


def _score_chunk(
    chunk: _Chunk,
    responses: pa.Table,
    stats: _CorpusStats,
    order: int,
    num_shards: int,
    prior_weight: float,
) -> pa.Table:
    distinct_ngrams, inverse = np.unique(
        np.concatenate(list(chunk.ngrams(order))), return_inverse=True
    )
    totals_by_shard = [
        decompress_ints(totals).reshape(2, -1)
        for totals in responses.sort_by("shard")["totals"].to_pylist()
    ]
    positions = np.empty(len(distinct_ngrams), np.int64)
    positions[_sort_by_shard(distinct_ngrams, num_shards)[0]] = np.arange(
        len(distinct_ngrams)
    )
    totals = np.concatenate(totals_by_shard, axis=1)
    positions = positions.take(inverse).reshape(order - 1, -1)

    lengths, losses = np.diff(chunk.offsets), []
    for model, held_out in ((_TARGET, chunk.target_tokens), (_BACKGROUND, 1)):
        counts = chunk.counts[model].take(chunk.numbers)
        probs = (counts - held_out + 1) / (
            stats.tokens[model] - held_out + stats.vocabulary + 1
        )
        for ngram_positions in positions:
            context_counts = chunk.before(counts, stats.documents[model])
            counts = totals[model].take(ngram_positions)
            probs = (counts - held_out + prior_weight * probs) / (
                context_counts - held_out + prior_weight
            )
        losses.append(-sums(np.log2(probs), chunk.offsets) / lengths)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "in_target": chunk.in_target,
            "n_tokens": lengths,
            "target_loss": losses[_TARGET],
            "background_loss": losses[_BACKGROUND],
            "score": losses[_TARGET] - losses[_BACKGROUND],
        }
    )
