"""Exact top-k BM25 search over a sharded inverted index.

Each corpus partition is indexed locally, so no text is shuffled. All shards score with the same corpus-wide
statistics, so their results are comparable and can be merged exactly. Queries are packed into blocks on shared
storage, and one task per shard streams them through `starmart.llm.wand`.

Shards are searched in waves, each several times larger than the last. A wave uses the k-th best result so far as its
initial threshold, so it skips more blocks and returns only a few documents per query in total, rather than k per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    hash_values,
    list_column,
    list_offsets,
    parent_indices,
    compress_ints,
    rebatch_by_bytes,
    run_offsets,
    decompress_ints,
)
from starmart.llm.runtime import (
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    open_file,
    materialize_to_storage,
)
from starmart.llm.text import words
from starmart.llm.wand import SHARD_SCHEMA, ShardSearcher, build_shard
from starmart.operators.ordering import with_row_number

HIT_SCHEMA = "query_id long, doc_id long, score double"

_WAVE_GROWTH = 8
_QUERIES_PER_READ = 2_048
_BLOCK_SCHEMA = (
    "query_ids array<long>, floors array<double>, last_ids array<long>, hashes array<long>, weights array<double>, "
    "codes binary, offsets binary"
)


@dataclass(frozen=True)
class SearchIndex:
    """The materialized index shards of a corpus, and each term's corpus-wide document frequency (`doc_count`)."""

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, shard_bytes: int = 16 * 2**20
    ) -> "SearchIndex":
        """Index the lowercased words of `text` into a new `folder`, in shards of at most `shard_bytes` of text.

        Null text is treated as an empty document. Duplicate rows are counted and returned once per occurrence.
        Rows with a null `doc_id` are dropped, since a result could not identify them.
        """

        def build_shards(batches: Batches) -> Batches:
            return (
                build_shard(batch["doc_id"], batch["text"])
                for batch in rebatch_by_bytes(batches, shard_bytes, 256)
            )

        shards = map_batches(
            select_id_and_text(docs).dropna(subset="doc_id"), build_shards, SHARD_SCHEMA
        )
        shards = materialize_to_storage(
            shards.withColumn("part", F.spark_partition_id()), f"{folder}/shards"
        )
        shard_terms = shards.select(F.inline(F.arrays_zip("terms", "doc_counts"))).toDF(
            "term", "doc_count"
        )
        return cls(
            shards,
            materialize_to_storage(
                shard_terms.groupBy("term").agg(F.sum("doc_count").alias("doc_count")),
                f"{folder}/terms",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SearchIndex":
        """Load an existing index from `folder`."""
        return cls(
            spark.read.parquet(f"{folder}/shards"),
            spark.read.parquet(f"{folder}/terms"),
        )

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return (query_id, rank, doc_id, score) for the top k documents of each (query_id, text) in `queries`.

        A term's weight is its frequency in the query times its IDF, ln(1 + (N - n + 0.5) / (n + 0.5)), where n of
        the N documents contain it. Scores are rounded to six decimals, and ties go to the smaller `doc_id`. Only
        documents that share a term with the query are returned, so null or empty queries have no results. Rows with
        the same `query_id` are merged using each term's maximum frequency; rows with a null `query_id` are dropped.
        """
        documents, total_words = self.shards.agg(
            F.sum(F.size("doc_ids")), F.sum("n_words")
        ).first()
        top_hits = queries.sparkSession.createDataFrame([], HIT_SCHEMA).withColumn(
            "rank", F.lit(0)
        )
        if total_words:
            weighted_queries = materialize_to_storage(
                self._weighted(queries, documents)
            )
            n_blocks = max(math.ceil(weighted_queries.count() / _QUERIES_PER_READ), 1)
            open_shard = partial(
                ShardSearcher, average_length=total_words / documents, k1=k1, b=b
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
            )
            for wave in self._shards_by_wave():
                thresholds = top_hits.filter(F.col("rank") == k).select(
                    "query_id", "doc_id", "score"
                )
                wave_queries = weighted_queries.join(
                    thresholds, "query_id", "left"
                ).repartition(n_blocks, "query_id")
                files = materialize_to_storage(
                    map_batches(wave_queries, _pack_queries, _BLOCK_SCHEMA)
                ).inputFiles()
                hits = map_batches(
                    wave, partial(_search_shards, open_shard, files, k), HIT_SCHEMA
                )
                top_hits = materialize_to_storage(
                    hits.unionByName(top_hits.drop("rank"))
                    .withColumn("rank", rank)
                    .filter(F.col("rank") <= k)
                )
        return top_hits.select("query_id", "rank", "doc_id", "score")

    def _shards_by_wave(self) -> Iterator[DataFrame]:
        """Yield each wave's shards with one shard per task, regardless of the size of the source partitions."""
        shards = self.shards.withColumn("ids_hash", F.xxhash64("doc_ids"))
        shard_key = ["part", "ids_hash"]
        shard_numbers = materialize_to_storage(
            with_row_number(shards.select(shard_key).distinct(), shard_key, "number", 0)
        )
        for start, end in _waves(
            shard_numbers.count(), shards.sparkSession.sparkContext.defaultParallelism
        ):
            wave_keys = shard_numbers.filter(F.col("number").between(start, end - 1))
            partition_filter = F.col("part").between(
                *wave_keys.agg(F.min("part"), F.max("part")).first()
            )
            wave = shards.filter(partition_filter).join(
                broadcast_if_small(wave_keys), shard_key
            )
            yield wave.repartitionById(
                end - start, (F.col("number") - start).cast("int")
            )

    def _weighted(self, queries: DataFrame, documents: int) -> DataFrame:
        """Return each query's `terms` as (hash, weight) pairs, omitting terms that are not in the corpus."""

        def count_terms(batches: Batches) -> Batches:
            for batch in rebatch_by_bytes(batches, 2**20):
                tokens, offsets = words(batch["text"])
                encoded = tokens.dictionary_encode()
                row_term_pairs = np.sort(
                    parent_indices(offsets) << 32 | encoded.indices.to_numpy()
                )
                run_bounds = run_offsets(row_term_pairs)
                row_indices, term_codes = np.divmod(
                    row_term_pairs[run_bounds[:-1]], 2**32
                )
                term_columns = {
                    "term": encoded.dictionary.take(term_codes),
                    "hash": hash_values(encoded.dictionary)[term_codes],
                }
                yield pa.record_batch(
                    {
                        "query_id": batch["query_id"].take(row_indices),
                        **term_columns,
                        "count": np.diff(run_bounds),
                    }
                )

        query_texts = queries.select(
            F.col("query_id").cast("long"), F.col("text").cast("string")
        ).dropna()
        term_counts = map_batches(
            query_texts,
            count_terms,
            "query_id long, term string, hash long, count long",
        )
        weight = F.col("count") * F.log1p(
            (documents - F.col("doc_count") + 0.5) / (F.col("doc_count") + 0.5)
        )
        matched_terms = term_counts.join(self.terms.hint("merge"), "term")
        weights = matched_terms.groupBy("query_id", "hash").agg(
            F.max(weight).alias("weight")
        )
        return weights.groupBy("query_id").agg(
            F.collect_list(F.struct("hash", "weight")).alias("terms")
        )


def _waves(parts: int, cores: int) -> list[tuple[int, int]]:
    """Split `parts` shards into growing (start, end) ranges, the first just large enough to use much of the cluster."""
    bounds = [parts]
    while bounds[0] // _WAVE_GROWTH >= max(cores // 2, 1):
        bounds.insert(0, bounds[0] // _WAVE_GROWTH)
    return list(zip([0, *bounds], bounds))


def _pack_queries(batches: Batches) -> Batches:
    """Pack a partition's queries into a single `_BLOCK_SCHEMA` row.

    Every shard reads the row, so weighted terms are dictionary-encoded to keep it small.
    """
    if batches := [batch for batch in batches if batch.num_rows]:
        queries = pa.concat_batches(batches)
        hashes, weights = (
            field.to_numpy() for field in queries["terms"].flatten().flatten()
        )
        order = np.lexsort([hashes, weights])
        run_bounds = run_offsets(hashes[order], weights[order])
        codes = np.empty_like(order)
        codes[order], unique_indices = (
            parent_indices(run_bounds),
            order[run_bounds[:-1]],
        )
        list_values = {
            "query_ids": queries["query_id"],
            "floors": queries["score"].fill_null(0),
            "last_ids": queries["doc_id"].fill_null(2**63 - 1),
            "hashes": hashes[unique_indices],
            "weights": weights[unique_indices],
        }
        columns = {
            name: list_column(values, [0, len(values)])
            for name, values in list_values.items()
        }
        yield pa.record_batch(
            columns
            | {
                "codes": [compress_ints(codes)],
                "offsets": [compress_ints(list_offsets(queries["terms"]))],
            }
        )


def _query_blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    """Stream query blocks from Parquet files, one at a time."""
    for uri in files:
        with open_file(uri) as file:
            yield from pq.ParquetFile(file).iter_batches(1, use_threads=False)


def _search_shards(open_shard, files: list[str], k: int, batches: Batches) -> Batches:
    for shards in batches:
        for row_index in range(shards.num_rows):
            shard = open_shard(shards, row_index)
            for block in _query_blocks(files):
                yield _search_block(shard, block, k)


def _search_block(
    shard: ShardSearcher, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return up to k of the shard's documents per query that meet the query's (score, doc_id) threshold."""
    query_ids, min_scores, tiebreak_ids, hashes, weights = (
        block[name].flatten().to_numpy()
        for name in ("query_ids", "floors", "last_ids", "hashes", "weights")
    )
    codes, offsets = (
        decompress_ints(block[name][0].as_py()) for name in ("codes", "offsets")
    )
    row_indices, doc_ids, scores = shard.top_k(
        hashes, weights, offsets, min_scores, k, codes
    )
    hits = pa.record_batch(
        {"query_id": query_ids[row_indices], "doc_id": doc_ids, "score": scores}
    )
    return hits.filter(
        (scores > min_scores[row_indices])
        | (scores == min_scores[row_indices]) & (doc_ids <= tiebreak_ids[row_indices])
    )
