"""Corpus operators configured with production settings, each run over full tables in an input folder."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import warc
from starmart.llm.arrays import list_offsets
from starmart.llm.bpe import BytePairCodec
from starmart.llm.cross_entropy import cross_entropy_difference
from starmart.llm.decontamination import find_leaks, with_passages
from starmart.llm.language_id import fit_language_model, predict_language
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.runtime import (
    broadcast_if_small,
    ensure_parallelism,
    materialize_to_storage,
)
from starmart.llm.search import SearchIndex
from starmart.llm.secret_scan import RANDOM, find_secrets
from starmart.llm.suffix_dedup import remove_repeats
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import BatchTokenizer
from starmart.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to whole-file gzip archives, normalise them, and read each page's record back by offset."""
    folder = create_scratch_folder(spark, "archives")
    archives = warc.write_pages(
        ensure_parallelism(read_table(spark, sf_dir, "pages")), f"{folder}/whole"
    )
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(archives, f"{folder}/seekable"))
    )
    records = materialize_to_storage(
        records.withColumn("size", F.octet_length("payload").cast("long")).drop(
            "payload", "url", "date"
        )
    )
    payload_sizes = materialize_to_storage(
        records.dropna(subset="size")
        .groupBy("record_id")
        .max("size")
        .toDF("refers_to", "size")
    )
    revisits = (
        records.dropna(subset="refers_to")
        .drop("size")
        .join(payload_sizes.hint("merge"), "refers_to", "left")
    )
    return revisits.unionByName(records.filter("refers_to IS NULL")).select(
        warc.extract_page_id("record_id").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third is `held_out` from training so that accuracy can be measured."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        predict_language(spark, model, "text").alias("language"),
    )
    return predictions.select("doc_id", "held_out", "language.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items or long excerpts of them, with the item count and best match."""
    leaks = find_leaks(
        _read_documents(spark, sf_dir),
        with_passages(read_table(spark, sf_dir, "benchmark")),
    )
    overlap_sort_key = F.struct(
        F.col("distance") - F.col("item_chars"), "item_id", "distance", "item_chars"
    )
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(overlap_sort_key).alias("closest"),
    )
    doc_ids = read_table(spark, sf_dir, "documents").select("doc_id")
    return doc_ids.join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.col("closest.item_id").alias("closest_item"),
        F.col("closest.distance").alias("edit_distance"),
        F.col("closest.item_chars").alias("matched_chars"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(_read_documents(spark, sf_dir), shingle_words=4)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remaining text."""
    deduplicated = remove_repeats(_read_documents(spark, sf_dir), min_bytes=200)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 20th document. Self-matches are allowed."""
    docs = _read_documents(spark, sf_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs, create_scratch_folder(spark, "index")).search(
        queries, k=10
    )


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    target_labels = read_table(spark, sf_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    target_labels = broadcast_if_small(
        materialize_to_storage(
            target_labels.select("doc_id", F.lit(True).alias("good")).distinct()
        )
    )
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(target_labels, "doc_id", "left"), F.col("good")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as "kind:start:end", with counts and a digest of the pattern-based matches."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    return find_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    vocabulary = codec.vocabulary

    def summarize_tokens(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
        columns = {
            "n_tokens": token_lists.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in pairwise(list_offsets(token_lists))
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in vocabulary.value.decode(token_lists)
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    summary_udf = F.arrow_udf(
        summarize_tokens, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    summaries = _read_documents(spark, sf_dir).select(
        "doc_id", summary_udf(codec.encode("text")).alias("tokens")
    )
    return summaries.select("doc_id", "tokens.*")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Simple-8b token files and return each document's position with a checksum of the ids read back."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer = BatchTokenizer(
        tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID, by_word=True
    )
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, sf_dir, "documents"))
