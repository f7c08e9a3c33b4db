"""From raw documents to token ids: keep clear languages, drop near copies and benchmark leaks, redact, encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including any extra ones. All stages accept an empty DataFrame.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.bpe import tokenize
from starmart.llm.decontamination import decontaminate, with_passages
from starmart.llm.language_id import fit_language_model, filter_identified_languages
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path
from starmart.llm.runtime import ensure_parallelism, materialize_to_storage
from starmart.llm.secret_scan import redact_secrets
from starmart.session import get_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled rows, then drop texts that are null, have no letters or are ambiguous.

    Unlabelled rows can pass the filter, but if no row is labelled the model has no languages and the result is empty.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item or a long passage from one. Null and empty texts are kept."""
    return decontaminate(docs, with_passages(read_table(spark, sf_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` for the redacted rows. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level token ids, with a round-trip decoding check. Null texts produce no tokens."""
    return tokenize(docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's result is materialized as Parquet, in a subfolder of `output` named after the stage or, if
    `output` is not set, in the cluster's shared folder.
    """
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_to_storage(
            stage(spark, docs, sf_dir), output and f"{output}/{name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.inputs, arguments.output)
