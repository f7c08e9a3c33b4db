"""Spark helpers for the corpus operators: Arrow tasks, materialized intermediates and size-aware joins."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import byte_lengths, slice_by_size
from starmart.operators.sizing import estimate_plan_bytes
from starmart.session import overridden
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# At this row count, a table with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_REPARTITION_BYTES_PER_CORE = 16 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size, unless the session already sets it.

    Spark's default limit lets a batch of documents reach tens of megabytes. Both the executor and its worker hold
    several off-heap copies of each batch, and retain that memory for later tasks.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply `task` with `mapInArrow`, making this package available on the workers first."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    batch_bytes: int = 2**20,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls `compute` on at most `batch_bytes` of text at a time, or on one oversized text."""
    prepare_workers(spark)

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[chunk])
                for chunk in slice_by_size(byte_lengths(texts), batch_bytes)
            ]
        )

    text_udf = F.arrow_udf(compute_in_chunks, returns)
    return lambda text: text_udf(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def materialize_to_storage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to `path` (shared scratch storage by default) and read them back, so they survive executor loss.

    Upstream shuffle files are not needed after the write, so Spark is configured to delete them immediately.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'corpus')}/rows"
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized table if its row count allows, else a sort-merge join."""
    return (
        F.broadcast(table)
        if table.count() <= MAX_BROADCAST_ROWS
        else table.hint("merge")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join key may be heavily skewed, to a narrow per-key aggregate.

    The aggregate is materialized first and broadcast if it is small. Otherwise adaptive query execution can split
    the skewed partitions, which it cannot do for a join that directly follows an aggregation.
    """
    return rows.join(broadcast_if_small(materialize_to_storage(summary)), on, how)


def select_id_and_text(docs: DataFrame, *others: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and the given columns, to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *others
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in the materialized table `excluded`, using a null-safe anti join."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key for text spans. Its text hash distinguishes rows with duplicate or null ids."""
    text_hash = F.xxhash64(docs["text"].cast("string"))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small input that has too few files to keep the cluster busy. Large inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(rows.inputFiles()) < cores / 2
        and estimate_plan_bytes(rows) <= cores * _REPARTITION_BYTES_PER_CORE
    ):
        return rows.repartition(cores)
    return rows


def repartition_per_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file list to about one file per task."""
    return files.repartitionByRange(max(files.count(), 1), *files.columns)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads from within a task."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Create a file on shared storage from within a task. No compression is applied, regardless of the extension."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)
