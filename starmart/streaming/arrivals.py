"""Read input tables as streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sizing import estimate_plan_bytes
from starmart.sources.inputs import SCHEMAS, Inputs
from starmart.sources.scratch import create_scratch_folder

BYTES_PER_BATCH = 64 * 2**30
# Target input size per state partition.
BYTES_PER_STATE_PARTITION = 2**30
# Maximum batch size per state partition for aggregations with nearly one group per row. They hold each partition's
# share of the batch in memory, where it takes about fifty times its size on disk.
BATCH_BYTES_PER_PARTITION = 12 * 2**20


def read_file_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of the input `table`.

    Each micro-batch reads at most `bytes_per_batch`, or a single larger file, regardless of the backlog.
    """
    # By default Spark skips new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def replay(
    inputs: Inputs,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    min_batches: int = 1,
) -> DataFrame:
    """Replay a stored input table as a stream, for a backfill or a test run.

    Files are streamed in place. If the table is a single file, or the two limits require more batches than
    it has files, its rows are first copied unchanged into smaller files.
    """
    df, folder = inputs[table], inputs.path(table)
    files = df.inputFiles()
    num_batches = max(min_batches, math.ceil(estimate_plan_bytes(df) / bytes_per_batch))
    if len(files) < num_batches or files[0].endswith(f"/{table}.parquet"):
        folder = f"{create_scratch_folder(inputs.spark, 'replay')}/{table}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (4 * num_batches))
        ).parquet(folder)
        df = inputs.spark.read.schema(df.schema).parquet(folder)
    # Batches hold whole files and so undershoot the limit; compensate by sizing it for half a batch fewer.
    target_batch_bytes = math.ceil(estimate_plan_bytes(df) / (min_batches - 0.5))
    return read_file_stream(
        inputs.spark, folder, table, min(bytes_per_batch, target_batch_bytes)
    )


def state_partitions_for(history_df: DataFrame) -> int:
    """Return the partition count for state that grows to the size of `history_df`. It is fixed once a stream starts."""
    partitions_by_size = math.ceil(
        estimate_plan_bytes(history_df) / BYTES_PER_STATE_PARTITION
    )
    return max(
        partitions_by_size, history_df.sparkSession.sparkContext.defaultParallelism
    )
