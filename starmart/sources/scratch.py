"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Folder

# Tables are about a third smaller than with Spark's default codec, Snappy.
COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder scoped to this application."""
    return Folder(spark, shared_folder(spark)).add_temporary_folder(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to avoid recomputing it in a plan that reads it several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint`, this gives later joins accurate size statistics."""
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
