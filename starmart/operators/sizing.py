"""Join strategy selection based on a table's in-memory size.

Spark plans by file size, but a column of similar IDs can decompress to hundreds of times that.
The uncompressed size is therefore measured first whenever a table might be held in memory.
"""

import math
from contextlib import AbstractContextManager
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import overridden

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_HASH_JOIN_PARTITION_BYTES = 64 * 2**20
# Target on-disk input size for a task that holds all its rows in memory, where they expand by 10x or more.
HELD_FILE_BYTES = 16 * 2**20

_BYTES_PER_ROW, _BYTES_PER_VALUE = 40, 8


class JoinStrategy(Enum):
    """How a table is joined. Strategies whose value is a Spark hint are enforced; the others are left to Spark."""

    SHORT = "broadcast"
    BROADCAST = "within the session's broadcast threshold"
    HASH = "shuffle_hash"
    MERGE = "merge"
    ADAPTIVE = "too large or too uncertain to decide before the shuffle"

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is broadcast, so that the other side needs no shuffle."""
        return self in (JoinStrategy.SHORT, JoinStrategy.BROADCAST)

    def apply(self, table: DataFrame) -> DataFrame:
        """Return the table with this strategy's join hint, if it has one."""
        return (
            table.hint(self.value)
            if self in (JoinStrategy.SHORT, JoinStrategy.HASH, JoinStrategy.MERGE)
            else table
        )


def choose_join_strategy(table: DataFrame) -> JoinStrategy:
    """Return the cheapest strategy that is safe for this table. A hash join avoids sorting the other side."""
    plan_bytes = estimate_plan_bytes(table)
    broadcast_threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    max_hash_join_bytes = MAX_HASH_JOIN_PARTITION_BYTES * get_shuffle_partitions(table)
    if plan_bytes > max(broadcast_threshold, max_hash_join_bytes):
        return JoinStrategy.ADAPTIVE
    hash_table_bytes = estimate_hash_table_bytes(table)
    if plan_bytes <= broadcast_threshold and hash_table_bytes <= MAX_BROADCAST_BYTES:
        return JoinStrategy.BROADCAST
    return (
        JoinStrategy.HASH
        if hash_table_bytes <= max_hash_join_bytes
        else JoinStrategy.MERGE
    )


def estimate_plan_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a conservative upper estimate after a join."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_hash_table_bytes(table: DataFrame) -> int:
    """Estimate the size of a hash table built from the rows. This scans the table."""
    string_columns = [
        F.col(name).cast("string") for name, dtype in table.dtypes if "string" in dtype
    ]
    row_bytes = (
        F.octet_length(F.concat_ws("", *string_columns))
        + _BYTES_PER_ROW
        + _BYTES_PER_VALUE * len(table.columns)
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_in_memory_partitions(rows: DataFrame) -> int:
    """Estimate how many partitions are needed to hold `rows` in memory, based on the size of their sources."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if (
        source_bytes
        >= rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    ):
        return get_shuffle_partitions(rows)
    return max(
        math.ceil(source_bytes / HELD_FILE_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the file split size so that each scan task's rows fit in memory."""
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        HELD_FILE_BYTES,
    )
    return overridden(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
