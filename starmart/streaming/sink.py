"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.session import overridden
from starmart.sources.warehouse import Release, Warehouse

# Store unbounded state on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Release, DataFrame], object],
    every: str | None = None,
    state_partitions: int | None = None,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that commits one release per micro-batch, using `write_batch` to store new or updated rows.

    Each release records the batch ID, so a batch that Spark replays after a restart is not applied
    twice. Restarting with the same `name` and warehouse resumes from the checkpoint. Tables that
    grow with each batch are compacted as part of the write.

    Args:
        every: Trigger interval, such as "5 minutes". If omitted, the query processes all
            available files and then stops.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle partition
            count. It cannot change after the first run, so size it for the expected state growth.
        default_conf: Spark settings for this query, applied only where the session has no explicit value.
    """
    last_batch_key = f"last_batch:{name}"

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.update() as release:
            if batch_id > release.notes.get(last_batch_key, -1):
                folder_counts = {
                    table: len(release.folders(table)) for table in release
                }
                write_batch(release, batch_df)
                for table in [
                    table
                    for table in folder_counts
                    if len(release.folders(table)) > folder_counts[table]
                ]:
                    release.compact(table)
                release.notes[last_batch_key] = batch_id
            else:
                # Force evaluation: Spark only commits a batch's state if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the overrides are only needed while it starts.
    with _QUERY_START_LOCK:
        overrides = {
            key: value
            for key, value in (default_conf or {}).items()
            if stream_df.sparkSession.conf.get(key, None) is None
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        with overridden(stream_df.sparkSession, overrides):
            return writer.start(
                checkpointLocation=f"{warehouse.root}/_streams/{warehouse.target}/{name}"
            )
