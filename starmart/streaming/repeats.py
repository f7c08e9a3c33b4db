"""Streaming deduplication with no limit on how late a duplicate can arrive.

A plain `dropDuplicates` shuffles all duplicates of a row to one task. Both functions reduce them before the shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_values(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the micro-batch where it first appears.

    Partial aggregation combines duplicates before the shuffle. A combination is new if its minimum
    and maximum batch timestamps are equal. Requires the "update" output mode.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep one full row per ID. Only IDs are stored in state, which suits wide rows.

    A stateless pass first removes duplicates within each Arrow batch (thousands of rows).
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([id_column])
