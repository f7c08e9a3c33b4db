"""Profile a feed before a build: nulls, blanks, cardinality and frequent ids."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.operators.reshape import union_all
from starmart.sources.inputs import Tables
from starmart.sources.scratch import checkpoint

FREQUENT_ID_THRESHOLD = 0.005
# Per-partition sketches are merged in this many groups, so that no single task merges them all.
_SKETCH_GROUPS = 256


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics per column. Each column is scanned separately, which adds no I/O with Parquet."""
    return reduce(
        DataFrame.unionByName, (_profile_column(df, column) for column in columns)
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, frequency = F.col(column), F.col("count")
    blank_count = max_length = F.lit(None)
    if isinstance(df.schema[column].dataType, StringType):
        blank_count = F.zeroifnull(F.sum(F.when(F.trim(value) == "", frequency)))
        max_length = F.max(F.length(value))
    value_counts = df.groupBy(column).count()
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        F.zeroifnull(F.sum(frequency)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(value.isNotNull(), frequency))).alias("top_count"),
        blank_count.cast("long").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
    )


def find_frequent_ids(
    feed: DataFrame, reference_tables: Tables, threshold: float = FREQUENT_ID_THRESHOLD
) -> DataFrame:
    """Find account and merchant ids whose share of the feed is about `threshold` or more, and flag the known ones.

    Fixed-size frequent-items sketches are built in one pass, so the feed's ids are not shuffled. The frequency error
    is under a tenth of `threshold`: every id at `threshold` is found, and none below 0.8 times it.
    `reference_tables` maps "account" and "merchant" to a table of the known ids.
    """
    max_items_tracked = round(50 / threshold)
    top_k = round(20 / threshold)
    top_ids = checkpoint(
        feed.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
            *(
                F.expr(f"approx_top_k({name}_id, {top_k}, {max_items_tracked})").alias(
                    name
                )
                for name in reference_tables
            )
        )
    )
    min_count = 0.9 * threshold * feed.count()
    dimension_results = []
    for name, reference_df in reference_tables.items():
        counts = (
            top_ids.select(F.inline(name))
            .dropna()
            .groupBy("item")
            .agg(F.sum("count").alias("estimated_count"))
        )
        frequent = counts.filter(F.col("estimated_count") >= min_count)
        # At most about 1 / threshold ids can be this frequent, so they are safe to broadcast.
        matched = reference_df.select(F.col(f"{name}_id").alias("item")).join(
            F.broadcast(frequent), "item", "left_semi"
        )
        dimension_results.append(
            frequent.join(
                matched.withColumn("listed", F.lit(True)), "item", "left"
            ).select(
                F.lit(name).alias("dimension"),
                F.col("item").cast("string").alias("source_id"),
                F.col("listed").isNotNull().alias("is_listed"),
                "estimated_count",
            )
        )
    return union_all(dimension_results)
