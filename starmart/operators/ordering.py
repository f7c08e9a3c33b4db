"""Global row numbers, running totals and percentiles without a single-partition sort.

Rows are range-partitioned into *blocks*. Each block is processed independently and then offset by
the totals of the preceding blocks, which requires only one summary row per block.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import null_safe_join
from starmart.sources.scratch import checkpoint

BLOCK = "_block"
_INDEX = "_index"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = 2**33 - 1

Order = Sequence[str | Column]


def with_block_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's block ID and its index within that block.

    The result is checkpointed because block boundaries are sampled and could differ between reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return checkpoint(
        sorted_df.withColumns({BLOCK: F.spark_partition_id(), _INDEX: index})
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, first: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers starting at `first`. `order_by` must have no ties."""
    blocks = with_block_index(df, order_by)
    sizes = dict(blocks.groupBy(BLOCK).count().collect())
    row_number = _block_offset(sizes, "bigint") + F.col(_INDEX) + first
    return blocks.select(row_number.alias(output_col), *df.columns)


def running_total(df: DataFrame, order_by: Order, value_col: str) -> DataFrame:
    """Add each row's `position`, plus the `running_total` and `grand_total` of `value_col`, which must be non-null."""
    blocks = with_block_index(df, order_by)
    block_stats = blocks.groupBy(BLOCK).agg(
        F.count("*").alias("size"), F.sum(value_col).alias("subtotal")
    )
    dtype = block_stats.schema["subtotal"].dataType.simpleString()
    summaries = block_stats.collect()
    sizes = {row[BLOCK]: row["size"] for row in summaries}
    subtotals = {row[BLOCK]: row["subtotal"] for row in summaries}
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.select(
        *df.columns,
        (_block_offset(sizes, "bigint") + F.col(_INDEX) + 1).alias("position"),
        (_block_offset(subtotals, dtype) + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        F.lit(sum(subtotals.values())).cast(dtype).alias("grand_total"),
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `row_count` n and, for each percentile p, the value at rank ceil(p * n / 100).

    Equal values are pre-aggregated into counts, and a large group can span multiple blocks.
    """
    counts = with_block_index(
        df.groupBy(*group_by, value_col).agg(F.count("*").alias("copies")),
        [*group_by, value_col],
    )
    group_window = Window.partitionBy(*group_by)
    block_stats = (
        counts.groupBy(*group_by, BLOCK)
        .agg(F.sum("copies").alias("size"))
        .withColumn("row_count", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy(BLOCK)) - F.col("size")
        )
    )
    running_window = (
        Window.partitionBy(*group_by, BLOCK)
        .orderBy(_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = null_safe_join(
        counts.withColumn("reached", F.sum("copies").over(running_window)),
        block_stats,
        [*group_by, BLOCK],
    )
    scaled_rank = (F.col("before") + F.col("reached")) * 100
    return ranked.groupBy(*group_by, "row_count").agg(
        *(
            F.min(
                F.when(scaled_rank >= F.col("row_count") * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _block_offset(block_totals: Mapping, dtype: str) -> Column:
    """Return the sum of `block_totals` over all blocks preceding the row's block."""
    totals = (
        block_totals.get(block, 0) for block in range(max(block_totals, default=0))
    )
    return _array_literal(accumulate(totals, initial=0), dtype)[F.col(BLOCK)]


def _array_literal(numbers: Iterable, dtype: str) -> Column:
    """Build an array from a single string literal, since thousands of separate literals are slow to create."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{dtype}>")
