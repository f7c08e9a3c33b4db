"""Time-ordered operations per key: first and latest records, as-of joins and SCD Type 2 versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordering import BLOCK, with_block_index
from starmart.operators.skew import PIECES, SPREAD, HotKeys, with_row_salt


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return deduplicated.select(*keys, "_latest.*").select(*df.columns)


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and set `flag_col` on exactly one per key, the first by `order_by`, even among duplicates.

    Rows of a hot key are ranked within salt buckets first, then only the top row of each bucket is ranked again.
    """
    hot_keys = HotKeys(df)
    if not hot_keys.find(keys)[0]:
        return df.withColumn(
            flag_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1,
        )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_heat").orderBy(*order_by)
    )
    return (
        hot_keys.with_pieces(with_row_salt(df), keys)
        .select(*df.columns, (F.col(SPREAD) % F.col(PIECES)).alias("_heat"))
        .withColumn("_heat", F.when(row_number > 1, F.col("_heat")))
        .withColumn(flag_col, F.col("_heat").isNull() & (row_number == 1))
        .drop("_heat")
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest change for its key on or before its date.

    A change with a null date is effective from the start. Deduplicate both sides to one row per key and day
    first, so that each window partition is bounded by the number of days, even for hot keys.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, date_col)]
    change_structs = changes.select(
        *keys, date_col, F.struct(*value_cols).alias("_change")
    )
    is_left_row = F.col("_change").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(change_structs, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_change", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_in_force.*")
    )


def build_scd2_versions(
    states: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive identical states into SCD Type 2 versions, each valid until the next one starts.

    `states` must have one row per key and time; null times sort first. A long history can span several
    blocks, and only their first and last states are compared across blocks.
    """
    blocks = with_block_index(
        states.select(key, time_col, F.struct(*tracked_cols).alias("state")),
        [key, time_col],
    )
    block_window = Window.partitionBy(key, BLOCK).orderBy(time_col)
    changes = blocks.withColumn("previous", F.lag("state").over(block_window)).filter(
        "NOT (state <=> previous)"
    )
    changes = changes.select(
        key,
        BLOCK,
        "state",
        F.col(time_col).alias("valid_from"),
        F.row_number().over(block_window).alias("nth"),
        F.lead(time_col).over(block_window).alias("next_inside"),
    )
    return (
        changes.join(_block_boundaries(changes, key), [key, BLOCK])
        .filter(F.col("nth") > F.col("continued"))
        .withColumn("valid_to", F.coalesce("next_inside", "next_outside"))
        .select(
            key,
            (F.col("versions_before") + F.col("nth") - F.col("continued"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def _block_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Per key and block, return whether the prior state continues, the prior version count and the next version's start."""
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    following_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(BLOCK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = changes.groupBy(key, BLOCK).agg(
        F.count("*").alias("changes"),
        F.min_by(F.struct("state", "valid_from", "next_inside"), "nth").alias(
            "opening"
        ),
        F.max_by("state", "nth").alias("closing_state"),
    )
    is_continuation = (
        F.col("opening.state")
        .eqNullSafe(F.lag("closing_state").over(key_window))
        .cast("int")
    )
    num_versions = F.col("changes") - F.col("continued")
    first_valid_from = F.when(
        F.col("continued") == 1, F.col("opening.next_inside")
    ).otherwise(F.col("opening.valid_from"))
    return boundaries.withColumn("continued", is_continuation).select(
        key,
        BLOCK,
        "continued",
        (F.sum(num_versions).over(key_window) - num_versions).alias("versions_before"),
        F.min(first_valid_from).over(following_window).alias("next_outside"),
    )
