"""The refresh schedule, which maps each event to the first run at or after its timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import SECONDS_PER_DAY
from starmart.operators.joins import lookup
from starmart.operators.ordering import with_row_number


class Schedule:
    """Refresh runs (`run_id`, `run_at`) in chronological order.

    `slots` has one row per distinct run time: a 1-based `slot` number, `run_at`, and the lowest
    `run_id` at that time.
    """

    def __init__(self, runs: DataFrame):
        self.slots = with_row_number(
            runs.groupBy("run_at").agg(F.min("run_id").alias("run_id")),
            ["run_at"],
            "slot",
        )
        epoch_seconds = F.unix_seconds("run_at")
        self.slot_count, min_seconds, max_seconds = self.slots.agg(
            F.count("*"), F.min(epoch_seconds), F.max(epoch_seconds)
        ).first()
        self._start = min_seconds or 0
        span_seconds = (max_seconds or 0) - self._start
        self._bucket_seconds = min(
            SECONDS_PER_DAY, 1 + span_seconds // max(self.slot_count, 1)
        )
        self._bucket_count = 1 + span_seconds // self._bucket_seconds

    def assign(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add the slot of the earliest run at or after each row's timestamp. Rows after the last run are dropped.

        Time is bucketed at roughly one run per bucket, which turns the range join into an equi-join.
        """
        previous_runs = self.slots.select(
            (F.col("slot") + 1).alias("slot"), F.col("run_at").alias("_after")
        )
        bucket_range = F.sequence(
            self._bucket(F.col("_after")), self._bucket(F.col("run_at"))
        )
        intervals = self.slots.join(previous_runs, "slot", "left").withColumn(
            "_bucket", F.explode(bucket_range)
        )
        bucketed_df = df.withColumn("_bucket", self._bucket(F.col(timestamp_column)))
        candidates = lookup(
            bucketed_df,
            intervals,
            ["_bucket"],
            "inner",
            table_rows=self._bucket_count + self.slot_count,
        )
        in_interval = (F.col(timestamp_column) <= F.col("run_at")) & (
            F.col("_after").isNull() | (F.col(timestamp_column) > F.col("_after"))
        )
        return candidates.filter(in_interval).select(*df.columns, *self.slots.columns)

    def _bucket(self, timestamp: Column) -> Column:
        """Return the bucket index. Times up to the first run, and its interval's null lower bound, map to 0."""
        return F.greatest(
            F.floor((F.unix_seconds(timestamp) - self._start) / self._bucket_seconds),
            F.lit(0),
        )
