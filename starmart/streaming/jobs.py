"""Structured Streaming jobs. Each starts and returns a query; see `sink.start` for options and restart behavior.

No job uses a watermark: rows can arrive months after their business date, and none may be dropped. The
reference tables and calendar of a job's `star` are static for the lifetime of the query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import safe_divide
from starmart.ingest.messages import MESSAGE_INGEST_TABLES, parse_messages
from starmart.model.fact import stored_fact_rows
from starmart.model.layout import append_fact
from starmart.model.star import FeedStar
from starmart.model.tables import FACT, STAGING
from starmart.plans.corrections import DAILY_SPEND, IncrementalAggregate
from starmart.plans.loads import ensure_dimensions
from starmart.quality.rules import (
    exception_rows,
    exceptions_per_row,
    get_rule_conditions,
)
from starmart.reports.views import daily_spend
from starmart.sources.inputs import TRANSACTION_COLUMNS, Tables
from starmart.sources.warehouse import Release, Warehouse
from starmart.streaming.repeats import deduplicate_values, deduplicate_by_id
from starmart.streaming.sink import ROCKSDB_STATE_SETTINGS, start

DISTINCT_FEED = "distinct_transactions"
LIVE_EXCEPTIONS = "live_exceptions"
LIVE_DAILY_SPEND = "live_daily_spend"
QUALITY_ALERTS = "quality_alerts"


def ingest_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate terminal messages by message ID, parse them, and route them to staging or quarantine."""
    parsed_df = parse_messages(deduplicate_by_id(messages, "message_id"))
    return start(
        parsed_df,
        warehouse,
        "messages",
        MESSAGE_INGEST_TABLES.append,
        every,
        state_partitions,
        ROCKSDB_STATE_SETTINGS,
    )


def drop_redeliveries(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate transactions across all micro-batches and append the distinct rows.

    Each task holds its partition of a batch in memory; size batches using `arrivals.BATCH_BYTES_PER_PARTITION`.
    """

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        release.append(DISTINCT_FEED, batch_df)

    distinct_df = deduplicate_values(feed, TRANSACTION_COLUMNS)
    return start(
        distinct_df,
        warehouse,
        DISTINCT_FEED,
        append_batch,
        every,
        state_partitions,
        ROCKSDB_STATE_SETTINGS,
    )


def load_facts(
    feed: DataFrame,
    warehouse: Warehouse,
    reference_tables: Tables,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming rows to the staging and fact tables, loading dimensions from `reference_tables` if absent."""
    with warehouse.update() as release:
        ensure_dimensions(release, reference_tables)

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        append_fact(
            release, stored_fact_rows(release.append(STAGING, batch_df), release)
        )

    return start(feed, warehouse, FACT, append_batch, every)


def validate_arrivals(
    feed: DataFrame, warehouse: Warehouse, star: FeedStar, every: str | None = None
) -> StreamingQuery:
    """Validate incoming rows and append their data quality exceptions with the arrival timestamp."""

    def append_batch(release: Release, exceptions_df: DataFrame) -> None:
        release.append(LIVE_EXCEPTIONS, exceptions_df)

    return start(
        exception_rows(star.over(feed), "received_at"),
        warehouse,
        LIVE_EXCEPTIONS,
        append_batch,
        every,
    )


def track_daily_spend(
    feed: DataFrame,
    warehouse: Warehouse,
    star: FeedStar,
    every: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Incrementally materialize the daily spend view. State is one row per day, region and category."""

    def upsert_batch(release: Release, updates_df: DataFrame) -> None:
        release.upsert(
            LIVE_DAILY_SPEND, updates_df, DAILY_SPEND.groups, DAILY_SPEND.parted_by
        )

    totals_df = daily_spend(star.over(feed)).drop("year", "month")
    return start(
        totals_df, warehouse, LIVE_DAILY_SPEND, upsert_batch, every, state_partitions
    )


def watch_exception_rate(
    feed: DataFrame,
    warehouse: Warehouse,
    star: FeedStar,
    max_rate: float = 0.05,
    every: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Upsert the exception rate and `alert` flag for 24-hour arrival-time windows sliding every 6 hours (UTC)."""
    window_rates_df = (
        star.over(feed)
        .rows(*get_rule_conditions())
        .select("received_at", exceptions_per_row().alias("exceptions"))
        .groupBy(
            F.window("received_at", "24 hours", "6 hours").start.alias("window_start")
        )
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("exceptions").alias("exception_count"),
        )
        .withColumn(
            "exception_rate", safe_divide(F.col("exception_count"), F.col("txn_count"))
        )
        .withColumn("alert", F.col("exception_rate") > max_rate)
    )

    def upsert_batch(release: Release, updates_df: DataFrame) -> None:
        release.upsert(QUALITY_ALERTS, updates_df, ["window_start"])

    return start(
        window_rates_df,
        warehouse,
        QUALITY_ALERTS,
        upsert_batch,
        every,
        state_partitions,
    )


def apply_corrections(
    corrections: DataFrame,
    warehouse: Warehouse,
    star: FeedStar,
    summary: IncrementalAggregate,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally apply corrections and voids, which may arrive out of order, to an aggregate of the star's feed."""
    with warehouse.update() as release:
        if summary.table not in release:
            summary.build(release, star)

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        summary.correct(release, star, batch_df)

    return start(corrections, warehouse, summary.table, apply_batch, every)
