"""Run each streaming job on a replay of the input tables in a directory and return its stored output.

Each call uses a new temporary warehouse that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.ingest.messages import MESSAGE_INGEST_TABLES
from starmart.model.fact import FACT_COLUMNS
from starmart.model.star import FeedStar
from starmart.model.tables import FACT
from starmart.plans.corrections import MONTHLY_FIGURES
from starmart.sources.inputs import Inputs
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs
from starmart.streaming.arrivals import (
    BATCH_BYTES_PER_PARTITION,
    replay,
    state_partitions_for,
)

# Minimum number of micro-batches per replay, so that even small tables exercise state across batches.
MIN_BATCHES = 3


def stream_message_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each terminal message's status and parsed values from the staging and quarantine tables."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    num_partitions = state_partitions_for(inputs["txn_messages"])
    jobs.ingest_messages(
        _replay(inputs, "txn_messages"), warehouse, state_partitions=num_partitions
    ).awaitTermination()
    return MESSAGE_INGEST_TABLES.outcomes(warehouse.latest())


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated transaction feed."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    num_partitions = state_partitions_for(inputs["txn_feed"])
    feed = replay(
        inputs, "txn_feed", num_partitions * BATCH_BYTES_PER_PARTITION, MIN_BATCHES
    )
    jobs.drop_redeliveries(
        feed, warehouse, state_partitions=num_partitions
    ).awaitTermination()
    return warehouse.read(jobs.DISTINCT_FEED)


def stream_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incrementally loaded fact table, including arrival timestamps."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.load_facts(_replay(inputs, "txn_feed"), warehouse, inputs).awaitTermination()
    return warehouse.read(FACT).select(*FACT_COLUMNS, "received_at")


def stream_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data quality exceptions detected by streaming validation."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.validate_arrivals(
        _replay(inputs, "txn_feed"), warehouse, FeedStar(inputs)
    ).awaitTermination()
    return warehouse.read(jobs.LIVE_EXCEPTIONS)


def stream_daily_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily spend by region and category after processing the full feed."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.track_daily_spend(
        _replay(inputs, "txn_feed"), warehouse, FeedStar(inputs)
    ).awaitTermination()
    return warehouse.read(jobs.LIVE_DAILY_SPEND)


def stream_quality_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exception rate and alert flag for each 24-hour sliding window over arrival time."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.watch_exception_rate(
        _replay(inputs, "txn_feed"), warehouse, FeedStar(inputs)
    ).awaitTermination()
    return warehouse.read(jobs.QUALITY_ALERTS)


def stream_corrected_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly KPIs after applying all corrections."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    corrections = _replay(inputs, "txn_corrections")
    jobs.apply_corrections(
        corrections, warehouse, FeedStar(inputs), MONTHLY_FIGURES
    ).awaitTermination()
    return MONTHLY_FIGURES.read(warehouse.latest())


def _replay(inputs: Inputs, table: str) -> DataFrame:
    return replay(inputs, table, min_batches=MIN_BATCHES)
