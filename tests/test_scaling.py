"""Test shuffle volume and rows per task when the lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from starmart.learning.outliers import anomaly_scores
from starmart.model.star import FeedStar
from starmart.model.tables import FACT
from starmart.operators import gathered, sizing
from starmart.operators.joins import Lookup, join_lookups
from starmart.plans.extract import EXTRACT, export_transactions
from starmart.plans.loads import load_with_constraints
from starmart.reports.measures import year_region_category_cube
from starmart.sources.inputs import Inputs
from starmart.sources.scratch import materialize
from starmart.streaming import queries as streaming
from tests.event_log import measured
from tests.generated import generate_inputs
from tests.support import utc_timestamp, row_multiset, get_executed_plan, create_df

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def inputs(spark):
    """Generate synthetic inputs with two months of transactions."""
    return {
        name: materialize(df)
        for name, df in generate_inputs(spark, ROW_COUNT, accounts=50, days=60).items()
    }


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("left", False), ("inner", True), ("left_anti", False)]
)
def test_clustered_lookup_matches_plain_join_and_distributes_skewed_key(
    spark, at_scale, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(gathered, "ROWS_PER_TASK", 40)
    skewed_df = spark.range(3_000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 301, 7)) AS key", "id", "map(1, id) AS extra"
    )
    labels_df = create_df(
        spark,
        [(key, f"label {key}") for key in (None, *range(0, 301, 3))],
        "key int, label string",
    )
    lookups = [Lookup(labels_df, ["key"], how, nulls_match)]
    result = gathered.lookup_clustered(
        skewed_df, lookups, F.expr("nullif(id % 5, 4)")
    ).drop("extra")
    result = result.withColumn("task", F.spark_partition_id()).collect()
    assert row_multiset(row[:-1] for row in result) == row_multiset(
        join_lookups(skewed_df, lookups).drop("extra")
    )
    assert max(row_multiset((row.task,) for row in result).values()) < 150
    assert len({(row.task, row.id % 5) for row in result}) <= 110


def test_cube_partition_count_scales_with_feed_size(inputs, monkeypatch):
    feed_df = inputs["txn_feed"]
    num_partitions = feed_df.sparkSession.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        sizing,
        "HELD_FILE_BYTES",
        sizing.estimate_plan_bytes(feed_df) / (num_partitions - 0.25),
    )
    for copies, df in ((1, feed_df), (2, feed_df.union(feed_df))):
        plan = get_executed_plan(
            year_region_category_cube(FeedStar(inputs | {"txn_feed": df}))
        )
        assert f", {copies * num_partitions}), REPARTITION_BY_NUM" in plan


def test_stream_dedup_splits_large_feed_into_more_batches(
    spark, inputs, tmp_path, monkeypatch
):
    feed_df = inputs["txn_feed"]
    stored_inputs = Inputs(spark, str(tmp_path))
    started_queries = []
    feed_df.union(feed_df).repartition(3).write.parquet(stored_inputs.path("txn_feed"))
    start_dedup = streaming.jobs.drop_redeliveries

    def dedup_spy(*args, **kwargs):
        started_queries.append(start_dedup(*args, **kwargs))
        return started_queries[0]

    monkeypatch.setattr(streaming.jobs, "drop_redeliveries", dedup_spy)
    monkeypatch.setattr(streaming, "state_partitions_for", lambda history: 2)
    monkeypatch.setattr(
        streaming,
        "BATCH_BYTES_PER_PARTITION",
        sizing.estimate_plan_bytes(stored_inputs["txn_feed"]) // 10,
    )
    assert row_multiset(
        streaming.stream_dedup(spark, stored_inputs.folder)
    ) == row_multiset(feed_df.drop("received_at"))
    assert (
        max(progress.numInputRows for progress in started_queries[0].recentProgress)
        < 2 * ROW_COUNT / 4
    )


def test_anomaly_scores_shuffle_feed_once(spark, inputs, tmp_path, at_scale):
    with measured(spark, tmp_path) as metrics:
        scores = anomaly_scores(FeedStar(inputs)).toArrow()
    assert (
        scores.drop_null().num_rows == ROW_COUNT
        and metrics.rows_shuffled < 1.3 * ROW_COUNT
    )


def test_constrained_load_shuffles_once_to_validate_and_once_to_write(
    spark, inputs, warehouse, tmp_path, at_scale
):
    with measured(spark, tmp_path) as metrics:
        load_with_constraints(warehouse, inputs)
    # In this test, sampling for skewed transaction IDs covers every row, which counts as a third shuffle.
    assert (
        warehouse.read(FACT).count() == ROW_COUNT
        and metrics.rows_shuffled < 3.3 * ROW_COUNT
    )


def test_export_shuffles_feed_once(spark, inputs, warehouse, tmp_path, at_scale):
    with measured(spark, tmp_path) as metrics:
        export_transactions(warehouse, FeedStar(inputs))
    assert (
        warehouse.read(EXTRACT).dropna().count() == ROW_COUNT
        and metrics.rows_shuffled < 1.3 * ROW_COUNT
    )
