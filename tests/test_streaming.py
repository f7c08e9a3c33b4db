"""Test exactly-once processing when a stream fails just before or just after committing a micro-batch."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.definitions import load_query_sql
from starmart.ingest.messages import MESSAGE_INGEST_TABLES
from starmart.model.star import FeedStar
from starmart.model.tables import FACT
from starmart.plans.corrections import MONTHLY_FIGURES
from starmart.sources.files import Folder
from starmart.streaming import jobs, queries
from starmart.streaming.arrivals import read_file_stream, replay
from tests.event_log import measured
from tests.support import utc_timestamp, row_multiset, run_sql


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch, stop_next_release):
    """Stream a table as three files with decreasing mtimes. Fail and restart before the second commit and after the third."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_add_text = Folder.add_text

    def commit_then_fail(*args):
        monkeypatch.setattr(Folder, "add_text", original_add_text)
        original_add_text(*args)
        raise InterruptedError("stopped for the test")

    def run(inputs, table, start_job):
        rows = pq.read_table(inputs.path(table))
        fault_injectors = [
            None,
            stop_next_release,
            lambda: monkeypatch.setattr(Folder, "add_text", commit_then_fail),
        ]
        for i, inject_fault in enumerate(fault_injectors):
            pq.write_table(rows[i::3], landing_dir / f"{i}.parquet")
            mtime = time.time() - i * 30 * 86_400
            os.utime(landing_dir / f"{i}.parquet", (mtime, mtime))
            if inject_fault:
                inject_fault()
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start_job(
                        read_file_stream(spark, str(landing_dir), table)
                    ).awaitTermination()
            start_job(
                read_file_stream(spark, str(landing_dir), table)
            ).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("query", "table", "start_job"),
    [
        (
            queries.stream_dedup,
            jobs.DISTINCT_FEED,
            lambda feed_df, warehouse, _: jobs.drop_redeliveries(feed_df, warehouse),
        ),
        (
            queries.stream_fact_load,
            FACT,
            lambda feed_df, warehouse, star: jobs.load_facts(
                feed_df, warehouse, star.tables
            ),
        ),
        (queries.stream_validation, jobs.LIVE_EXCEPTIONS, jobs.validate_arrivals),
        (queries.stream_daily_spend, jobs.LIVE_DAILY_SPEND, jobs.track_daily_spend),
        (queries.stream_quality_alerts, jobs.QUALITY_ALERTS, jobs.watch_exception_rate),
    ],
)
def test_feed_stream_is_exactly_once_across_restarts(
    odd_inputs, warehouse, run_with_stops, query, table, start_job
):
    star = FeedStar(odd_inputs)
    run_with_stops(
        odd_inputs, "txn_feed", lambda feed_df: start_job(feed_df, warehouse, star)
    )
    expected = run_sql(odd_inputs.folder, load_query_sql(query))
    assert row_multiset(
        warehouse.read(table).select(expected.column_names)
    ) == row_multiset(expected)


def test_duplicate_and_stale_corrections_are_not_applied(
    odd_inputs, warehouse, run_with_stops
):
    star = FeedStar(odd_inputs)
    job = partial(
        jobs.apply_corrections, warehouse=warehouse, star=star, summary=MONTHLY_FIGURES
    )
    run_with_stops(odd_inputs, "txn_corrections", job)
    expected = run_sql(odd_inputs.folder, load_query_sql(queries.stream_corrected_kpi))
    assert row_multiset(MONTHLY_FIGURES.read(warehouse.latest())) == row_multiset(
        expected
    )


def test_messages_are_deduplicated_across_restarts(
    make_inputs, warehouse, run_with_stops
):
    # Both payloads are synthetic.
    valid = (1, '{"transaction_id": "T1"}', utc_timestamp("2024-01-01"))
    malformed = (2, "heartbeat", utc_timestamp("2020-01-01"))
    inputs = make_inputs(
        txn_messages=[valid, malformed, valid, valid, valid, malformed]
    )
    run_with_stops(
        inputs,
        "txn_messages",
        lambda messages_df: jobs.ingest_messages(messages_df, warehouse),
    )
    assert row_multiset(
        warehouse.read(MESSAGE_INGEST_TABLES.staging).select(
            "message_id", "transaction_id"
        )
    ) == row_multiset([(1, "T1")])
    assert row_multiset(
        warehouse.read(MESSAGE_INGEST_TABLES.quarantine)
    ) == row_multiset([(*malformed, "bad_shape")])


def test_running_stream_ingests_new_files(spark, edge_inputs, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    edge_inputs["txn_feed"].write.parquet(f"{landing_dir}/first")
    query = jobs.load_facts(
        read_file_stream(spark, landing_dir, "txn_feed"),
        warehouse,
        edge_inputs,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert warehouse.read(FACT).count() == 12
        edge_inputs["txn_feed"].write.parquet(f"{landing_dir}/second")
        query.processAllAvailable()
        assert warehouse.read(FACT).count() == 24
    finally:
        query.stop()


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, odd_inputs, warehouse
):
    original_conf = spark.conf.getAll
    query = jobs.drop_redeliveries(
        replay(odd_inputs, "txn_feed", min_batches=3), warehouse, state_partitions=5
    )
    query.awaitTermination()
    assert [progress.numInputRows > 0 for progress in query.recentProgress] == [
        True
    ] * 3
    assert [
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    ] == [5]
    assert spark.conf.getAll == original_conf


def test_message_ingest_uses_one_state_store_and_deduplicates_before_shuffle(
    spark, make_inputs, warehouse, tmp_path
):
    messages_df = replay(
        make_inputs(txn_messages=[(1, "{}", utc_timestamp("2024-01-01"))] * 4_000),
        "txn_messages",
    )
    with measured(spark, tmp_path) as metrics:
        query = jobs.ingest_messages(messages_df, warehouse, state_partitions=2)
        query.awaitTermination()
    assert len(query.lastProgress.stateOperators) == 1 and metrics.rows_shuffled <= 8
