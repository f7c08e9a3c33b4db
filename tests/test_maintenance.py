"""Test that jobs updating a stored model rewrite minimal data, recover from interruption and are idempotent."""

from datetime import date
from pathlib import Path

import pytest

from starmart.definitions import load_query_sql
from starmart.model.star import FeedStar
from starmart.model.tables import DIM_ACCOUNT, FACT
from starmart.plans import queries
from starmart.plans.account_changes import upsert_accounts
from starmart.plans.corrections import DAILY_SPEND
from starmart.plans.loads import (
    QUARANTINE,
    load_new_runs,
    build_load_report,
    load_with_constraints,
)
from starmart.sources.inputs import SCHEMAS
from tests.support import (
    utc_timestamp,
    row_multiset,
    correction,
    create_df,
    run_sql,
    txn,
)

FEED = [
    txn("T1", day="2024-01-15", amount=1),
    txn("T2", day="2024-02-15", amount=2),
    txn("T2", day="2024-02-15", amount=2),
    txn("T3", day="2024-03-15", amount=3),
    txn("T4", day="2024-03-15", amount=None),
]
CORRECTIONS = [
    correction(1, "T2", day="2024-04-15", amount=20, received="2024-05-02"),
    correction(2, "T3", void=True, received="2024-05-02"),
    correction(3, "T5", day="2024-04-15", amount=50, void=None),
]
OLDER_CORRECTIONS = [correction(9, "T3", amount=99, received="2024-05-01")]


@pytest.fixture(scope="module")
def inputs(make_inputs):
    return make_inputs(txn_feed=FEED, txn_corrections=CORRECTIONS)


def unchanged_partitions(before, after, table):
    return {
        Path(folder).name
        for folder in set(before.folders(table)) & set(after.folders(table))
    }


def test_summary_correction_drops_empty_groups_and_nulls_empty_sums(
    spark, inputs, warehouse
):
    star = FeedStar(inputs)
    with warehouse.update() as initial:
        DAILY_SPEND.build(initial, star)
    with warehouse.update() as corrected:
        DAILY_SPEND.correct(corrected, star, inputs["txn_corrections"])
    assert row_multiset(
        DAILY_SPEND.read(corrected).select("date", "txn_count", "net_amount")
    ) == row_multiset(
        [
            (date(2024, 1, 15), 1, 1),
            (date(2024, 3, 15), 1, None),
            (date(2024, 4, 15), 2, 70),
        ]
    )
    assert unchanged_partitions(initial, corrected, DAILY_SPEND.table) == {
        "part=202401"
    }

    with warehouse.update() as replayed:
        DAILY_SPEND.correct(
            replayed,
            star,
            create_df(
                spark, CORRECTIONS + OLDER_CORRECTIONS, SCHEMAS["txn_corrections"]
            ),
        )
    assert replayed.folders(DAILY_SPEND.table) == corrected.folders(DAILY_SPEND.table)


def test_summary_corrected_in_batches_matches_full_rebuild(odd_inputs, warehouse):
    star = FeedStar(odd_inputs)
    with warehouse.update() as draft:
        DAILY_SPEND.build(draft, star)
        for batch_filter in ("correction_id % 3 = 0", "correction_id % 3 > 0"):
            DAILY_SPEND.correct(
                draft, star, odd_inputs["txn_corrections"].filter(batch_filter)
            )
    assert row_multiset(DAILY_SPEND.read(draft)) == row_multiset(
        run_sql(odd_inputs.folder, load_query_sql(queries.daily_spend_maintenance))
    )


def test_interrupted_incremental_load_does_not_lose_or_duplicate_rows(
    make_inputs, warehouse, stop_next_release
):
    feed = [
        txn(f"T{day}", day="2024-01-01", received=f"2024-01-0{day}")
        for day in (1, 2, 3, 3, 5)
    ]
    inputs = make_inputs(
        txn_feed=feed,
        refresh_runs=[(day, utc_timestamp(f"2024-01-0{day}")) for day in (2, 3, 4)],
    )
    runs = inputs["refresh_runs"]
    load_new_runs(warehouse, inputs, runs.filter("run_id = 2"))
    first_release = warehouse.latest()
    stop_next_release()
    with pytest.raises(InterruptedError):
        load_new_runs(warehouse, inputs, runs)
    for _ in range(2):
        load_new_runs(warehouse, inputs, runs)

    latest_release = warehouse.latest()
    assert row_multiset(build_load_report(latest_release)) == row_multiset(
        [(2, 2, 0, 0, 20), (3, 2, 0, 2, 20), (4, 0, 0, 0, None)]
    )
    assert latest_release.number == 2
    assert set(first_release.folders(FACT)) < set(latest_release.folders(FACT))


def test_quarantined_rows_keep_their_original_values(make_inputs, warehouse):
    rejected = {
        "too_long": txn("T" * 21, amount=None),
        "null_value": txn("T1", refund=None, received="2020-01-01"),
    }
    rejected["repeated_key"] = txn(
        "T1", account=" a1", merchant=77, day="junk", received="2024-02-01"
    )
    inputs = make_inputs(txn_feed=[txn("T1", amount=-5), *rejected.values()])
    for _ in range(2):
        load_with_constraints(warehouse, inputs)
    assert row_multiset(warehouse.read(QUARANTINE)) == row_multiset(
        (*row, status) for status, row in rejected.items()
    )
    assert row_multiset(warehouse.read(FACT)) == row_multiset(
        [
            (
                "T1",
                20240115,
                1,
                1,
                -5,
                -5,
                False,
                utc_timestamp("2024-01-16"),
                "feed",
                None,
            )
        ]
    )
