"""Integration tests for jobs sharing a warehouse: they work together and none bypasses the quality gate."""

from datetime import date
from pathlib import Path

import pytest
from starmart.model.tables import DIM_ACCOUNT
from starmart.plans.account_changes import upsert_accounts
from starmart.plans.loads import load_new_runs
from starmart.plans.multi_source import reconcile_sources, refresh_from_all_sources
from starmart.reports.measures import evaluate_measures
from starmart.reports.pages import restatements
from starmart.streaming.jobs import load_facts
from tests.support import utc_timestamp, row_multiset, correction, txn

INITIAL_FEED = [
    txn("T1"),
    txn("T2", merchant=9),
    txn("T3", "LATE", day="2024-02-01", received="2024-02-02"),
]
INCREMENTAL_FEED = [
    txn("T4", day="2025-03-01", received="2025-03-02"),
    txn("T5", amount=-1, received="2025-04-01"),
]
VOID_T2 = correction(1, "T2", void=True)


def test_multi_source_refresh_reconciles_all_records(make_inputs, warehouse):
    # Synthetic CSV lines and message payloads, including malformed ones.
    lines = [
        "transaction_id,account_id",
        "",
        "L1,A1,1,2024-03-01,7.50,0",
        "L2,A9,9,2024-03-01,2,1",
        "L3,cut",
    ]
    message = '{"transaction_id":"M1","account_id":"A2","merchant_id":2,"txn_date":"2024-05-05","amount":4}'
    inputs = make_inputs(
        txn_feed=INITIAL_FEED,
        txn_csv_lines=[
            (line_number, "a.csv", line) for line_number, line in enumerate(lines)
        ],
        txn_messages=[(1, message, utc_timestamp("2024-05-05"))] * 2
        + [(2, "{", utc_timestamp("2024-05-05"))],
    )
    for _ in range(2):
        assert (
            refresh_from_all_sources(warehouse, inputs).validation.total_fact_rows == 6
        )
    assert row_multiset(reconcile_sources(warehouse.latest())) == row_multiset(
        [
            ("feed", 3, 0, 0, 3, 30, 2, 2 / 3, True),
            ("csv_lines", 5, 2, 1, 2, 5.5, 2, 1.0, True),
            ("messages", 3, 1, 1, 1, 4, 0, 0.0, True),
        ]
    )
