"""Test queries on small inputs against results calculated by hand, independently of their SQL definitions."""

from datetime import date

import pytest

from starmart.catalog import all_queries
from tests.support import utc_timestamp, row_multiset, correction, txn


@pytest.fixture
def run(spark, make_inputs):
    return lambda name, **tables: all_queries()[name](
        spark, make_inputs(**tables).folder
    )


def saved_filter(
    filter_id,
    regions=None,
    segments=None,
    categories=None,
    first=None,
    last=None,
    refund=None,
):
    date_bounds = (day and date.fromisoformat(day) for day in (first, last))
    return filter_id, regions, segments, categories, *date_bounds, refund


def test_revenue_bridge_compares_partial_quarter_with_same_period_last_year(run):
    accounts = [
        (name, None, "S", None)
        for name in ("gained", "grown", "shrunk", "lost", "not due")
    ]
    prior_year_amounts = {"grown": 10, "shrunk": 20, "lost": 40}
    feed = [
        txn("T", name, day="2023-10-17", amount=amount)
        for name, amount in prior_year_amounts.items()
    ]
    feed += [txn("T", "not due", day="2023-10-18", amount=1000)]
    feed += [
        txn("T", name, day="2024-10-17", amount=15)
        for name in ("gained", "grown", "shrunk")
    ]
    expected = (2024, 4, "S", 3, 70, 15, 5, -5, -40, 45, date(2024, 10, 17))
    assert row_multiset(
        run("revenue_bridge", accounts=accounts, txn_feed=feed)
    ) == row_multiset([expected])


def test_corrections_move_rows_and_revenue_between_months(run):
    feed = [
        txn("T1", amount=10),
        txn("T1", amount=10),
        txn("T2", amount=3, refund=True),
        txn("T3"),
    ]
    corrections = [
        correction(1, "T1", day="2024-02-01", amount=12),
        correction(2, "T2", void=True),
    ]
    corrections += [correction(3, "T9", day="junk", amount=7)]
    assert row_multiset(
        run("correction_impact", txn_feed=feed, txn_corrections=corrections)
    ) == row_multiset(
        [
            (2024, 1, "replaced", 2, 0, -20),
            (2024, 2, "replaced", 0, 1, 12),
            (2024, 1, "voided", 1, 0, 3),
            (None, None, "added", 0, 1, 7),
        ]
    )


def test_exceptions_are_classified_as_resolved_new_or_open_after_corrections(run):
    feed = [
        txn("T1", merchant=9),
        txn("T1", merchant=9),
        txn("T2"),
        txn("T3", None),
        txn("T4", amount=-1),
    ]
    corrections = [
        correction(1, "T1", merchant=8),
        correction(2, "T2", amount=-2),
        correction(3, "T3", void=True),
    ]
    assert row_multiset(
        run("exception_changes", txn_feed=feed, txn_corrections=corrections)
    ) == row_multiset(
        [
            ("T1", "orphan_merchant", 2, 1, "open"),
            ("T2", "negative_non_refund", 0, 1, "new"),
            ("T3", "orphan_account", 1, 0, "resolved"),
            ("T4", "negative_non_refund", 1, 1, "open"),
        ]
    )


def test_saved_filters_select_by_labels_date_range_and_refund_flag(run):
    feed = [
        txn("T1", "A1", 1, amount=10),
        txn("T2", "A1", 2, "2024-02-01", 4, refund=True),
    ]
    feed += [txn("T3", "A3", 1, amount=100), txn("T4", "unlisted", 1, amount=1000)]
    filters = [
        saved_filter(1, ["North"], refund=False),
        saved_filter(2, [None], categories=[]),
        saved_filter(3, first="2024-02-01"),
    ]
    filters += [saved_filter(4, ["north"])]
    measures_df = run("filtered_measures", txn_feed=feed, report_filters=filters)
    assert row_multiset(measures_df) == row_multiset(
        [
            (1, 1, 10, 1, 1.0),
            (2, 2, 1100, 0, 0.0),
            (3, 1, -4, 1, 1.0),
            (4, 0, None, 0, None),
        ]
    )
    expected_fuel_spend = ("North", "Fuel", 1, -4, 4)
    spend_df = run("spend_explorer", txn_feed=feed, report_filters=filters)
    assert row_multiset(spend_df) == row_multiset(
        [
            (1, "North", "Food", 1, 10, 0),
            (1, *expected_fuel_spend),
            (2, None, "Food", 1, 100, 0),
            (3, *expected_fuel_spend),
        ]
    )


def test_time_measures_use_data_outside_saved_filter_date_range(run):
    amounts_by_day = {
        "2023-04-30": 1,
        "2024-01-05": 2,
        "2024-03-30": 4,
        "2024-03-31": 8,
        "2024-04-30": 16,
    }
    feed = [txn("T", day=day, amount=amount) for day, amount in amounts_by_day.items()]
    filters = [
        saved_filter(1, first="2024-04-01", last="2024-04-30"),
        saved_filter(2, first="2024-04-30", last="2024-04-30"),
    ]
    filters += [
        saved_filter(3, first="2024-05-01"),
        saved_filter(4, first="2030-01-01"),
        saved_filter(5, ["South"]),
    ]
    null_measures = (None,) * 4
    assert row_multiset(
        run("filtered_time_measures", txn_feed=feed, report_filters=filters)
    ) == row_multiset(
        [
            (1, 16, 30, 1, 4 / 12),
            (2, 16, 30, 1, 3.0),
            (3, None, 30, None, -1.0),
            (4, *null_measures),
            (5, *null_measures),
        ]
    )


def test_late_arriving_rows_restate_closed_month(run):
    amounts_by_received_at = {
        "2024-01-16": 1,
        "2024-02-01 02:00": 2,
        "2024-02-01 02:01": 4,
    }
    feed = [
        txn("T", amount=amount, received=received_at)
        for received_at, amount in amounts_by_received_at.items()
    ]
    feed += [txn("T", day="2024-02-10", amount=8, received="2024-06-01")]
    refresh_runs = [
        (1, utc_timestamp("2024-01-31 02:00")),
        (2, utc_timestamp("2024-02-01 02:00")),
        (3, utc_timestamp("2024-02-02 02:00")),
    ]
    assert row_multiset(
        run("monthly_restatements", txn_feed=feed, refresh_runs=refresh_runs)
    ) == row_multiset(
        [
            (2024, 1, utc_timestamp("2024-02-01 02:00"), 3, 1, 3, 4, 7),
            (2024, 2, None, 1, 0, 8, 0, 8),
        ]
    )


def test_feed_gap_requires_at_least_seven_days_without_transactions(run):
    feed = [txn("T", day=f"2024-01-{day:02}") for day in (1, 8, 16, 16)] + [
        txn("T", merchant=2, day="2024-01-12")
    ]
    assert row_multiset(run("feed_gaps", txn_feed=feed)) == row_multiset(
        [(1, date(2024, 1, 9), date(2024, 1, 15), 7)]
    )


def test_labels_are_normalized_to_most_frequent_spelling(run):
    accounts = [
        (f"A{i}", region, None, None)
        for i, region in enumerate(["Süd", "Süd", " SÜD", "Sud"])
    ]
    result_df = run("label_conformance", accounts=accounts, merchants=[])
    assert {row[1]: row[2] for row in result_df.collect()} == {
        "Süd": "Süd",
        " SÜD": "Süd",
        "Sud": "Sud",
    }


def test_feed_profile_counts_nulls_blanks_and_most_frequent_value(run):
    feed = [
        txn(f"T{i}", account_id)
        for i, account_id in enumerate(["A1", "A1", "A1", "a1", "", None])
    ]
    (account_id_profile,) = (
        run("feed_profile", txn_feed=feed)
        .filter("column_name = 'account_id'")
        .collect()
    )
    assert tuple(account_id_profile) == ("account_id", 6, 1, 3, 3, 1, 2)
