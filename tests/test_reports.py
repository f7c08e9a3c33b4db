"""Test views and measures against hand-calculated results for a twelve-row dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.model.calendar import Calendar
from starmart.model.star import FeedStar
from starmart.reports import time_measures
from starmart.reports.measures import QUALITY_MEASURES, evaluate_measures
from starmart.reports.time_measures import (
    TIME_MEASURES,
    daily_measures,
    monthly_measures,
    quarterly_measures,
)
from tests.samples import EDGE_SHARE
from tests.support import row_multiset


@pytest.fixture(scope="module")
def star(edge_inputs):
    return FeedStar(edge_inputs, Calendar.of_feed(edge_inputs["txn_feed"], EDGE_SHARE))


def test_unfiltered_measures_cover_every_row(star):
    assert row_multiset(evaluate_measures(star)) == row_multiset(
        [(12, 464, 524, 524 / 12, 2, 2 / 12)]
    )


def test_grouped_results_sum_to_total_and_support_custom_measures(star):
    custom_measures = {"shops": "count(DISTINCT merchant_name)", "top": F.max("amount")}
    result = evaluate_measures(star, ["net_revenue"], ["region"], own=custom_measures)
    assert row_multiset(result) == row_multiset(
        [("North", 380, 1, 200), ("South", 10, 1, 40), (None, 74, 2, 70)]
    )


def test_refund_count_overrides_only_the_refund_filter(star):
    measures = ["total_transactions", "refund_count"]
    assert row_multiset(
        evaluate_measures(star, measures, where=["NOT is_refund", "category = 'Food'"])
    ) == row_multiset([(5, 1)])
    assert row_multiset(
        evaluate_measures(star, measures, by=["is_refund"])
    ) == row_multiset([(False, 10, 2), (True, 2, 2)])
    by_region = evaluate_measures(
        star, measures, by=["region"], where=[~F.col("is_refund")]
    )
    assert row_multiset(by_region) == row_multiset(
        [("North", 4, 1), ("South", 2, 1), (None, 4, 0)]
    )


def test_refund_count_rejects_refund_flag_in_compound_filter(star):
    with pytest.raises(ValueError, match="is_refund as a condition of its own"):
        evaluate_measures(star, ["refund_count"], where="NOT is_refund AND month = 2")
    assert row_multiset(
        evaluate_measures(
            star, ["total_transactions"], where="NOT is_refund AND month = 2"
        )
    ) == row_multiset([(1,)])
    purchases = evaluate_measures(
        star, ["total_transactions", "refund_count"], where="month = 2", is_refund=False
    )
    assert row_multiset(purchases) == row_multiset([(1, 1)])
    assert row_multiset(
        evaluate_measures(
            star, ["refund_count"], where="category IN ('Fuel', 'is_refund')"
        )
    ) == row_multiset([(1,)])


def test_exceptions_are_counted_per_group_unless_slicing_is_disabled(star):
    sliced_df = evaluate_measures(star, QUALITY_MEASURES, ["region"]).filter(
        "region IS NULL"
    )
    assert row_multiset(sliced_df) == row_multiset([(None, 6, 1.5, -0.5)])
    unsliced_df = evaluate_measures(
        star, QUALITY_MEASURES, ["region"], slice_exceptions=False
    ).filter("region IS NULL")
    assert row_multiset(unsliced_df) == row_multiset([(None, 8, 2.0, -1.0)])


def test_unknown_measure_error_includes_measure_name(star):
    with pytest.raises(ValueError, match="profit"):
        evaluate_measures(star, ["profit"])


def test_monthly_comparisons_use_calendar_offsets(star):
    monthly_df = monthly_measures(star).filter(
        "year = 2024 AND month IN (1, 2, 3, 4, 6, 12)"
    )
    assert row_multiset(monthly_df.select("month", *TIME_MEASURES)) == row_multiset(
        [
            (1, 170, 170, 100, 3.25),
            (2, -20, 150, 50, -19 / 17),
            (3, None, 150, None, -1.0),
            (4, 120, 270, None, None),
            (6, None, 270, None, None),
            (12, None, 270, 40, None),
        ]
    )


def test_attribute_filter_also_applies_to_prior_periods(star):
    january_df = monthly_measures(star, where="category = 'Fuel'").filter(
        "year = 2024 AND month = 1"
    )
    assert row_multiset(january_df.select(*TIME_MEASURES)) == row_multiset(
        [(None, None, None, -1.0)]
    )


@pytest.mark.parametrize("measures", [monthly_measures, daily_measures])
def test_date_filter_does_not_change_time_measure_values(star, measures):
    february_filter = (
        "year = 2024 AND month = 2"
        if measures is monthly_measures
        else "trunc(date, 'MM') = '2024-02-01'"
    )
    expected = row_multiset(
        measures(star, ["segment"]).filter(february_filter).dropna(subset="segment")
    )
    february_star = star.during(date(2024, 2, 1), date(2024, 2, 29))
    assert expected and row_multiset(measures(february_star, ["segment"])) == expected
    assert (
        row_multiset(
            measures(
                star,
                ["segment"],
                where=["year = 2024 AND month = 2", "segment = 'Retail'"],
            )
        )
        == expected
    )


def test_partial_month_is_compared_with_same_days_of_prior_periods(star):
    def compute_measures(start_date, end_date):
        monthly_df = monthly_measures(
            star.during(start_date, end_date), own={"rows": "count(*)"}
        )
        return row_multiset(
            monthly_df.select(
                "net_revenue",
                "net_revenue_ytd",
                "net_revenue_ly",
                "previous_net_revenue",
                "rows",
            )
        )

    assert compute_measures(date(2024, 4, 2), date(2024, 4, 2)) == row_multiset(
        [(60, 200, None, None, 1)]
    )
    assert compute_measures(date(2024, 2, 10), date(2024, 2, 27)) == row_multiset(
        [(None, 170, None, 170, None)]
    )
    assert compute_measures(date(2024, 2, 20), date(2024, 2, 29)) == row_multiset(
        [(-20, 150, 50, None, 1)]
    )


def test_quarterly_and_trailing_measures_look_back_beyond_date_filter(star):
    first_quarter_df = quarterly_measures(
        star, where="year = 2024 AND quarter = 1"
    ).filter("quarter = 1")
    assert row_multiset(first_quarter_df.select(*TIME_MEASURES)) == row_multiset(
        [(150, 150, 150, -40 / 190)]
    )
    single_day_star = star.during(date(2024, 4, 3), date(2024, 4, 3))
    assert row_multiset(
        time_measures.trailing_measures(single_day_star, [], [7]).select(
            "net_revenue_7d"
        )
    ) == row_multiset([(120,)])
    with pytest.raises(ValueError, match="year as a condition of its own"):
        monthly_measures(star, where="year = 2024 AND category = 'Fuel'")


def test_prior_period_date_is_clamped_to_month_end(star):
    rows_by_date = {row.date: row for row in daily_measures(star).collect()}
    assert len(rows_by_date) == 731
    assert (
        rows_by_date[date(2024, 2, 28)].net_revenue_ly
        == rows_by_date[date(2024, 2, 29)].net_revenue_ly
        == 50
    )
    assert [
        rows_by_date[date(2024, 3, day)].previous_net_revenue
        for day in (28, 29, 30, 31)
    ] == [None, -20, -20, -20]
    assert (
        rows_by_date[date(2023, 12, 31)].net_revenue_ytd,
        rows_by_date[date(2024, 1, 1)].net_revenue_ytd,
    ) == (190, None)


def test_quarterly_comparison_shifts_period_back_one_month(star):
    quarterly_df = (
        quarterly_measures(star)
        .filter("year = 2024 AND quarter <= 1")
        .select("quarter", *TIME_MEASURES)
    )
    assert row_multiset(quarterly_df) == row_multiset(
        [(0, 270, 270, 190, -40 / 310), (1, 150, 150, 150, -40 / 190)]
    )
