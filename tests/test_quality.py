import pytest
from pyspark.sql import functions as F

from starmart.model.build import build_model_tables
from starmart.model.star import FeedStar, TableStarSchema
from starmart.model.tables import EXCEPTIONS, FACT
from starmart.quality import history, patterns, queries, repairs
from starmart.quality.rules import STANDARD_RULES, Rule, find_exceptions
from starmart.quality.validation import ValidationSummary, validate
from tests.samples import EDGE_SHARE
from tests.support import utc_timestamp, row_multiset, run_model_sql, txn


@pytest.fixture(scope="module")
def model(edge_inputs):
    return build_model_tables(edge_inputs, EDGE_SHARE)


def test_standard_rules_flag_expected_rows(model):
    expected = {
        ("orphan_merchant", "error"): ["T08", "T11"],
        ("orphan_account", "error"): ["T09", "T11"],
        ("missing_or_out_of_range_date", "error"): ["T10", "T11"],
        ("negative_non_refund", "warning"): ["T07", "T11"],
    }
    assert row_multiset(find_exceptions(TableStarSchema(model))) == row_multiset(
        (id_, *rule) for rule, ids in expected.items() for id_ in ids
    )


def test_date_rule_uses_stored_date_dimension(model):
    star_with_date_gap = TableStarSchema(
        {**model, "dim_date": model["dim_date"].filter("date_key <> 20240229")}
    )
    exceptions = find_exceptions(star_with_date_gap).filter(
        "rule = 'missing_or_out_of_range_date'"
    )
    assert sorted(row.transaction_id for row in exceptions.collect()) == [
        "T06",
        "T10",
        "T11",
    ]


def test_date_rule_flags_all_rows_when_no_year_qualifies(make_inputs):
    star = FeedStar(
        make_inputs(
            txn_feed=[txn("T", day=f"{year}-06-01") for year in range(1900, 2001)]
        )
    )
    assert row_multiset(find_exceptions(star)) == row_multiset(
        [("T", "missing_or_out_of_range_date", "error")] * 101
    )


def test_stored_exceptions_share_one_detection_time(spark, odd_dir):
    exceptions = queries.dq_exceptions(spark, odd_dir)
    expected = run_model_sql(
        odd_dir, "SELECT transaction_id, rule, severity FROM exceptions"
    )
    assert row_multiset(exceptions.drop("detected_at")) == row_multiset(expected)
    assert exceptions.agg(
        F.count_distinct("detected_at"), F.count("detected_at")
    ).first() == (1, len(expected))


def test_all_custom_rule_types_appear_in_exceptions_table_and_summary(model, warehouse):
    custom_rules = [
        Rule("large_in_north", "warning", "", "region = 'North' AND amount >= 100"),
        Rule("sunday", "info", "", F.col("day_of_week") == "Sunday"),
        Rule(
            "largest",
            "info",
            "",
            lambda star: star.tables[FACT].orderBy(F.desc("amount")).limit(1),
        ),
        Rule("never", "error", "", "merchant_name = 'Nobody'"),
    ]
    with warehouse.update() as draft:
        summary = validate(
            draft,
            [*STANDARD_RULES, *custom_rules],
            utc_timestamp("2025-01-01"),
            TableStarSchema(model),
        )
    assert list(summary.by_rule.values()) == [2, 2, 2, 2, 2, 2, 1, 0]
    assert row_multiset(draft[EXCEPTIONS].filter("rule = 'largest'")) == row_multiset(
        [("T04", "largest", "info", utc_timestamp("2025-01-01"))]
    )


def test_duplicate_rule_names_are_rejected(model):
    with pytest.raises(ValueError, match="different name"):
        find_exceptions(TableStarSchema(model), [*STANDARD_RULES, STANDARD_RULES[0]])


@pytest.mark.parametrize(
    ("rows", "hits", "rate", "passed"),
    [
        (12, 8, 0.6667, False),
        (32, 1, 0.0313, False),
        (20_000, 1, 0.0001, False),
        (1, 4, 4.0, False),
        (0, 0, 0.0, True),
    ],
)
def test_reported_rate_rounds_half_up(rows, hits, rate, passed):
    summary = ValidationSummary(rows, {"any": hits})
    assert (summary.reported_rate, summary.passed) == (rate, passed)


def test_history_uses_per_run_calendar_and_overwrites_only_reprocessed_runs(
    make_inputs, warehouse
):
    feed = [txn(f"T{n}", day="2023-12-30", received="2023-12-31") for n in range(100)]
    feed += [
        txn(f"N{day}", day=f"2024-01-0{day}", received=f"2024-01-0{day} 12:00")
        for day in (1, 2)
    ]
    inputs = make_inputs(
        txn_feed=feed,
        refresh_runs=[(day, utc_timestamp(f"2024-01-0{day}")) for day in (1, 2, 3)],
    )
    runs = inputs["refresh_runs"]

    def read_date_rule_counts():
        history_df = warehouse.read(history.HISTORY).filter(
            "rule = 'missing_or_out_of_range_date'"
        )
        return row_multiset(history_df.select("run_id", "fact_rows", "exception_count"))

    history.record_runs(warehouse, FeedStar(inputs), runs)
    assert read_date_rule_counts() == row_multiset(
        [(1, 100, 0), (2, 101, 1), (3, 102, 0)]
    )
    history.record_runs(
        warehouse, FeedStar(make_inputs(txn_feed=feed[:5])), runs.filter("run_id = 2")
    )
    assert read_date_rule_counts() == row_multiset(
        [(1, 100, 0), (2, 5, 0), (3, 102, 0)]
    )


def test_daily_volume_check_flags_anomalies_but_not_weekly_seasonality(make_inputs):
    volumes = {day: 3 if day % 7 == 0 else 40 for day in range(1, 31)} | {
        22: 0,
        23: 10,
        24: 80,
    }
    feed = [
        txn("T", day=f"2024-01-{day:02}")
        for day, row_count in volumes.items()
        for _ in range(row_count)
    ]
    daily_rows = patterns.check_daily_volume(
        FeedStar(make_inputs(txn_feed=feed))
    ).collect()
    flagged = {row.date.day: row.status for row in daily_rows if row.status != "normal"}
    assert flagged == dict.fromkeys(range(1, 8), "no_history") | {
        22: "missing",
        23: "low",
        24: "high",
    }


def test_account_id_repair_requires_unique_match(make_inputs):
    accounts = [(account_id, None, None, None) for account_id in ("A1", "Bb", "bB")]
    feed = [
        txn("T", account_id) for account_id in (" a1 ", " a1 ", "BB", "A 1", "A1", None)
    ]
    inputs = make_inputs(accounts=accounts, txn_feed=feed)
    assert row_multiset(
        repairs.repair_account_ids(inputs["txn_feed"], inputs["accounts"])
    ) == row_multiset(
        [
            (" a1 ", "matched", "A1", 2, 20),
            ("BB", "ambiguous", None, 1, 10),
            ("A 1", "unknown", None, 1, 10),
        ]
    )
