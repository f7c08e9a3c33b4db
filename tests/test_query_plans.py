"""Test the physical plan properties that let queries scale to a very large feed."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.catalog import all_queries
from starmart.model.star import FeedStar
from starmart.plans.corrections import MONTHLY_FIGURES
from starmart.sources.inputs import SCHEMAS
from tests.event_log import measured
from tests.generated import generate_inputs
from tests.support import correction, get_executed_plan, create_df

QUERIES = all_queries()
SINGLE_PASS_QUERIES = [
    "account_concentration",
    "account_time_measures",
    "active_accounts",
    "exception_changes",
    "exception_review_sample",
    "exceptions_with_facts",
    "executive_summary",
    "fact_transaction",
    "feed_completeness",
    "feed_gaps",
    "filtered_measures",
    "filtered_time_measures",
    "headline_measures",
    "measures_cube",
    "monthly_restatements",
    "net_revenue_ytd",
    "opening_cohorts",
    "quality_report",
    "revenue_bridge",
    "revenue_by_region_as_of",
    "rolling_revenue",
    "spend_explorer",
    "ticket_percentiles",
    "top_merchants",
]


def feed_scans(plan):
    """Return the columns of each executed feed scan. Reused exchanges do not add scans."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [
        columns
        for columns in scans
        if re.search("txn_date|amount", columns) and "correction_id" not in columns
    ]


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_report_uses_one_full_scan_without_cross_joins_python_udfs_or_global_windows(
    spark, small_dir, tmp_path, at_scale, name
):
    with measured(spark, tmp_path) as metrics:
        QUERIES[name](spark, small_dir).collect()
    scans = [
        set(columns)
        for location, columns in metrics.scans
        if location.endswith("txn_feed.parquet")
    ]
    # Besides the full scan, allow a date-only scan for the calendar and an ID-only scan for hot key sampling.
    scans.remove(max(reversed(scans), key=len))
    assert scans.count({"txn_date"}) <= 1
    sampling_scans = [columns for columns in scans if columns != {"txn_date"}]
    assert len(sampling_scans) <= 1 and all(
        columns <= {"account_id", "merchant_id"} for columns in sampling_scans
    )
    plans = "\n".join(metrics.plans)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", plans
    )
    assert not re.search(
        r"Window .*\n.*Sort .*\n(.*Shuffle.*\n)*.*Exchange SinglePartition", plans
    )


@pytest.mark.parametrize("name", ["top_merchants", "exception_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.fixture
def ten_voids(spark):
    voids = [
        correction(correction_id, f"T{correction_id * 4_999:09d}", void=True)
        for correction_id in range(10)
    ]
    return create_df(spark, voids, SCHEMAS["txn_corrections"])


def test_summary_corrections_read_small_fraction_of_stored_rows(
    spark, warehouse, tmp_path, ten_voids
):
    star = FeedStar(generate_inputs(spark, 1_000_000))
    sparse_corrections_df = ten_voids.withColumn(
        "transaction_id", F.format_string("T%09d", F.col("correction_id") * 99_991)
    )
    with warehouse.update() as draft:
        MONTHLY_FIGURES.build(draft, star)
        with measured(spark, tmp_path) as metrics:
            MONTHLY_FIGURES.correct(draft, star, sparse_corrections_df)
    assert MONTHLY_FIGURES.read(draft).agg(F.sum("txn_count")).first()[0] == 999_990
    # Each ID lookup reads one 20,000-row Parquet page, regardless of table size.
    assert metrics.rows_read < 210_000
