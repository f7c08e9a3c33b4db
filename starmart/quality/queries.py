"""Data-quality queries over a directory of input tables.

Queries that write a table use their own temporary warehouse, which exists for the lifetime of the application.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.model.build import build_model_tables
from starmart.model.star import FeedStar
from starmart.model.tables import EXCEPTIONS, FACT, STAGING
from starmart.quality import (
    history,
    investigation,
    patterns,
    profiling,
    repairs,
    sampling,
)
from starmart.quality.rules import (
    BEFORE_ACCOUNT_OPENED,
    REPEATED_TRANSACTION_ID,
    STANDARD_RULES,
)
from starmart.quality.validation import build_exception_table, validate
from starmart.sources.inputs import TRANSACTION_COLUMNS, Inputs, Tables
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse


def dq_exceptions(
    spark: SparkSession, sf_dir: str, detected_at: datetime | None = None
) -> DataFrame:
    """Store and return the exception table: one row per feed row and standard rule it violates."""
    with Warehouse.temporary(spark).update() as draft:
        return draft.replace(
            EXCEPTIONS,
            build_exception_table(
                FeedStar.read(spark, sf_dir), detected_at=detected_at
            ),
        )


def custom_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exceptions for the standard rules and two custom ones: dated before account opening, and duplicate id."""
    rules = (*STANDARD_RULES, BEFORE_ACCOUNT_OPENED, REPEATED_TRANSACTION_ID)
    with Warehouse.temporary(spark).update() as draft:
        draft.notes["validation"] = validate(
            draft, rules, star=FeedStar.read(spark, sf_dir)
        ).as_dict()
    return draft[EXCEPTIONS].drop("detected_at")


def exception_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the exception counts per scheduled rebuild and rule."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    history.record_runs(warehouse, FeedStar(inputs), inputs["refresh_runs"])
    return warehouse.read(history.HISTORY)


def exceptions_with_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each exception with the details of the failing fact row."""
    return investigation.exception_details(FeedStar.read(spark, sf_dir))


def orphan_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orphan ids in the staged feed with their transaction counts and revenue."""
    inputs = Inputs(spark, sf_dir)
    with Warehouse.temporary(spark).update() as draft:
        staging = draft.replace(STAGING, inputs["txn_feed"])
    return investigation.summarize_orphan_ids(staging, _reference_tables(inputs))


def revenue_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts and revenue across the fact table, the monthly view and the daily view."""
    return investigation.reconcile_revenue(FeedStar.read(spark, sf_dir))


def exception_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exceptions that corrections resolve, introduce or leave open."""
    inputs = Inputs(spark, sf_dir)
    return investigation.correction_exception_impact(
        FeedStar(inputs), inputs["txn_corrections"]
    )


def correction_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly row count and revenue changes from voids, replacements and additions."""
    inputs = Inputs(spark, sf_dir)
    return investigation.correction_revenue_impact(
        FeedStar(inputs), inputs["txn_corrections"]
    )


def feed_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each transaction column for nulls, blanks, cardinality and skew."""
    return profiling.profile_columns(
        Inputs(spark, sf_dir)["txn_feed"], TRANSACTION_COLUMNS
    )


def frequent_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ids that appear in at least 0.5% of feed rows, including placeholder ids."""
    inputs = Inputs(spark, sf_dir)
    return profiling.find_frequent_ids(inputs["txn_feed"], _reference_tables(inputs))


def sampled_quality_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each rule's exception rate from a 10% random sample of the feed."""
    return sampling.estimate_exception_rates(FeedStar.read(spark, sf_dir))


def exception_review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 25 failing transactions per rule."""
    return sampling.sample_failing_ids(FeedStar.read(spark, sf_dir))


def date_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest repairs for invalid dates by parsing them with other known formats."""
    return repairs.repair_dates(Inputs(spark, sf_dir)["txn_feed"])


def account_id_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match orphan account ids to known accounts, ignoring case and surrounding spaces."""
    inputs = Inputs(spark, sf_dir)
    return repairs.repair_account_ids(inputs["txn_feed"], inputs["accounts"])


def label_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the variant spellings of each region, segment and category to a canonical label."""
    inputs = Inputs(spark, sf_dir)
    accounts = inputs["accounts"]
    return repairs.conform_labels(
        {"region": accounts, "segment": accounts, "category": inputs["merchants"]}
    )


def merchant_successor_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each orphan merchant id to the known merchant it was renumbered to or acquired by."""
    inputs = Inputs(spark, sf_dir)
    return repairs.resolve_successors(
        inputs["txn_feed"], inputs["merchants"], inputs["merchant_successors"]
    )


def duplicate_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find purchases that were probably charged more than once."""
    return patterns.find_duplicate_charges(FeedStar.read(spark, sf_dir))


def refund_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each refund to the purchase it most likely reverses."""
    return patterns.match_refunds(FeedStar.read(spark, sf_dir))


def feed_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a merchant has no transactions."""
    return patterns.find_activity_gaps(FeedStar.read(spark, sf_dir))


def feed_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's volume with its baseline to flag missing or duplicate loads."""
    return patterns.check_daily_volume(FeedStar.read(spark, sf_dir))


def _reference_tables(inputs: Tables) -> Tables:
    return {"account": inputs["accounts"], "merchant": inputs["merchants"]}
