"""Root-cause and impact analysis for data-quality exceptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import coalesce_zero, total
from starmart.model.corrections import latest_corrections, replacement_rows
from starmart.model.fact import with_derived_columns
from starmart.model.star import FeedStar, StarSchema
from starmart.operators.joins import lookup
from starmart.operators.reshape import aggregate_to_rows, build_struct, union_all
from starmart.quality.rules import exception_rows
from starmart.sources.inputs import TRANSACTION_COLUMNS, Tables
from starmart.sources.scratch import materialize

# SQL predicates for the rows included in each revenue total and the rows dropped between totals.
RECONCILIATION_STAGES = {
    "fact": "TRUE",
    "bad_date": "date IS NULL",
    "monthly_view": "date IS NOT NULL",
    "orphan": "date IS NOT NULL AND NOT (account_listed AND merchant_listed)",
    "daily_view": "date IS NOT NULL AND account_listed AND merchant_listed",
}


def exception_details(star: StarSchema) -> DataFrame:
    """Return each exception with the date, labels and amounts of the failing row."""
    return exception_rows(
        star, "date_key", "region", "category", "amount", "signed_amount", "is_refund"
    )


def summarize_orphan_ids(staging: DataFrame, reference_tables: Tables) -> DataFrame:
    """Return the transaction count, net revenue and first and last arrival time of each orphan source id.

    `reference_tables` maps "account" and "merchant" to a table of the known ids: a source table or a dimension.
    """
    transactions = with_derived_columns(staging)
    orphan_summaries = (
        transactions.groupBy(f"{name}_id")
        .agg(
            F.count("*").alias("txn_count"),
            total("signed_amount").alias("net_revenue"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(reference_df.select(f"{name}_id"), f"{name}_id", "left_anti")
        .select(
            F.lit(name).alias("dimension"),
            F.col(f"{name}_id").cast("string").alias("source_id"),
            "*",
        )
        .drop(f"{name}_id")
        for name, reference_df in reference_tables.items()
    )
    return union_all(orphan_summaries)


def reconcile_revenue(star: StarSchema) -> DataFrame:
    """Reconcile transaction counts and net revenue across the fact table, the monthly view and the daily view."""
    stages = (
        build_struct(
            stage=stage,
            txn_count=F.count_if(F.expr(predicate)),
            net_revenue=coalesce_zero(
                F.sum(F.when(F.expr(predicate), F.col("signed_amount")))
            ),
        )
        for stage, predicate in RECONCILIATION_STAGES.items()
    )
    return aggregate_to_rows(star.rows(*RECONCILIATION_STAGES.values()), stages)


def correction_exception_impact(star: FeedStar, corrections: DataFrame) -> DataFrame:
    """Classify exceptions per transaction and rule as `resolved`, `new` or still `open` after corrections.

    The feed is validated only once, since the exceptions of uncorrected transactions do not change.
    """
    keys = ["transaction_id", "rule"]
    corrected_ids = (
        corrections.select("transaction_id")
        .distinct()
        .withColumn("corrected", F.lit(True))
    )
    original_counts = (
        exception_rows(star)
        .groupBy(*keys)
        .agg(F.count("*").alias("before"))
        .join(corrected_ids, "transaction_id", "left")
        .select(
            *keys,
            "before",
            F.when(F.col("corrected"), 0).otherwise(F.col("before")).alias("after"),
        )
    )
    replacements = star.over(replacement_rows(latest_corrections(corrections)))
    replacement_counts = exception_rows(replacements).select(
        *keys, F.lit(0).alias("before"), F.lit(1).alias("after")
    )
    status = (
        F.when(F.col("after_count") == 0, "resolved")
        .when(F.col("before_count") == 0, "new")
        .otherwise("open")
    )
    return (
        original_counts.unionByName(replacement_counts)
        .groupBy(*keys)
        .agg(F.sum("before").alias("before_count"), F.sum("after").alias("after_count"))
        .withColumn("status", status)
    )


def correction_revenue_impact(star: FeedStar, corrections: DataFrame) -> DataFrame:
    """Preview how corrections change each month's row count and revenue, for sign-off before a merge.

    A transaction is `voided`, `replaced` or, if absent from the feed, `added`. One that moves to another month
    is removed from the old month and added to the new one. Rows with no matching calendar date have a null month.
    """
    latest = materialize(latest_corrections(corrections))
    feed = star.tables["txn_feed"].select(*TRANSACTION_COLUMNS)
    removed = materialize(
        lookup(
            feed,
            latest.select("transaction_id", "is_void"),
            ["transaction_id"],
            "inner",
        )
    )
    matched_ids = (
        removed.select("transaction_id")
        .distinct()
        .withColumn("kind", F.lit("replaced"))
    )
    added = (
        replacement_rows(latest)
        .join(matched_ids, "transaction_id", "left")
        .fillna({"kind": "added"})
    )
    removal_columns = {
        "kind": F.when(F.col("is_void"), "voided").otherwise("replaced"),
        "adds": F.lit(False),
    }
    changes = (
        removed.withColumns(removal_columns)
        .drop("is_void")
        .unionByName(added.withColumn("adds", F.lit(True)))
    )
    is_addition = F.col("adds")
    signed_amount = F.col("signed_amount")
    return (
        star.over(changes)
        .rows("year", "month")
        .groupBy("year", "month", "kind")
        .agg(
            F.count_if(~is_addition).alias("rows_removed"),
            F.count_if(is_addition).alias("rows_added"),
            coalesce_zero(
                F.sum(F.when(is_addition, signed_amount).otherwise(-signed_amount))
            ).alias("net_change"),
        )
    )
