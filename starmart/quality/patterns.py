"""Cross-row data-quality checks: duplicate charges, unmatched refunds and missing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import IS_PURCHASE, IS_REFUND, TOTAL
from starmart.model.star import StarSchema
from starmart.operators.joins import lookup
from starmart.operators.versions import as_of_join
from starmart.sources.scratch import checkpoint, materialize

_CHARGE_KEY = ("account_ref", "merchant_ref", "amount")


def find_duplicate_charges(star: StarSchema) -> DataFrame:
    """Find purchases with the same account, merchant, day and amount but different transaction ids.

    Redeliveries of one id count as a single charge. Duplicates are rare, so a first pass shuffles only
    a hash of each purchase, and the exact comparison runs only on rows that share a hash.
    """
    purchases = star.rows(where=IS_PURCHASE).withColumn(
        "hash", F.xxhash64(*_CHARGE_KEY, "date_ref")
    )
    dup_hashes = materialize(
        purchases.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = lookup(purchases, dup_hashes, ["hash"], "left_semi").select(
        *_CHARGE_KEY, "txn_day", "transaction_id"
    )
    duplicates = materialize(
        candidates.distinct()
        .groupBy(*_CHARGE_KEY, "txn_day")
        .agg(
            F.count("*").alias("charge_count"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
        .filter(F.col("charge_count") > 1)
    )
    enriched = star.attach(
        duplicates.dropna(),
        "account_id",
        "merchant_id",
        matched=("account", "merchant"),
    )
    return enriched.select(
        "account_id",
        "merchant_id",
        F.col("txn_day").alias("date"),
        "amount",
        "charge_count",
        "first_transaction_id",
        (F.col("amount") * (F.col("charge_count") - 1))
        .cast(TOTAL)
        .alias("excess_amount"),
    )


def match_refunds(star: StarSchema) -> DataFrame:
    """Match each refund to the latest purchase, if any, with the same account, merchant and amount up to its date.

    To avoid a many-to-many join, both sides are reduced to one row per join key and day and matched
    with an as-of join. Purchases whose key matches no refund are filtered out first.
    """
    refunds = materialize(
        star.rows(matched=("account", "merchant"), where=IS_REFUND)
        .select(
            "transaction_id",
            "account_ref",
            "merchant_ref",
            F.abs("amount").alias("amount"),
            "txn_day",
        )
        .dropna(subset=["amount", "txn_day"])
    )
    refund_days = materialize(refunds.select(*_CHARGE_KEY, "txn_day").distinct())
    purchases = (
        lookup(
            star.rows(where=IS_PURCHASE),
            refund_days.select(*_CHARGE_KEY),
            _CHARGE_KEY,
            "left_semi",
        )
        .groupBy(*_CHARGE_KEY, "txn_day")
        .agg(
            F.min("transaction_id").alias("purchase_id"),
            F.max("txn_day").alias("purchase_day"),
        )
        .filter(F.col("purchase_day").isNotNull())
    )
    matches = materialize(as_of_join(refund_days, purchases, _CHARGE_KEY, "txn_day"))
    return lookup(refunds, matches, [*_CHARGE_KEY, "txn_day"]).select(
        "transaction_id",
        F.col("txn_day").alias("refund_date"),
        F.col("amount").alias("refund_amount"),
        "purchase_id",
        F.datediff("txn_day", "purchase_day").alias("days_to_refund"),
    )


def find_activity_gaps(star: StarSchema, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` calendar days without transactions between a merchant's active days."""
    active_days = (
        star.rows("date", matched=("date",)).select("merchant_ref", "date").distinct()
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("merchant_ref").orderBy("date")
    )
    gaps = (
        active_days.withColumns(
            {
                "gap_start": F.date_add(previous_date, 1),
                "gap_end": F.date_sub("date", 1),
            }
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= min_days)
    )
    return star.describe(gaps, "merchant", "merchant_id").select(
        "merchant_id", "gap_start", "gap_end", "gap_days"
    )


def check_daily_volume(star: StarSchema, lookback_weeks: int = 8) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the previous `lookback_weeks`.

    This detects missing files, which row-level rules cannot. A day is `missing`, `low` or `high` if it deviates by
    more than both 50% and three Poisson standard deviations. Days outside the data's date range are excluded.
    """
    counts = checkpoint(
        star.rows("date", matched=("date",))
        .groupBy("date")
        .agg(F.count("*").alias("txn_count"))
    )
    first_day, last_day = counts.agg(
        F.unix_date(F.min("date")), F.unix_date(F.max("date"))
    ).first()
    days = star.dimension("date").filter(
        F.unix_date("date").between(F.lit(first_day), F.lit(last_day))
    )
    lookback = (
        Window.partitionBy("day_of_week")
        .orderBy("date")
        .rowsBetween(-lookback_weeks, -1)
    )
    txn_count = F.col("txn_count")
    baseline = F.col("usual_count")
    status = (
        F.when(baseline.isNull(), "no_history")
        .when(
            F.abs(txn_count - baseline)
            <= F.greatest(baseline / 2, 3 * F.sqrt(baseline + 1)),
            "normal",
        )
        .when(txn_count == 0, "missing")
        .when(txn_count < baseline, "low")
        .otherwise("high")
    )
    return (
        days.join(counts, "date", "left")
        .fillna({"txn_count": 0})
        .select(
            "date",
            "day_of_week",
            "txn_count",
            F.percentile("txn_count", 0.5).over(lookback).alias("usual_count"),
        )
        .withColumn("status", status)
    )
