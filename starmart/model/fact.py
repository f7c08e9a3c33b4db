"""The transaction fact table: one narrow row per feed row, including invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_day
from starmart.functions.money import signed_amount
from starmart.operators.gathered import lookup_clustered
from starmart.operators.joins import Lookup, join_lookups
from starmart.operators.skew import HotKeys
from starmart.sources.inputs import Tables

FACT_COLUMNS = (
    "transaction_id",
    "date_key",
    "account_key",
    "merchant_key",
    "amount",
    "signed_amount",
    "is_refund",
)
ORPHAN_ACCOUNT_ID = "orphan_account_id"
# The lineage column and its two standard values.
SOURCE = "source"
FEED_SOURCE = "feed"
CORRECTION_SOURCE = "correction"


def with_derived_columns(feed: DataFrame) -> DataFrame:
    """Add the columns that need no lookup: `txn_day`, `date_key` and `signed_amount`.

    The date key is computed rather than looked up, so dates outside the calendar still get a key.
    """
    return (
        feed.withColumn("txn_day", parse_day(F.col("txn_date")))
        .withColumn("date_key", date_key(F.col("txn_day")))
        .withColumn("signed_amount", signed_amount(F.col("amount"), F.col("is_refund")))
    )


def fact_rows(
    feed: DataFrame,
    dimensions: Tables,
    *extra_columns: str | Column,
    keys_like: DataFrame | None = None,
    gathered_by: Column | None = None,
) -> DataFrame:
    """Build fact rows from the feed, appending any `extra_columns`. Unmatched ids get null surrogate keys.

    `keys_like` is a cheaper DataFrame to sample for hot keys instead of `feed`. `gathered_by` is a partition
    expression, such as the month of `date_key`, to cluster rows by during the joins; see `lookup_clustered`.
    """
    key_lookups = [
        Lookup(
            dimensions[f"dim_{name}"].select(f"{name}_id", f"{name}_key"),
            [f"{name}_id"],
        )
        for name in ("merchant", "account")
    ]
    if gathered_by is not None:
        joined_df = lookup_clustered(
            with_derived_columns(feed).drop("signed_amount"), key_lookups, gathered_by
        )
        signed_amount_col = signed_amount(F.col("amount"), F.col("is_refund"))
        return joined_df.withColumn("signed_amount", signed_amount_col).select(
            *FACT_COLUMNS, *extra_columns
        )
    hot_keys = HotKeys(feed if keys_like is None else keys_like)
    return with_derived_columns(join_lookups(feed, key_lookups, hot_keys)).select(
        *FACT_COLUMNS, *extra_columns
    )


def stored_fact_rows(
    feed: DataFrame, dimensions: Tables, *extra_columns: str, **options
) -> DataFrame:
    """Build `fact_rows` in the warehouse schema, including the metadata columns that downstream jobs need.

    These are `received_at`, `source` and, for orphan rows, the account id used to backfill the surrogate key.
    """
    received_at = (
        F.col("received_at")
        if "received_at" in feed.columns
        else F.lit(None).cast("timestamp")
    )
    orphan_id = F.when(F.col("account_key").isNull(), F.col("account_id"))
    metadata_columns = (
        received_at.alias("received_at"),
        source_column(feed).alias(SOURCE),
        orphan_id.alias(ORPHAN_ACCOUNT_ID),
    )
    return fact_rows(feed, dimensions, *metadata_columns, *extra_columns, **options)


def source_column(feed: DataFrame) -> Column:
    """Return each row's source, defaulting to `FEED_SOURCE` when the column is missing or null."""
    explicit_source = (
        F.col(SOURCE).cast("string") if SOURCE in feed.columns else F.lit(None)
    )
    return F.coalesce(explicit_source, F.lit(FEED_SOURCE))
