"""Suggested fixes for source values: nonstandard date formats, variant spellings and retired merchant ids."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_day, repair_day
from starmart.functions.money import total
from starmart.model.fact import with_derived_columns
from starmart.operators.chains import resolve_chain_ends
from starmart.operators.joins import lookup
from starmart.operators.reshape import union_all
from starmart.sources.inputs import Tables
from starmart.sources.scratch import checkpoint, materialize


def repair_dates(feed: DataFrame) -> DataFrame:
    """Return the rows with invalid dates, each with the date parsed from another known format, if one matches."""
    return (
        feed.filter(parse_day(F.col("txn_date")).isNull())
        .select(
            "transaction_id",
            "txn_date",
            repair_day(F.col("txn_date")).alias("repaired_date"),
        )
        .withColumn("date_key", date_key(F.col("repaired_date")))
    )


def repair_account_ids(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each orphan account id in the feed to a known account, ignoring case and surrounding spaces.

    The `status` is `matched` for exactly one candidate account, `ambiguous` for several and `unknown` for none.
    """
    join_key = F.upper(F.trim("account_id"))
    candidates = accounts.groupBy(join_key.alias("plain")).agg(
        F.count("*").alias("alike"), F.min("account_id").alias("listed")
    )
    orphans = _aggregate_orphan_ids(feed, accounts, "account_id").withColumn(
        "plain", join_key
    )
    is_matched = F.col("alike") == 1
    return lookup(materialize(orphans), candidates, ["plain"]).select(
        "account_id",
        F.when(is_matched, "matched")
        .when(F.col("alike") > 1, "ambiguous")
        .otherwise("unknown")
        .alias("status"),
        F.when(is_matched, F.col("listed")).alias("repaired_account_id"),
        "txn_count",
        "net_revenue",
    )


def _aggregate_orphan_ids(
    feed: DataFrame, reference_df: DataFrame, id_column: str
) -> DataFrame:
    return (
        with_derived_columns(feed)
        .dropna(subset=id_column)
        .groupBy(id_column)
        .agg(
            F.count("*").alias("txn_count"), total("signed_amount").alias("net_revenue")
        )
        .join(reference_df, id_column, "left_anti")
    )


def conform_labels(tables_by_attribute: Tables) -> DataFrame:
    """Map each raw label to its most frequent spelling, ignoring differences in case and spacing.

    `tables_by_attribute` maps a column name to the reference table that contains it. Blank labels conform to null.
    """
    label_counts = (
        reference_df.filter(F.col(attribute).isNotNull())
        .groupBy(
            F.lit(attribute).alias("attribute"), F.col(attribute).alias("raw_label")
        )
        .agg(F.count("*").alias("member_count"))
        for attribute, reference_df in tables_by_attribute.items()
    )
    variants = checkpoint(
        union_all(label_counts).withColumn(
            "plain", _normalize_label(F.col("raw_label"))
        )
    )
    canonical_labels = (
        variants.filter(F.col("plain") != "")
        .groupBy("attribute", "plain")
        .agg(
            F.min_by("raw_label", F.struct(-F.col("member_count"), "raw_label")).alias(
                "conformed_label"
            )
        )
    )
    conformed = lookup(variants, canonical_labels, ["attribute", "plain"])
    return conformed.select("attribute", "raw_label", "conformed_label", "member_count")


def _normalize_label(label: Column) -> Column:
    """Normalize a label's spacing, case and Unicode form (NFC).

    Spark has no built-in Unicode normalization, so this uses a pandas UDF, applied only to distinct labels.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(labels: pd.Series) -> pd.Series:
        return labels.map(lambda text: unicodedata.normalize("NFC", text.lower()))

    return to_lowercase_nfc(F.regexp_replace(F.trim(label), " +", " "))


def resolve_successors(
    feed: DataFrame, merchants: DataFrame, successors: DataFrame
) -> DataFrame:
    """Resolve each orphan merchant id in the feed to the first known merchant in its successor chain.

    An unresolved id has the status `loop` if its chain contains a cycle, and `dead_end` otherwise.
    """
    known_ids = merchants.select("merchant_id")
    edges = successors.dropna().join(known_ids, "merchant_id", "left_anti")
    chains = resolve_chain_ends(
        edges.select(
            F.col("merchant_id").alias("node"), F.col("successor_id").alias("next")
        )
    )
    chain_ends = lookup(
        chains,
        known_ids.select(
            F.col("merchant_id").alias("end"), F.lit(True).alias("resolved")
        ),
        ["end"],
    )
    orphans = _aggregate_orphan_ids(feed, merchants, "merchant_id")
    is_resolved = F.col("resolved")
    has_cycle = F.col("node").isNotNull() & F.col("end").isNull()
    return orphans.join(
        chain_ends, F.col("merchant_id") == F.col("node"), "left"
    ).select(
        "merchant_id",
        F.when(is_resolved, "resolved")
        .when(has_cycle, "loop")
        .otherwise("dead_end")
        .alias("status"),
        F.when(is_resolved, F.col("end")).alias("resolved_merchant_id"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
        "txn_count",
        "net_revenue",
    )
