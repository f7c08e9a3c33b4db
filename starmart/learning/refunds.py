"""Refund probability model for checking missing refund flags and unflagged negative amounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.model.star import StarSchema
from starmart.operators.joins import Lookup, join_lookups
from starmart.operators.skew import with_row_salt
from starmart.sources.scratch import materialize

# Bucket boundaries for days since the last matching charge. Most refunds follow their purchase within weeks.
_DELAY_BANDS = (7, 30, 45, 90)
# Weight of the prior, in rows, when shrinking a group's refund rate toward its parent group's rate.
_PRIOR_ROWS = 20
# Most predictive first; each feature refines the estimate from the preceding ones.
_FEATURES = ("delay", "sign", "category")


def refund_probabilities(
    star: StarSchema, holdout: timedelta = timedelta(days=180)
) -> DataFrame:
    """Train on labelled rows received at least `holdout` before the latest row, and score all other rows.

    The estimate is the smoothed refund rate of training rows with the same amount sign, category and delay
    since the last matching charge. No feature uses the refund flag, so labels of scored rows cannot leak.
    The fact table must have a `received_at` column.
    """
    latest_micros = star.fact.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    cutoff = latest_micros - holdout // timedelta(microseconds=1)
    is_training = (F.unix_micros("received_at") <= cutoff) & F.col(
        "is_refund"
    ).isNotNull()
    repeat_charges = _repeated_charges(star)
    training_groups = _with_features(star, is_training, repeat_charges).groupBy(
        *_FEATURES
    )
    group_counts = materialize(
        training_groups.agg(
            F.count("*").alias("rows"), F.count_if("is_refund").alias("refunds")
        )
    )

    totals = F.struct(F.sum("rows").alias("rows"), F.sum("refunds").alias("refunds"))
    row_count, refund_count = (
        count or 0 for count in group_counts.agg(totals).first()[0]
    )
    estimate = F.lit((refund_count + 1) / (row_count + 2))
    lookups = []
    for depth in range(1, len(_FEATURES) + 1):
        features = _FEATURES[:depth]
        group_col = f"group_{depth}"
        lookups.append(
            Lookup(
                group_counts.groupBy(*features).agg(totals.alias(group_col)),
                features,
                nulls_match=True,
            )
        )
        row_count = F.zeroifnull(f"{group_col}.rows")
        refund_count = F.zeroifnull(f"{group_col}.refunds")
        estimate = (refund_count + _PRIOR_ROWS * estimate) / (row_count + _PRIOR_ROWS)
    clipped_probability = F.least(
        F.greatest(estimate, F.lit(1e-6)), F.lit(1 - 1e-6)
    ).alias("refund_probability")
    scored = join_lookups(_with_features(star, ~is_training, repeat_charges), lookups)
    return scored.select(
        "transaction_id", "received_at", "amount", "is_refund", clipped_probability
    )


def _charge_key() -> Column:
    """Build a key that matches charges on account, merchant and absolute amount, hashed to reduce shuffle size."""
    return F.xxhash64("account_ref", "merchant_ref", F.abs("amount"))


def _repeated_charges(star: StarSchema) -> DataFrame:
    """Return one row per charge key and day it recurs, with the days since its previous occurrence."""
    charge_days = star.fact.select(_charge_key().alias("charge"), "txn_day").distinct()
    prev_day = F.lag("txn_day").over(Window.partitionBy("charge").orderBy("txn_day"))
    return materialize(
        charge_days.withColumn("days_since", F.datediff("txn_day", prev_day)).dropna(
            subset="days_since"
        )
    )


def _with_features(
    star: StarSchema, condition: Column, repeat_charges: DataFrame
) -> DataFrame:
    charges = with_row_salt(star.rows(where=condition)).withColumn(
        "charge", _charge_key()
    )
    return join_lookups(
        charges,
        [
            star.lookup("merchant", "category"),
            Lookup(repeat_charges, ["charge", "txn_day"]),
        ],
    ).withColumns(
        {
            "delay": sum(
                (F.col("days_since") > days).cast("int") for days in _DELAY_BANDS
            ),
            "sign": F.signum("amount").cast("int"),
        }
    )
