"""Inject known defects into a feed to test validation and the quality gate.

Sampling hashes the transaction id and the seed, so results are deterministic regardless of partitioning or retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 7
# Fraction of transactions that receive each defect, and the values to inject.
DEFECT_RATES = {
    "unknown_merchant": 0.008,
    "negative_non_refund": 0.006,
    "far_future_date": 0.006,
}
UNKNOWN_MERCHANT_ID = 999
FAR_FUTURE_DATE = "2099-01-01"


def inject_feed_defects(
    feed: DataFrame,
    merchants: DataFrame,
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = DEFECT_RATES,
) -> DataFrame:
    """Inject one defect per sampled transaction and record it in `defect`. Duplicate ids get the same defect."""
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit("defect"), "transaction_id"), F.lit(2**53))
        / 2**53
    )
    defect = F.coalesce(
        *(
            F.when(uniform_draw < threshold, name)
            for name, threshold in zip(rates, accumulate(rates.values()))
        )
    )
    defects_by_column = {
        "merchant_id": ("unknown_merchant", F.lit(_find_unused_merchant_id(merchants))),
        "amount": ("negative_non_refund", -F.col("amount")),
        "is_refund": ("negative_non_refund", F.lit(False)),
        "txn_date": ("far_future_date", F.lit(FAR_FUTURE_DATE)),
    }
    corrupted_columns = {
        column: F.when(F.col("defect") == name, value).otherwise(F.col(column))
        for column, (name, value) in defects_by_column.items()
    }
    return feed.withColumn("defect", defect).withColumns(corrupted_columns)


def _find_unused_merchant_id(merchants: DataFrame) -> int:
    """Return the smallest unused merchant id greater than or equal to `UNKNOWN_MERCHANT_ID`."""
    existing_ids = merchants.select("merchant_id").filter(
        F.col("merchant_id") >= UNKNOWN_MERCHANT_ID
    )
    if existing_ids.filter(F.col("merchant_id") == UNKNOWN_MERCHANT_ID).isEmpty():
        return UNKNOWN_MERCHANT_ID
    candidate_ids = existing_ids.select(
        F.try_add("merchant_id", F.lit(1)).alias("merchant_id")
    )
    return (
        candidate_ids.join(existing_ids, "merchant_id", "left_anti")
        .agg(F.min("merchant_id"))
        .first()[0]
    )
