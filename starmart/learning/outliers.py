"""Amount outlier detection: plausible ranges per category and anomaly scores per transaction."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.money import IS_PURCHASE
from starmart.model.star import StarSchema
from starmart.operators.concurrency import run_concurrently
from starmart.operators.gathered import lookup_clustered
from starmart.operators.joins import Lookup, lookup
from starmart.quality.rules import NEGATIVE_NON_REFUND
from starmart.sources.scratch import materialize

# Prevents floating-point error from removing an amount that lies exactly on a limit.
_TOLERANCE = 1e-9
# Weight of the prior, in rows, when shrinking an account or merchant baseline toward the global baseline.
_PRIOR_ROWS = 5
# Variance floor for log amounts, so that tiny price changes at a fixed-price merchant are not flagged.
_MIN_VARIANCE = 0.01


def compute_outlier_limits(star: StarSchema, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each category's inlier range of purchase amounts by log-scale sigma clipping until convergence.

    `num_stddevs` must be at least 1, or a whole category could be trimmed away.
    The fact table is scanned once and aggregated to counts per amount. A category's inliers always form a
    contiguous range, so each iteration needs only those counts and one row per category.
    """
    counts = materialize(
        star.rows("category", where=IS_PURCHASE)
        .groupBy("category", "amount")
        .agg(F.count("*").alias("copies"))
        .withColumn("log", F.log("amount"))
    )
    limits = counts.groupBy("category").agg(
        F.sum("copies").alias("purchase_count"),
        # Centring on the mode avoids catastrophic cancellation when the variance is tiny.
        F.max_by("log", "copies").alias("origin"),
        F.lit(0).alias("rounds"),
        *_inlier_aggregates(),
        F.lit(0.0).alias("mean"),
        F.lit(float("inf")).alias("reach"),
        F.lit(True).alias("has_outliers"),
    )
    while True:
        observation = Observation()
        trimmed = _trim_outliers(
            counts, limits.filter("has_outliers"), num_stddevs
        ).union(limits.filter("NOT has_outliers"))
        limits = materialize(
            trimmed.observe(observation, F.count_if("has_outliers").alias("unsettled"))
        )
        if not observation.get["unsettled"]:
            outlier_count = (F.col("purchase_count") - F.col("kept")).alias(
                "outlier_count"
            )
            return limits.select(
                "category",
                "purchase_count",
                outlier_count,
                "rounds",
                "lowest_kept",
                "highest_kept",
            )


def _inlier_aggregates() -> list[Column]:
    return [
        F.sum("copies").alias("kept"),
        F.min("amount").alias("lowest_kept"),
        F.max("amount").alias("highest_kept"),
    ]


def _trim_outliers(
    counts: DataFrame, limits: DataFrame, num_stddevs: float
) -> DataFrame:
    """Drop amounts outside each category's limits and recompute the limits from the inliers."""
    centred_log = F.col("log") - F.col("origin")
    frequency = F.col("copies")
    in_current_range = F.col("amount").between(
        F.col("lowest_kept"), F.col("highest_kept")
    )
    is_inlier = in_current_range & (
        F.abs(centred_log - F.col("mean")) <= F.col("reach")
    )
    mean = F.sum(frequency * centred_log) / F.sum(frequency)
    variance = (
        F.sum(frequency * centred_log * centred_log) / F.sum(frequency) - mean * mean
    )
    max_deviation = num_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0))) + _TOLERANCE
    inliers = lookup(counts, limits, ["category"], "inner", nulls_match=True).filter(
        is_inlier
    )
    return inliers.groupBy("category", "purchase_count", "origin").agg(
        (F.max("rounds") + (F.sum(frequency) < F.max("kept")).cast("int")).alias(
            "rounds"
        ),
        *_inlier_aggregates(),
        mean.alias("mean"),
        max_deviation.alias("reach"),
        (
            F.greatest(F.max(centred_log) - mean, mean - F.min(centred_log))
            > max_deviation
        ).alias("has_outliers"),
    )


def anomaly_scores(star: StarSchema, threshold: float = 3.0) -> DataFrame:
    """Compute an amount anomaly score for each transaction that passes all data quality rules.

    `account_z` and `merchant_z` are leave-one-out z-scores of the log absolute amount within the
    account and the merchant. `anomaly_score` is the geometric mean of their absolute values, so
    it is high only if the amount is unusual for both. A null amount gives a null score.
    """
    log_amount = F.log1p(F.abs("amount"))
    has_valid_sign = ~NEGATIVE_NON_REFUND.broken
    transactions = star.rows(where=has_valid_sign)
    mean, variance = (
        stat or 0.0
        for stat in transactions.agg(F.avg(log_amount), F.var_pop(log_amount)).first()
    )
    centred_log = log_amount - mean
    moments = F.struct(
        F.count(centred_log).alias("rows"),
        F.sum(centred_log).alias("sum"),
        F.sum(centred_log**2).alias("squares"),
    )

    def build_baseline_lookup(dim: str) -> Lookup:
        """Build baselines only for keys present in the dimension, so the inner join also drops orphan rows."""
        baselines = star.describe(
            transactions.groupBy(f"{dim}_ref").agg(moments.alias(dim)), dim, f"{dim}_id"
        )
        return Lookup(materialize(baselines), [f"{dim}_ref"], "inner")

    dimensions = ("merchant", "account")
    lookups = run_concurrently(
        transactions.sparkSession,
        *(partial(build_baseline_lookup, dim) for dim in dimensions),
    )
    scored = lookup_clustered(
        transactions, [star.lookup("date", "date", how="inner"), *lookups]
    ).withColumns(
        {
            f"{dim}_z": _leave_one_out_z_score(centred_log, F.col(dim), variance)
            for dim in dimensions
        }
    )
    score = F.sqrt(F.abs(F.col("account_z") * F.col("merchant_z")))
    output_cols = (
        "transaction_id",
        "account_id",
        "merchant_id",
        "date",
        "amount",
        "is_refund",
        "account_z",
        "merchant_z",
    )
    is_anomaly = F.coalesce(score > threshold, F.lit(False))
    return scored.select(
        *output_cols, score.alias("anomaly_score"), is_anomaly.alias("is_anomaly")
    )


def _leave_one_out_z_score(
    value: Column, moments: Column, global_variance: float
) -> Column:
    """Compute the z-score against a baseline that excludes the row, so an outlier cannot mask itself."""
    weight = moments["rows"] - 1 + _PRIOR_ROWS
    mean = (moments["sum"] - value) / weight
    variance = (
        moments["squares"] - value * value + _PRIOR_ROWS * global_variance
    ) / weight - mean * mean
    return (value - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE)))
