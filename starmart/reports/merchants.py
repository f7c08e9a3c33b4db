"""Merchant and merchant category reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import AMOUNT, IS_PURCHASE, safe_divide, total
from starmart.model.star import DIMENSIONS, StarSchema
from starmart.operators.joins import null_safe_join
from starmart.operators.ordering import exact_percentiles
from starmart.reports.time_measures import trailing_measures

# Keeps a quantile sketch's rank error near 0.1% in a few tens of kilobytes.
QUANTILE_SKETCH_SIZE = 2048


def top_merchants_by_region(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by net revenue per year and region, with their revenue share."""
    group_cols = ["year", "region"]
    revenue = (
        star.rows(*group_cols, matched=DIMENSIONS, where="amount IS NOT NULL")
        .groupBy(*group_cols, "merchant_ref")
        .agg(total("signed_amount").alias("net_revenue"))
    )
    # Using this window only for ranking lets Spark apply the top-N limit in each task before the shuffle.
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("net_revenue"), "merchant_id"
    )
    ranked = star.describe(revenue, "merchant", "merchant_id").withColumn(
        "place", F.row_number().over(window)
    )
    top_merchants = star.describe(
        ranked.filter(F.col("place") <= top_n), "merchant", "merchant_name"
    )
    region_totals = revenue.groupBy(*group_cols).agg(
        total("net_revenue").alias("market_net")
    )
    share = safe_divide(F.col("net_revenue"), F.col("market_net")).alias("share")
    with_totals = null_safe_join(top_merchants, region_totals, group_cols)
    return with_totals.select(
        *group_cols, "place", "merchant_id", "merchant_name", "net_revenue", share
    )


def category_weekday_totals(star: StarSchema) -> DataFrame:
    """Compute transaction volume and net revenue by category and day of week."""
    group_cols = ["category", "day_of_week", "is_weekend"]
    weekday_totals = (
        star.rows("date", *group_cols, matched=("date",))
        .groupBy("date", *group_cols)
        .agg(F.count("*").alias("rows"), total("signed_amount").alias("net"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("txn_count"),
            total("net").alias("net_revenue"),
            F.count("*").alias("trading_days"),
        )
    )
    return weekday_totals.withColumns(
        {
            "avg_daily_net": safe_divide(F.col("net_revenue"), F.col("trading_days")),
            "txn_share": safe_divide(
                F.col("txn_count"),
                F.sum("txn_count").over(Window.partitionBy("category")),
            ),
        }
    )


def trailing_revenue(star: StarSchema) -> DataFrame:
    """Compute daily, trailing 7-day and trailing 28-day net revenue for each listed merchant's active days."""
    daily = star.describe(
        trailing_measures(star, ["merchant_ref"], (7, 28)), "merchant", "merchant_id"
    )
    return daily.select(
        "merchant_id",
        "date",
        "net_revenue",
        "net_revenue_7d",
        "net_revenue_28d",
        "txn_count_28d",
    )


def category_ticket_percentiles(star: StarSchema) -> DataFrame:
    """Compute the exact p50, p90 and p99 purchase amount per year and category."""
    purchases = star.rows("year", "category", matched=("date",), where=IS_PURCHASE)
    percentiles = exact_percentiles(
        purchases, ["year", "category"], "amount", {"p50": 50, "p90": 90, "p99": 99}
    )
    return percentiles.withColumnRenamed("row_count", "purchase_count")


def merchant_ticket_estimates(star: StarSchema) -> DataFrame:
    """Estimate the p50, p95 and p99 purchase amount for each listed merchant.

    The KLL sketch stores integer cents, so every estimate is one of the merchant's actual amounts.
    """
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    purchases = star.rows(where=IS_PURCHASE)
    estimates = purchases.groupBy("merchant_ref").agg(
        F.count("*").alias("purchase_count"),
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(quantiles.values()))).alias(
            "cents"
        ),
    )
    quantile_cols = [
        (F.col("cents")[index].cast("decimal(20,0)") / 100).cast(AMOUNT).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return star.describe(estimates, "merchant", "merchant_id").select(
        "merchant_id", "purchase_count", *quantile_cols
    )
