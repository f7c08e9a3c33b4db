"""Account reports. Each pre-aggregates the fact table by account to limit skew from high-volume accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.money import TOTAL, coalesce_zero, safe_divide, total
from starmart.model.account_history import daily_values
from starmart.model.star import FeedStar, StarSchema
from starmart.operators.ordering import running_total
from starmart.operators.versions import as_of_join
from starmart.reports.time_measures import TIME_MEASURES, monthly_measures

# 2**14 registers give a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_BITS = 14


def monthly_account_measures(star: StarSchema) -> DataFrame:
    """Compute time measures for each listed account, for the months in which it has transactions."""
    monthly = monthly_measures(star, ["account_ref"], fill=False)
    return star.describe(monthly, "account", "account_id").select(
        "account_id", "year", "month", *TIME_MEASURES
    )


def monthly_activity(star: StarSchema) -> DataFrame:
    """Count active accounts per month and segment, split into new, retained from the previous month, and returning."""
    active_months = (
        star.rows("year", "month", matched=("date",))
        .select("account_ref", "year", "month")
        .distinct()
    )
    month_seq = F.col("year") * 12 + F.col("month")
    month_gap = month_seq - F.lag(month_seq).over(
        Window.partitionBy("account_ref").orderBy("year", "month")
    )
    return (
        star.describe(active_months, "account", "segment")
        .withColumn("pause", month_gap)
        .groupBy("year", "month", "segment")
        .agg(
            F.count("*").alias("active_count"),
            F.count_if(F.col("pause").isNull()).alias("new_count"),
            F.count_if(F.col("pause") == 1).alias("retained_count"),
            F.count_if(F.col("pause") > 1).alias("returning_count"),
        )
    )


def account_cohorts(star: StarSchema) -> DataFrame:
    """Compute account activity and net revenue by opening-month cohort and months since opening."""
    cohort_month = F.trunc("opened_on", "month").alias("cohort_month")
    months_open = (month_index(F.col("date")) - month_index(F.col("opened_on"))).alias(
        "months_open"
    )
    cohort_sizes = (
        star.dimension("account")
        .groupBy(cohort_month)
        .agg(F.count("*").alias("cohort_size"))
    )
    activity = (
        star.rows("date", "opened_on", matched=("date", "account"))
        .filter(F.col("date") >= F.col("opened_on"))
        .groupBy(cohort_month, months_open, "account_ref")
        .agg(total("signed_amount").alias("net"))
        .groupBy("cohort_month", "months_open")
        .agg(F.count("*").alias("active_accounts"), total("net").alias("net_revenue"))
    )
    active_share = safe_divide(F.col("active_accounts"), F.col("cohort_size")).alias(
        "active_share"
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_open",
        "cohort_size",
        "active_accounts",
        active_share,
        "net_revenue",
    )


def revenue_concentration(star: StarSchema) -> DataFrame:
    """Rank all listed accounts, including inactive ones, by net revenue with a cumulative total and share."""
    totals = star.fact.groupBy("account_ref").agg(
        F.count("*").alias("rows"), total("signed_amount").alias("net")
    )
    accounts = (
        star.dimension("account")
        .join(totals, "account_ref", "left")
        .select(
            "account_id",
            F.zeroifnull("rows").alias("txn_count"),
            coalesce_zero(F.col("net")).alias("net_revenue"),
        )
    )
    return running_total(
        accounts, [F.desc("net_revenue"), "account_id"], "net_revenue"
    ).select(
        *accounts.columns,
        F.col("position").alias("place"),
        F.col("running_total").cast(TOTAL).alias("cumulative_net"),
        safe_divide(F.col("running_total"), F.col("grand_total")).alias(
            "cumulative_share"
        ),
    )


def year_on_year_bridge(star: StarSchema) -> DataFrame:
    """Attribute the year-over-year revenue change per segment and quarter to gained, grown, shrunk and lost accounts.

    Prior-year net revenue plus the four components equals current net revenue. Excludes the first calendar
    year and quarters with no transactions from listed accounts. An incomplete quarter is compared with the
    prior year only through the latest transaction date, which is reported in `compared_through`.
    """
    dated_txns = star.rows("date", "year", "quarter", matched=("date",))
    latest_day = F.lit(star.latest_day()).cast("date")
    # Emit each row twice: once for its own year, and once as the prior-year value for the next year.
    amount = F.zeroifnull("signed_amount")
    year_offset = F.col("years_on")
    exploded = dated_txns.withColumn("years_on", F.explode(F.lit([0, 1])))
    exploded = exploded.filter(F.add_months("date", 12 * year_offset) <= latest_day)
    per_account = exploded.groupBy(
        "account_ref", (F.col("year") + year_offset).alias("year"), "quarter"
    ).agg(
        total(F.when(year_offset == 1, amount)).alias("then"),
        total(F.when(year_offset == 0, amount)).alias("now"),
    )
    comparable = per_account.filter(
        F.col("year").between(star.calendar.first_year + 1, star.calendar.last_year)
    )
    prior, current = F.col("then"), F.col("now")
    components = {
        "net_revenue_ly": prior,
        "gained": F.when(prior.isNull(), current),
        "grown": F.when(current > prior, current - prior),
        "shrunk": F.when(current < prior, current - prior),
        "lost": F.when(current.isNull(), -prior),
        "net_revenue": current,
    }
    return (
        star.describe(comparable, "account", "segment")
        .groupBy("year", "quarter", "segment")
        .agg(
            F.count(current).alias("active_accounts"),
            *(
                coalesce_zero(F.sum(expr)).alias(name)
                for name, expr in components.items()
            ),
        )
        .withColumn(
            "traded",
            F.max("active_accounts").over(Window.partitionBy("year", "quarter")) > 0,
        )
        .filter("traded")
        .drop("traded")
        .withColumn(
            "compared_through",
            F.least(F.expr("last_day(make_date(year, 3 * quarter, 1))"), latest_day),
        )
    )


def revenue_by_historical_region(star: FeedStar, updates: DataFrame) -> DataFrame:
    """Compute monthly net revenue by each account's region as of the transaction date."""
    daily_totals = (
        star.rows("date", matched=("date",))
        .groupBy(F.col("account_ref").alias("account_id"), "date")
        .agg(F.count("*").alias("rows"), total("signed_amount").alias("net"))
    )
    with_region = as_of_join(
        daily_totals,
        daily_values(star.tables["accounts"], updates, "region"),
        ["account_id"],
        "date",
    )
    return with_region.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "region"
    ).agg(F.sum("rows").alias("txn_count"), total("net").alias("net_revenue"))


def account_sketches(star: StarSchema) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of listed accounts per month and category.

    Sketches use source ids rather than surrogate keys, so they can be merged across rebuilds.
    """
    txns = star.rows(
        "year", "month", "category", "account_id", matched=("date", "account")
    )
    return txns.groupBy("year", "month", "category").agg(
        F.count("*").alias("txn_count"),
        F.hll_sketch_agg(F.xxhash64("account_id"), SKETCH_BITS).alias("accounts"),
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct accounts using only the output of `account_sketches`."""
    ytd_window = Window.partitionBy("year", "category").orderBy("month")
    return sketches.withColumns(
        {
            "active_accounts": F.hll_sketch_estimate("accounts"),
            "active_accounts_ytd": F.hll_sketch_estimate(
                F.hll_union_agg("accounts").over(ytd_window)
            ),
        }
    ).drop("accounts")
