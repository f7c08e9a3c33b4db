"""Report datasets computed directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star import FeedStar, TableStarSchema
from starmart.model.tables import EXCEPTIONS
from starmart.quality.queries import dq_exceptions
from starmart.quality.rules import (
    BEFORE_ACCOUNT_OPENED,
    REPEATED_TRANSACTION_ID,
    STANDARD_RULES,
)
from starmart.reports import accounts, measures, merchants, pages, saved_filters
from starmart.reports.time_measures import (
    TIME_MEASURES,
    daily_measures,
    quarterly_measures,
)
from starmart.sources.inputs import Inputs
from starmart.sources.warehouse import Warehouse


def executive_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly, year-to-date and prior-year net revenue, month-over-month change and average ticket."""
    return pages.monthly_trend(FeedStar.read(spark, sf_dir))


def monthly_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the impact of late-arriving rows on each month after it was first reported."""
    inputs = Inputs(spark, sf_dir)
    return pages.restatements(FeedStar(inputs), inputs["refresh_runs"])


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exception counts and affected revenue by rule, with the overall quality score."""
    return pages.quality_by_rule(FeedStar.read(spark, sf_dir))


def quality_by_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality measures and the revenue impact of exceptions by month and region."""
    return pages.quality_impact_by_slice(FeedStar.read(spark, sf_dir))


def spend_explorer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return spend by region and category for each saved filter."""
    inputs = Inputs(spark, sf_dir)
    return saved_filters.spend_by_filter(FeedStar(inputs), inputs["report_filters"])


def filtered_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction volume, net revenue and refunds for each saved filter."""
    inputs = Inputs(spark, sf_dir)
    return saved_filters.measures_by_filter(FeedStar(inputs), inputs["report_filters"])


def filtered_time_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current, year-to-date and prior-year net revenue and month-over-month change for each saved filter."""
    inputs = Inputs(spark, sf_dir)
    return saved_filters.time_measures_by_filter(
        FeedStar(inputs), inputs["report_filters"]
    )


def headline_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core and quality measures for the entire fact table."""
    return measures.evaluate_measures(
        FeedStar.read(spark, sf_dir),
        (*measures.CORE_MEASURES, *measures.QUALITY_MEASURES),
    )


def slice_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core measures by quarter, region, segment and category."""
    return measures.evaluate_measures(
        FeedStar.read(spark, sf_dir),
        by=("year", "quarter", "region", "segment", "category"),
    )


def refund_flag_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return core measures by year, category and refund flag. On purchase rows, `refund_rate` is refunds per purchase."""
    return measures.evaluate_measures(
        FeedStar.read(spark, sf_dir), by=("year", "category", "is_refund")
    )


def measures_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard cube over year, region and category, including all subtotals."""
    return measures.year_region_category_cube(FeedStar.read(spark, sf_dir))


def net_revenue_ytd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily and year-to-date net revenue by region."""
    daily = daily_measures(FeedStar.read(spark, sf_dir), ["region"])
    return daily.select("region", "date", "net_revenue", "net_revenue_ytd")


def net_revenue_ly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily net revenue by category, compared with the same day of the prior year."""
    daily = daily_measures(FeedStar.read(spark, sf_dir), ["category"])
    return daily.select("category", "date", "net_revenue", "net_revenue_ly")


def net_revenue_mom_pct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily net revenue by segment, compared with the same day of the previous month."""
    daily = daily_measures(FeedStar.read(spark, sf_dir), ["segment"])
    return daily.select(
        "segment", "date", "net_revenue", "previous_net_revenue", "net_revenue_mom_pct"
    )


def quarter_year_time_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return time measures by region and quarter, with full-year rows reported as quarter 0."""
    periods = quarterly_measures(FeedStar.read(spark, sf_dir), ["region"])
    return periods.select("region", "year", "quarter", *TIME_MEASURES)


def account_time_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly time measures for each account."""
    return accounts.monthly_account_measures(FeedStar.read(spark, sf_dir))


def active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained and returning accounts per month and segment."""
    return accounts.monthly_activity(FeedStar.read(spark, sf_dir))


def opening_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return account activity and revenue by opening-month cohort."""
    return accounts.account_cohorts(FeedStar.read(spark, sf_dir))


def account_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all accounts by net revenue, with cumulative revenue share."""
    return accounts.revenue_concentration(FeedStar.read(spark, sf_dir))


def revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return year-over-year revenue change per segment and quarter, split by gained, grown, shrunk and lost accounts."""
    return accounts.year_on_year_bridge(FeedStar.read(spark, sf_dir))


def revenue_by_region_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly net revenue by each account's region as of the transaction date."""
    inputs = Inputs(spark, sf_dir)
    return accounts.revenue_by_historical_region(
        FeedStar(inputs), inputs["account_updates"]
    )


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct accounts per category from stored sketches."""
    with Warehouse.temporary(spark).update() as draft:
        sketches = draft.replace(
            "account_sketches", accounts.account_sketches(FeedStar.read(spark, sf_dir))
        )
    return accounts.estimate_active_accounts(sketches)


def top_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 merchants by net revenue per year and region."""
    return merchants.top_merchants_by_region(FeedStar.read(spark, sf_dir))


def weekday_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction volume and revenue by category and day of week."""
    return merchants.category_weekday_totals(FeedStar.read(spark, sf_dir))


def rolling_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day net revenue per merchant."""
    return merchants.trailing_revenue(FeedStar.read(spark, sf_dir))


def ticket_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact purchase amount percentiles per year and category."""
    return merchants.category_ticket_percentiles(FeedStar.read(spark, sf_dir))


def approx_ticket_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate purchase amount percentiles per merchant."""
    return merchants.merchant_ticket_estimates(FeedStar.read(spark, sf_dir))
