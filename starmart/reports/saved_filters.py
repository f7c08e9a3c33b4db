"""Evaluate all saved dashboard filters in a single pass over the fact table.

A filter has lists of selected values and inclusive date bounds. A null or empty list, or a null bound,
applies no restriction; a null inside a list matches null values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import all_of
from starmart.functions.money import IS_REFUND, relative_change, total
from starmart.model.star import StarSchema
from starmart.operators.joins import Lookup, join_lookups
from starmart.reports.measures import derived_measures
from starmart.reports.views import daily_spend
from starmart.sources.scratch import checkpoint

FILTER_LIST_COLUMNS = {
    "region": "regions",
    "category": "categories",
    "segment": "segments",
}

_REFUND_FLAG_MATCHES = "is_refund IS NULL OR is_refund = refunds"


def spend_by_filter(star: StarSchema, filters: DataFrame) -> DataFrame:
    """Aggregate the daily spend view by filter, region and category. The view has no segment or refund flag."""
    matched_df = match_filters(daily_spend(star), filters, ["region", "category"])
    return matched_df.groupBy("filter_id", "region", "category").agg(
        F.sum("txn_count").alias("txn_count"),
        total("net_amount").alias("net_amount"),
        total("refund_amount").alias("refund_amount"),
    )


def measures_by_filter(star: StarSchema, filters: DataFrame) -> DataFrame:
    """Compute volume, net revenue and refunds per filter. The refund count ignores the filter's refund flag."""
    refund_flag_matches = F.expr(_REFUND_FLAG_MATCHES)
    matched_df = match_filters(
        _aggregate_to_filter_grain(star), filters, list(FILTER_LIST_COLUMNS)
    )
    totals = matched_df.groupBy("filter_id").agg(
        F.sum(F.when(refund_flag_matches, F.col("rows"))).alias("total_transactions"),
        total(F.when(refund_flag_matches, F.col("net"))).alias("net_revenue"),
        F.sum(F.when(F.col("refunds"), F.col("rows"))).alias("refund_count"),
    )
    return (
        filters.select("filter_id")
        .join(totals, "filter_id", "left")
        .fillna({"total_transactions": 0, "refund_count": 0})
        .withColumn("refund_rate", derived_measures()["refund_rate"])
    )


def time_measures_by_filter(star: StarSchema, filters: DataFrame) -> DataFrame:
    """Compute net revenue per filter, with its year-to-date, prior-year and month-over-month measures.

    The last three read dates outside the filter's range. A prior period is found by shifting both bounds; a multi-day
    period ending at month end stays aligned to month end. A filter that selects no calendar date has null measures.
    """
    start_date = F.greatest(
        "date_from", F.make_date(F.lit(star.calendar.first_year), F.lit(1), F.lit(1))
    )
    end_date = F.least(
        "date_to", F.make_date(F.lit(star.calendar.last_year), F.lit(12), F.lit(31))
    )

    def shift_period_back(months: int) -> Column:
        end = F.add_months(end_date, -months)
        is_month_end = (start_date < end_date) & (end_date == F.last_day(end_date))
        return F.array(
            F.add_months(start_date, -months),
            F.when(is_month_end, F.last_day(end)).otherwise(end),
        )

    date_ranges = {
        "net_revenue": F.array(start_date, end_date),
        "net_revenue_ytd": F.array(F.trunc(end_date, "year"), end_date),
        "net_revenue_ly": shift_period_back(12),
        "previous": shift_period_back(1),
    }
    lookback_bounds = {"date_from": F.add_months(start_date, -12), "date_to": end_date}
    widened_filters = filters.filter(start_date <= end_date).withColumns(
        date_ranges | lookback_bounds
    )
    matched_df = match_filters(
        _aggregate_to_filter_grain(star),
        widened_filters,
        list(FILTER_LIST_COLUMNS),
        *date_ranges,
    ).filter(_REFUND_FLAG_MATCHES)
    totals = matched_df.groupBy("filter_id").agg(
        *(
            total(F.expr(f"IF(date BETWEEN {name}[0] AND {name}[1], net, NULL)")).alias(
                name
            )
            for name in date_ranges
        )
    )
    mom_change = relative_change(F.col("net_revenue"), F.col("previous"))
    measures = totals.withColumn("net_revenue_mom_pct", mom_change).drop("previous")
    return filters.select("filter_id").join(measures, "filter_id", "left")


def match_filters(
    agg_df: DataFrame, filters: DataFrame, attributes: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Join each row of `agg_df` (aggregated by `date` and `attributes`) to every filter that it matches.

    Filters are indexed by the values of their first non-empty list, and each row probes with each of its
    attribute values, so this is an equi-join that yields each pair at most once. A filter with no lists
    joins to every row. `extra_cols` are additional filter columns to keep.
    """
    wildcard = F.lit("*")
    tag_lists = {f"_{name}": _filter_tags(name) for name in attributes}
    index_df = filters.withColumns(tag_lists).withColumn(
        "_tag", F.explode(F.coalesce(*tag_lists, F.array(wildcard)))
    )
    tag_lookup = Lookup(index_df, ["_tag"], "inner")
    if not tag_lookup.method.is_broadcast:
        # A non-broadcast join reads the input twice, first to detect hot keys.
        agg_df = checkpoint(agg_df)
    tagged_df = agg_df.withColumns(
        {f"_own_{name}": _tag(name, F.col(name)) for name in attributes}
    )
    probe_df = tagged_df.withColumn(
        "_tag", F.explode(F.array(wildcard, *(f"_own_{name}" for name in attributes)))
    )
    predicates = [
        F.col("date_from").isNull() | (F.col("date") >= F.col("date_from")),
        F.col("date_to").isNull() | (F.col("date") <= F.col("date_to")),
        *(
            F.col(f"_{name}").isNull()
            | F.array_contains(f"_{name}", F.col(f"_own_{name}"))
            for name in attributes
        ),
    ]
    matched_df = join_lookups(probe_df, [tag_lookup]).filter(all_of(predicates))
    return matched_df.select("filter_id", "is_refund", *extra_cols, *agg_df.columns)


def _aggregate_to_filter_grain(star: StarSchema) -> DataFrame:
    """Aggregate the fact table by every filterable column."""
    grouped = star.rows("date", *FILTER_LIST_COLUMNS).groupBy(
        "date", *FILTER_LIST_COLUMNS, F.expr(IS_REFUND).alias("refunds")
    )
    return grouped.agg(F.count("*").alias("rows"), total("signed_amount").alias("net"))


def _filter_tags(attribute: str) -> Column:
    """Return the distinct tags that a filter selects for an attribute, or null if it is unrestricted."""
    values = F.col(FILTER_LIST_COLUMNS[attribute])
    return F.when(
        F.array_size(values) > 0,
        F.array_distinct(F.transform(values, lambda value: _tag(attribute, value))),
    )


def _tag(attribute: str, value: Column) -> Column:
    """Build a join key such as `region=North`, or just `region` for a null value."""
    return F.concat_ws("=", F.lit(attribute), value)
