"""Time-based net revenue measures: year to date, prior year and month-over-month change.

Rows outside the calendar are excluded. Periods are compared by calendar offset rather than row
position, so a gap in the data never causes a comparison with an older period.

A date filter, from `StarSchema.during` or a predicate on calendar attributes, determines which dates are reported
but does not limit the lookback. All other predicates also apply to the lookback periods. `where` takes one or more
predicates; a single predicate that mixes the two kinds is rejected.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starmart.functions.dates import month_index
from starmart.functions.expressions import (
    Conditions,
    Expression,
    all_of,
    as_column,
    as_list,
    split_conditions,
)
from starmart.functions.money import TOTAL, relative_change, total
from starmart.model.calendar import DATE_COLUMNS, Calendar
from starmart.model.star import StarSchema
from starmart.operators.joins import null_safe_join, lookup
from starmart.operators.reshape import build_struct
from starmart.sources.scratch import checkpoint

TIME_MEASURES = (
    "net_revenue",
    "net_revenue_ytd",
    "net_revenue_ly",
    "net_revenue_mom_pct",
)
# Possible day offsets between a date and the same date one or twelve months earlier.
_DAYS_BACK = {1: (28, 29, 30, 31), 12: (365, 366)}
# Whether a date counts towards its own month, the year to date, or the next month's or next year's comparison.
_PERIOD_FLAGS = ("selected", "to_date", "for_next_month", "for_next_year")


@dataclass(frozen=True)
class _Selection:
    """The input rows for the measures and the calendar `days` to report (None means all days)."""

    star: StarSchema
    conditions: list[Expression]
    days: DataFrame | None

    @classmethod
    def of(
        cls, star: StarSchema, where: Conditions, years_back: int = 1
    ) -> "_Selection":
        date_filters, row_filters = [], as_list(where)
        if row_filters:
            date_filters, row_filters = split_conditions(
                row_filters, star.rows(*row_filters), {*DATE_COLUMNS, "txn_day"}
            )
        if not date_filters and star.period is None:
            return cls(star, row_filters, None)
        in_period = [F.col("date").between(*star.period)] if star.period else []
        days = (
            star.dimension("date")
            .withColumn("txn_day", F.col("date"))
            .filter(all_of(date_filters + in_period))
        )
        start_date, end_date = days.agg(F.min("date"), F.max("date")).first()
        if start_date is not None:
            star = star.all_days().during(
                date(max(start_date.year - years_back, 1), 1, 1), end_date
            )
        return cls(star, row_filters, days.select("date"))

    def rows(self, *exprs: Expression) -> DataFrame:
        return self.star.rows(
            "date", *exprs, *self.conditions, matched=("date",)
        ).filter(all_of(self.conditions))

    def daily_totals(self, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per group and day, so the calendar bounds each group's size downstream."""
        return (
            self.rows(*by)
            .groupBy(*by, "date")
            .agg(total("signed_amount").alias("net_revenue"), *extra_aggs)
        )

    def reported(self, periods: DataFrame, period_start: Column) -> DataFrame:
        """Keep only the periods that contain a selected day."""
        if self.days is None:
            return periods
        start_dates = self.days.select(period_start.alias("date"))
        selected_df = lookup(
            periods,
            start_dates,
            ["date"],
            "left_semi",
            table_rows=len(self.star.calendar),
        )
        return selected_df.select(periods.columns)


def daily_measures(
    star: StarSchema, by: Sequence[str] = (), where: Conditions = (), fill: bool = True
) -> DataFrame:
    """Compute the time measures per group and `date`. A day missing from the earlier month maps to its last day.

    With `fill`, every group gets every selected calendar day; otherwise only the days on which it has rows.
    """
    selection = _Selection.of(star, where)
    totals = selection.daily_totals(by)
    if fill:
        totals = _fill_calendar(totals, by, star.calendar, "1 DAY")
    window = _timeline_window(by, F.unix_date("date"))

    def lag_by_months(months: int) -> Column:
        offset = F.datediff("date", F.add_months("date", -months))
        candidates = [
            F.when(offset == days, _lag_by_range("net_revenue", days, window))
            for days in _DAYS_BACK[months]
        ]
        return F.coalesce(*candidates)

    daily_df = _with_period_comparisons(
        totals,
        _year_to_date("net_revenue", window, 0),
        lag_by_months(1),
        lag_by_months(12),
    )
    return selection.reported(daily_df, F.col("date"))


def monthly_measures(
    star: StarSchema,
    by: Sequence[str] = (),
    where: Conditions = (),
    fill: bool = True,
    own: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Compute the time measures per group, `year` and `month`, plus any custom monthly aggregates in `own`.

    For a partially selected month, the year to date ends on the last selected day, and comparisons use the same
    days of the earlier month. A range that runs to month end is compared through the end of the earlier month.
    """
    selection, own = _Selection.of(star, where), own or {}
    month = F.trunc("date", "month")
    window = _timeline_window(by, month_index(F.col("date")))
    df = selection.rows(*by, *own.values())
    custom_aggs = [as_column(own[name]).alias(name) for name in own]
    if selection.days is None:
        totals = df.groupBy(*by, month.alias("date")).agg(
            total("signed_amount").alias("net_revenue"), *custom_aggs
        )
        year_to_date = _year_to_date("net_revenue", window, 0)
        lag_cols = ("net_revenue", "net_revenue")
    else:
        flagged_df = lookup(
            df,
            _flag_dates_by_period(selection.days),
            ["date"],
            table_rows=len(star.calendar),
        )
        totals = _partial_month_totals(
            flagged_df.withColumn("date", month), by, custom_aggs, list(own)
        )
        opening_ytd = _year_to_date("whole_month", window, -1)
        mtd = F.col("to_date")
        year_to_date = F.coalesce(opening_ytd + mtd, opening_ytd, mtd)
        lag_cols = ("for_next_month", "for_next_year")
    if fill:
        totals = _fill_calendar(totals, by, star.calendar, "1 MONTH")
    monthly_df = _with_period_comparisons(
        totals,
        year_to_date,
        _lag_by_range(lag_cols[0], 1, window),
        _lag_by_range(lag_cols[1], 12, window),
    )
    if selection.days is not None:
        monthly_df = (
            selection.reported(monthly_df, month)
            if fill
            else monthly_df.filter("selected")
        )
    measure_cols = monthly_df.drop(*by, "date", "whole_month", *_PERIOD_FLAGS).columns
    return monthly_df.select(
        *by, F.year("date").alias("year"), F.month("date").alias("month"), *measure_cols
    )


def quarterly_measures(
    star: StarSchema, by: Sequence[str] = (), where: Conditions = ()
) -> DataFrame:
    """Compute the time measures per group, `year` and `quarter`, where quarter 0 is the full year.

    The month-over-month change uses the period shifted back one month, so Q2 is compared with March to May.
    """
    rollup_keys = F.array(F.ceil(F.col("month") / 3).cast("int"), F.lit(0))
    monthly_df = monthly_measures(star, by, where).withColumn(
        "quarter", F.explode(rollup_keys)
    )
    periods = monthly_df.groupBy(*by, "year", "quarter").agg(
        F.max_by("net_revenue_ytd", "month").alias("net_revenue_ytd"),
        *(
            total(name).alias(name)
            for name in ("net_revenue", "net_revenue_ly", "previous_net_revenue")
        ),
    )
    return _with_mom_change(periods)


def trailing_measures(
    star: StarSchema,
    by: Sequence[str],
    window_days: Collection[int],
    where: Conditions = (),
) -> DataFrame:
    """Compute rolling n-day net revenue and row count per group and active `date`, for each n in `window_days`."""
    selection = _Selection.of(star, where, years_back=max(window_days) // 365 + 1)
    window = Window.partitionBy(*by).orderBy(F.unix_date("date"))
    rolling_cols = {}
    for days in window_days:
        frame = window.rangeBetween(1 - days, 0)
        rolling_cols[f"net_revenue_{days}d"] = (
            F.sum("net_revenue").over(frame).cast(TOTAL)
        )
        rolling_cols[f"txn_count_{days}d"] = F.sum("txn_count").over(frame)
    totals = selection.daily_totals(by, F.count("*").alias("txn_count"))
    return selection.reported(totals.withColumns(rolling_cols), F.col("date"))


def _flag_dates_by_period(days: DataFrame) -> DataFrame:
    """Return every `date` needed to report the selected days, with a boolean column for each of `_PERIOD_FLAGS`."""
    day = F.col("date")
    is_consecutive = (
        F.datediff(
            day, F.lag(day).over(Window.partitionBy(F.trunc(day, "month")).orderBy(day))
        )
        == 1
    )

    def get_comparison_dates(months: int) -> Column:
        prior_date = F.add_months(day, -months)
        return F.sequence(
            prior_date,
            F.when(F.col("runs_to_end"), F.last_day(prior_date)).otherwise(prior_date),
        )

    date_arrays = (
        F.array(day),
        F.sequence(F.trunc(day, "month"), day),
        get_comparison_dates(1),
        get_comparison_dates(12),
    )
    return (
        days.withColumn("runs_to_end", is_consecutive & (day == F.last_day(day)))
        .select(
            F.inline(
                F.array(
                    *(
                        build_struct(role=flag, dates=dates)
                        for flag, dates in zip(_PERIOD_FLAGS, date_arrays)
                    )
                )
            )
        )
        .select("role", F.explode("dates").alias("date"))
        .groupBy("date")
        .agg(*(F.bool_or(F.col("role") == flag).alias(flag) for flag in _PERIOD_FLAGS))
    )


def _partial_month_totals(
    df: DataFrame, by: Sequence[str], custom_aggs: list[Column], custom_cols: list[str]
) -> DataFrame:
    """Sum net revenue per group and month for each period flag. Custom aggregates cover only the selected days."""
    amount = F.col("signed_amount")
    period_amounts = {"whole_month": amount} | {
        flag: F.when(F.col(flag), amount) for flag in _PERIOD_FLAGS[1:]
    }
    subtotals = df.groupBy(*by, "date", "selected").agg(
        total(amount).alias("net_revenue"),
        *custom_aggs,
        *(total(expr).alias(name) for name, expr in period_amounts.items()),
    )
    return subtotals.groupBy(*by, "date").agg(
        *(
            F.any_value(F.when(F.col("selected"), F.col(name)), True).alias(name)
            for name in ("net_revenue", *custom_cols)
        ),
        *(total(name).alias(name) for name in period_amounts),
        F.bool_or("selected").alias("selected"),
    )


def _fill_calendar(
    totals: DataFrame, by: Sequence[str], calendar: Calendar, step: str
) -> DataFrame:
    if by:
        totals = checkpoint(totals)
    groups = (
        totals.select(*by).distinct()
        if by
        else totals.sparkSession.range(1, numPartitions=1)
    )
    start_dates = F.expr(
        f"sequence(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL {step})"
    )
    spine = groups.withColumn("year", F.explode(calendar.years())).select(
        *by, F.explode(start_dates).alias("date")
    )
    return null_safe_join(spine, totals, [*by, "date"], "left")


def _timeline_window(by: Sequence[str], order_col: Column) -> WindowSpec:
    return Window.partitionBy(*by, "_report_year").orderBy(order_col)


def _lag_by_range(amount_col: str, offset: int, window: WindowSpec) -> Column:
    return F.max(amount_col).over(window.rangeBetween(-offset, -offset))


def _year_to_date(amount_col: str, window: WindowSpec, frame_end: int) -> Column:
    current_year_amount = F.when(
        F.col("_report_year") == F.year("date"), F.col(amount_col)
    )
    return F.sum(current_year_amount).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_period_comparisons(
    totals: DataFrame, year_to_date: Column, prior_month: Column, prior_year: Column
) -> DataFrame:
    """Add the time measures. Periods are copied into the next year's window partition, so each holds at most two years."""
    year = F.year("date")
    measures = totals.withColumn(
        "_report_year", F.explode(F.array(year, year + 1))
    ).withColumns(
        {
            "net_revenue_ytd": year_to_date.cast(TOTAL),
            "net_revenue_ly": prior_year,
            "previous_net_revenue": prior_month,
        }
    )
    return _with_mom_change(
        measures.filter(F.col("_report_year") == year).drop("_report_year")
    )


def _with_mom_change(periods: DataFrame) -> DataFrame:
    mom_change = relative_change(F.col("net_revenue"), F.col("previous_net_revenue"))
    return periods.withColumn("net_revenue_mom_pct", mom_change)
