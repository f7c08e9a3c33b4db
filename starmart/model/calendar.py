"""The reporting calendar: a range of full years chosen to exclude outlier dates."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, parse_day
from starmart.functions.money import safe_divide
from starmart.sources.scratch import checkpoint

MIN_YEAR_SHARE = 0.01
DATE_COLUMNS = (
    "date_key",
    "date",
    "year",
    "quarter",
    "month",
    "month_name",
    "day",
    "day_of_week",
    "is_weekend",
)


def year_qualifies(
    row_count: int | Column,
    dated_row_count: int | Column,
    min_share: float = MIN_YEAR_SHARE,
) -> bool | Column:
    """Check whether a year has at least `min_share` of all rows with valid dates. Exact at the threshold."""
    threshold = Fraction(min_share).limit_denominator(100_000)
    return row_count * threshold.denominator >= dated_row_count * threshold.numerator


@dataclass(frozen=True)
class Calendar:
    """The date range from 1 January of `first_year` to 31 December of `last_year`; empty by default."""

    first_year: int = 1
    last_year: int = 0

    @classmethod
    def of_feed(cls, feed: DataFrame, min_share: float = MIN_YEAR_SHARE) -> "Calendar":
        """Build a calendar from the first to the last year with at least `min_share` of the feed's dated rows."""
        return cls.of_counts(dict(year_histogram(feed).dropna().collect()), min_share)

    @classmethod
    def of_counts(
        cls, counts_by_year: Mapping[int, int], min_share: float = MIN_YEAR_SHARE
    ) -> "Calendar":
        """Build a calendar like `of_feed`, using precomputed row counts per year."""
        dated_row_count = sum(counts_by_year.values())
        years = [
            year
            for year, row_count in counts_by_year.items()
            if year_qualifies(row_count, dated_row_count, min_share)
        ]
        return cls(min(years), max(years)) if years else cls()

    @classmethod
    def of_days(cls, dim_date: DataFrame) -> "Calendar":
        """Build a calendar from the year range of a date dimension."""
        first_year, last_year = dim_date.agg(F.min("year"), F.max("year")).first()
        return cls() if first_year is None else cls(first_year, last_year)

    def __len__(self) -> int:
        if self.last_year < self.first_year:
            return 0
        return (date(self.last_year, 12, 31) - date(self.first_year, 1, 1)).days + 1

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        day = F.date_add(
            F.make_date(F.lit(self.first_year), F.lit(1), F.lit(1)),
            F.col("id").cast("int"),
        )
        offsets = spark.range(len(self), numPartitions=1 + len(self) // 100_000)
        return offsets.select(day.alias("date")).select(
            *calendar_columns(F.col("date"))
        )

    def years(self) -> Column:
        """Return the calendar's years as an array column."""
        if not self:
            return F.array().cast("array<int>")
        return F.sequence(F.lit(self.first_year), F.lit(self.last_year))


def year_histogram(feed: DataFrame) -> DataFrame:
    """Count rows per year, with a null year for invalid dates. Returns at most 10,000 rows for any feed."""
    return year_extents(feed).drop("latest_day")


def year_extents(feed: DataFrame) -> DataFrame:
    """Return each year's row count and `latest_day`. Groups by date string first to parse each value only once."""
    date_counts = (
        feed.groupBy("txn_date").count().withColumn("day", parse_day(F.col("txn_date")))
    )
    by_year = date_counts.groupBy(F.year("day").alias("year"))
    return by_year.agg(
        F.sum("count").alias("txn_count"), F.max("day").alias("latest_day")
    )


def year_profile(feed: DataFrame, min_share: float = MIN_YEAR_SHARE) -> DataFrame:
    """Profile the feed's rows by year, flagging which years meet `min_share` and which are in the calendar."""
    histogram = checkpoint(year_histogram(feed))
    counts_by_year = dict(histogram.dropna().collect())
    calendar = Calendar.of_counts(counts_by_year, min_share)
    dated_row_count = sum(counts_by_year.values())
    year = F.col("year")
    row_count = F.col("txn_count")
    return histogram.withColumns(
        {
            "share": F.when(
                year.isNotNull(), safe_divide(row_count, F.lit(dated_row_count))
            ),
            "qualifies": year.isNotNull()
            & year_qualifies(row_count, dated_row_count, min_share),
            "in_calendar": year.isNotNull()
            & year.between(calendar.first_year, calendar.last_year),
        }
    )
