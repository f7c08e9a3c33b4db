"""Star schema query interface for rules and reports.

Callers request attributes and get fact rows joined to only the dimensions that provide them.
The same rule or report runs on built tables (`TableStarSchema`) or directly on the inputs
(`FeedStar`), where no surrogate keys need to be assigned first.

In addition to the dimension columns, every star schema exposes:

    transaction_id, amount, signed_amount, is_refund, date_key
    txn_day                          any valid date; `date` is null for dates outside the calendar
    account_listed, merchant_listed  whether the row has a match in that dimension
    date_ref, account_ref, merchant_ref
                                     the join key for each dimension; group by these to
                                     aggregate before joining, then call `describe`
"""

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Collection
from copy import copy
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, day_of_key
from starmart.functions.expressions import Expression, as_column, extract_identifiers
from starmart.model.calendar import DATE_COLUMNS, Calendar, year_extents
from starmart.model.dimensions import typed_accounts
from starmart.model.fact import with_derived_columns
from starmart.model.layout import read_fact_partitions
from starmart.model.tables import DIM_DATE, FACT
from starmart.operators.gathered import lookup_clustered
from starmart.operators.joins import Lookup, join_lookups
from starmart.operators.skew import HotKeys
from starmart.sources.inputs import Inputs, Tables, columns_of
from starmart.sources.warehouse import Release

# Smallest first, so that cheap joins reduce the row count before a join that may shuffle.
DIMENSIONS = ("date", "merchant", "account")


class StarSchema(ABC):
    """A fact table and its three dimensions."""

    def __init__(self, tables: Tables):
        self.tables = tables
        # The inclusive date range selected by `during`.
        self.period: tuple[date, date] | None = None
        self._all_days, self._is_whole = self, True
        # Cached so that each dimension's size is checked once per instance. Hot keys are also sampled only once.
        self._lookups: dict[tuple[str, ...], Lookup] = {}

    @property
    @abstractmethod
    def fact(self) -> DataFrame:
        """The fact table: one row per feed row, with a `<dimension>_ref` join key for each dimension."""

    @property
    @abstractmethod
    def calendar(self) -> Calendar:
        """The range of years covered by reports."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return the "date", "account" or "merchant" dimension with its `<name>_ref` join key."""

    def with_fact(self, fact: DataFrame) -> Self:
        """Return a copy with the same dimensions and other rows in the fact schema, such as rule violations."""
        star = copy(self)
        star.fact, star._hot_keys, star._all_days, star._is_whole = (
            fact,
            HotKeys(fact),
            star,
            False,
        )
        return star

    def during(self, start_date: date, end_date: date) -> Self:
        """Return a copy filtered to the inclusive date range, with partition pruning for warehouse fact tables."""
        if self.period:
            start_date = max(start_date, self.period[0])
            end_date = min(end_date, self.period[1])
        star = self.with_fact(
            self._fact_around(start_date, end_date).filter(
                self.is_during(start_date, end_date)
            )
        )
        star.period, star._all_days = (start_date, end_date), self._all_days
        return star

    def is_during(self, start_date: date, end_date: date) -> Column:
        """Build an inclusive date range predicate that can be pushed down to the fact scan."""
        in_range = F.col("date_ref").between(
            self._date_ref(F.lit(start_date)), self._date_ref(F.lit(end_date))
        )
        return in_range & F.col("txn_day").isNotNull()

    def all_days(self) -> Self:
        """Return the star schema without any `during` filters."""
        return self._all_days

    def latest_day(self) -> date | None:
        """Return the latest calendar date that has a fact row."""
        return self.rows("date", matched=("date",)).agg(F.max("date")).first()[0]

    def rows(
        self,
        *expressions: Expression,
        matched: Collection[str] = (),
        where: Expression | None = None,
    ) -> DataFrame:
        """Return fact rows with every attribute named or referenced in `expressions`.

        Dimensions in `matched` are inner joined, dropping unmatched rows. The others are left joined,
        giving unmatched rows null attributes. `where` filters on fact columns before any join.
        """
        return self.attach(
            self.fact if where is None else self.fact.filter(as_column(where)),
            *expressions,
            matched=matched,
        )

    def attach(
        self,
        df: DataFrame,
        *expressions: Expression,
        matched: Collection[str] = (),
        gathered_by: Column | None = None,
    ) -> DataFrame:
        """Join attributes, as `rows` does, to any DataFrame derived from the fact that retains its `_ref` columns.

        `gathered_by` is a partition expression to cluster rows by during the joins; see `lookup_clustered`.
        """
        missing_columns = extract_identifiers(*expressions) - set(df.columns)
        lookups, match_flags = [], {}
        for name in DIMENSIONS:
            required_columns = (
                [
                    column
                    for column in self._attributes(name)
                    if column.lower() in missing_columns
                ]
                if missing_columns
                else []
            )
            missing_columns -= {column.lower() for column in required_columns}
            if required_columns or name in matched:
                lookups.append(
                    self.lookup(
                        name,
                        *required_columns,
                        how="inner" if name in matched else "left",
                    )
                )
            if f"{name}_listed" in required_columns:
                match_flags[f"{name}_listed"] = F.col(f"{name}_listed").isNotNull()
        if gathered_by is None:
            joined_df = join_lookups(df, lookups, self._hot_keys)
        else:
            joined_df = lookup_clustered(df, lookups, gathered_by, cut_dominant=True)
        return joined_df.withColumns(match_flags) if match_flags else joined_df

    def lookup(self, name: str, *attributes: str, how: str = "left") -> Lookup:
        """Return a cached `Lookup` for a dimension's attributes, which callers can combine with their own."""
        if (cache_key := (name, how, *attributes)) not in self._lookups:
            dimension_df = self.dimension(name).select(f"{name}_ref", *attributes)
            row_count = len(self.calendar) if name == "date" else None
            self._lookups[cache_key] = Lookup(
                dimension_df, [f"{name}_ref"], how, table_rows=row_count
            )
        return self._lookups[cache_key]

    def describe(self, df: DataFrame, name: str, *attributes: str) -> DataFrame:
        """Join dimension attributes to an aggregate with few rows per `<name>_ref`, dropping unmatched rows."""
        dimension_lookup = self.lookup(name, *attributes)
        return df.join(
            dimension_lookup.method.apply(dimension_lookup.table), f"{name}_ref"
        )

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys(self.fact)

    def _fact_around(self, start_date: date, end_date: date) -> DataFrame:
        """Return a superset of the fact rows in the date range."""
        return self.fact

    @abstractmethod
    def _date_ref(self, day: Column) -> Column:
        """Convert a date to the fact table's `date_ref` join key."""

    def _attributes(self, name: str) -> Collection[str]:
        return self.dimension(name).columns


class FeedStar(StarSchema):
    """A star schema over the raw `txn_feed`, `accounts` and `merchants` inputs, joined on source ids.

    The date dimension is joined on the raw date string, which matches only calendar dates formatted
    exactly as yyyy-MM-dd, so most reports never parse a date.
    """

    def __init__(self, inputs: Tables, calendar: Calendar | None = None):
        super().__init__(inputs)
        self._calendar = calendar

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "FeedStar":
        """Create a star schema over the tables in `input_dir`."""
        return cls(Inputs(spark, input_dir))

    def over(self, feed: DataFrame) -> "FeedStar":
        """Reuse the dimensions and calendar with another feed, such as a sample, corrections or a stream."""
        star = FeedStar(ChainMap({"txn_feed": feed}, self.tables), self.calendar)
        star._lookups = self._lookups
        if feed.isStreaming:
            # A stream cannot be sampled, so assume it has the same hot keys as the existing feed.
            star._hot_keys = self._hot_keys
        return star

    @cached_property
    def fact(self) -> DataFrame:
        join_key_renames = {
            "txn_date": "date_ref",
            "account_id": "account_ref",
            "merchant_id": "merchant_ref",
        }
        # Feed columns like `date` or `year`, e.g. from partition discovery, must not shadow the date dimension's.
        return with_derived_columns(
            self.tables["txn_feed"].drop(*DATE_COLUMNS)
        ).withColumnsRenamed(join_key_renames)

    @cached_property
    def calendar(self) -> Calendar:
        if self._all_days is not self:
            return self._all_days.calendar
        if self._calendar is not None:
            return self._calendar
        return Calendar.of_counts(
            {year: row_count for year, row_count, _ in self._years}
        )

    def latest_day(self) -> date | None:
        """Return the latest calendar date with a fact row, reusing the calendar's scan if it read the same rows."""
        if self._calendar is not None or not self._is_whole:
            return super().latest_day()
        return next(
            (day for year, _, day in self._years if year == self.calendar.last_year),
            None,
        )

    @cached_property
    def _years(self) -> list[tuple[int, int, date]]:
        return year_extents(self.tables["txn_feed"]).dropna().collect()

    def dimension(self, name: str) -> DataFrame:
        if name == "date":
            return self.calendar.days(self.fact.sparkSession).withColumn(
                "date_ref", self._date_ref(F.col("date"))
            )
        dimension_df = (
            typed_accounts(self.tables["accounts"])
            if name == "account"
            else self.tables["merchants"]
        )
        return dimension_df.withColumns(
            {f"{name}_ref": F.col(f"{name}_id"), f"{name}_listed": F.lit(True)}
        )

    def _date_ref(self, day: Column) -> Column:
        return day.cast("string")

    def _attributes(self, name: str) -> Collection[str]:
        return (
            DATE_COLUMNS
            if name == "date"
            else [*columns_of(self.tables, f"{name}s"), f"{name}_listed"]
        )


class TableStarSchema(StarSchema):
    """A star schema over built tables (`fact_transaction` and the three `dim_` tables), joined on dimension keys."""

    @cached_property
    def fact(self) -> DataFrame:
        return self.linked(self.tables[FACT])

    @staticmethod
    def linked(df: DataFrame) -> DataFrame:
        """Add the join keys and derived columns that `fact` exposes to stored fact rows."""
        return df.withColumns(
            {
                "txn_day": day_of_key(F.col("date_key")),
                "account_listed": F.col("account_key").isNotNull(),
                "merchant_listed": F.col("merchant_key").isNotNull(),
                **{f"{name}_ref": F.col(f"{name}_key") for name in DIMENSIONS},
            }
        )

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.of_days(self.tables[DIM_DATE])

    def dimension(self, name: str) -> DataFrame:
        return self.tables[f"dim_{name}"].withColumn(
            f"{name}_ref", F.col(f"{name}_key")
        )

    def _date_ref(self, day: Column) -> Column:
        return date_key(day)

    def _fact_around(self, start_date: date, end_date: date) -> DataFrame:
        if self._is_whole and isinstance(self.tables, Release):
            return self.linked(read_fact_partitions(self.tables, start_date, end_date))
        return self.fact
