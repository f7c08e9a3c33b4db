"""Many-to-one joins that handle large tables and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.concurrency import run_concurrently
from starmart.operators.sizing import JoinStrategy, choose_join_strategy
from starmart.operators.skew import PIECES, SPREAD, HotKeys, with_row_salt
from starmart.sources.scratch import materialize

# A table with this many narrow, fixed-width rows takes only a few megabytes.
SMALL_TABLE_ROWS = 100_000
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**21

_SALT = "_salt"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A join to a lookup `table` that has no hot keys.

    Checking the table's size takes an extra scan, so materialize it first if it is expensive to compute.

    Attributes:
        how: "left", "inner", "left_semi" or "left_anti".
        nulls_match: treat null keys as equal.
        table_rows: a known upper bound on the row count of a table with narrow, fixed-width rows.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    table_rows: int | None = None

    @cached_property
    def method(self) -> JoinStrategy:
        """The join strategy, cached so that the table is measured at most once."""
        is_small = self.table_rows is not None and self.table_rows <= SMALL_TABLE_ROWS
        return JoinStrategy.SHORT if is_small else choose_join_strategy(self.table)


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to each lookup table in order.

    A table is broadcast only if it is known or measured to be small. Otherwise both sides are shuffled,
    with each hot key of `rows` (including null) salted and its lookup row replicated for every salt value.
    `hot_keys` may come from a cheaper (or, for a stream, a static) table with the same keys.
    """
    run_concurrently(
        rows.sparkSession, *(partial(getattr, step, "method") for step in lookups)
    )
    hot_keys = hot_keys or HotKeys(rows)
    shuffle_lookups = [step for step in lookups if not step.method.is_broadcast]
    salted_lookups = [
        step
        for step, is_skewed in zip(
            shuffle_lookups, hot_keys.find(*(step.on for step in shuffle_lookups))
        )
        if is_skewed
    ]
    temp_columns = {SPREAD, _SALT} - set(rows.columns)
    if salted_lookups:
        rows = with_row_salt(rows)
    for step in lookups:
        table, on = step.table, list(step.on)
        if step in salted_lookups:
            salt = F.col(SPREAD) % F.col(PIECES)
            all_salts = F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1))
            rows = (
                hot_keys.with_pieces(rows, on)
                .withColumn(_SALT, salt.cast("int"))
                .drop(PIECES)
            )
            table = (
                hot_keys.with_pieces(table, on)
                .withColumn(_SALT, all_salts)
                .drop(PIECES)
            )
            on.append(_SALT)
        table = step.method.apply(table)
        rows = (
            null_safe_join(rows, table, on, step.how)
            if step.nulls_match
            else rows.join(table, on, step.how)
        )
    return rows.drop(*temp_columns) if salted_lookups else rows


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left", **options
) -> DataFrame:
    """Join a single table using `join_lookups`. `options` are passed to `Lookup`."""
    return join_lookups(rows, [Lookup(table, on, how, **options)])


class KeySet:
    """A materialized set of keys, used to filter a much larger table without shuffling most of it.

    If the keys are too many to broadcast, a Bloom filter is broadcast instead and only rows that pass it are joined.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._is_small = choose_join_strategy(keys).is_broadcast

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(
            rows if self._is_small else self._sifted(rows, passing=True), "left_semi"
        )

    def others(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows as a pair: the unshuffled majority and the shuffled Bloom filter false positives."""
        if self._is_small:
            return self._join(rows, "left_anti"), rows.limit(0)
        return self._sifted(rows, passing=False).drop(SPREAD), self._join(
            self._sifted(rows, passing=True), "left_anti"
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        on = self._keys.columns
        columns = rows.drop(SPREAD).columns
        return (
            rows.join(self._keys, on, how)
            if self._is_small
            else lookup(rows, self._keys, on, how)
        ).select(columns)

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, bitmask = self._probe()
        return materialize(
            self._keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def _sifted(self, rows: DataFrame, passing: bool) -> DataFrame:
        word_index, bitmask = self._probe()
        probed = (
            with_row_salt(rows)
            .withColumn("_word", word_index)
            .join(F.broadcast(self._filter), "_word", "left")
        )
        return probed.filter(
            F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask) == passing
        ).drop("_word", "_bits")

    def _probe(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and three-bit mask. Shift distances are taken modulo 64."""
        key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in self._keys.dtypes)})"
        bitmask = " | ".join(
            f"shiftleft(1L, INT(shiftright({key_hash}, {shift})))"
            for shift in (40, 46, 52)
        )
        return F.pmod(F.expr(key_hash), FILTER_WORDS), F.expr(bitmask)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. Keeps the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
