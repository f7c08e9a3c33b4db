"""Apply corrections incrementally to a stored fact or aggregate table.

Each job logs the corrections it has applied and commits the log in the same release as the data.
Jobs are idempotent: a replayed correction, or one older than the current correction, has no effect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import IS_REFUND, REFUNDED_AMOUNT, total
from starmart.model.corrections import (
    CORRECTION_ORDER,
    latest_corrections,
    replacement_rows,
)
from starmart.model.fact import (
    CORRECTION_SOURCE,
    FACT_COLUMNS,
    SOURCE,
    stored_fact_rows,
)
from starmart.model.star import DIMENSIONS, FeedStar, TableStarSchema
from starmart.model.tables import EXCEPTION_FACTS, FACT, MERGED_CORRECTIONS
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import KeySet
from starmart.operators.reshape import union_all
from starmart.operators.sizing import estimate_plan_bytes
from starmart.quality.rules import STANDARD_RULES, Rule
from starmart.quality.validation import build_exception_facts, store_exceptions
from starmart.sources.inputs import TRANSACTION_COLUMNS
from starmart.sources.scratch import checkpoint, materialize
from starmart.sources.warehouse import Release, Warehouse

# Tables that are looked up by transaction ID get about one partition per this many bytes of the feed.
BYTES_PER_ID_PART, MAX_ID_PARTS = 2**30, 4_096
# Maximum number of IDs to push down as a scan filter.
MAX_PUSHDOWN_IDS = 200


class _TransactionIdLookup:
    """Fetches the rows for a batch's transaction IDs from tables that are partitioned and sorted by ID.

    Only partitions containing the IDs are read. For small batches, the IDs are also pushed down to skip Parquet pages.
    """

    def __init__(self, batch: DataFrame):
        self._ids = batch.select("transaction_id")
        self._first = [row[0] for row in self._ids.take(MAX_PUSHDOWN_IDS + 1)]

    def fetch(self, release: Release, table: str) -> DataFrame:
        df = release.read_parts(table, release.parts_of(table, self._ids))
        if len(self._first) > MAX_PUSHDOWN_IDS:
            return KeySet(self._ids).matching(df)
        return df.filter(_id_pushdown_filter(self._first))


def _id_pushdown_filter(ids: list[str]) -> Column:
    """Build an OR of equality predicates, since for a long IN list Parquet only skips pages outside its min/max range."""
    if len(ids) <= 1:
        return F.col("transaction_id").isin(ids)
    return _id_pushdown_filter(ids[::2]) | _id_pushdown_filter(ids[1::2])


def _id_lookup_layout(reference_df: DataFrame) -> dict:
    """Return the layout for a table that is looked up by ID and may grow as large as `reference_df`."""
    num_partitions = min(
        1 + estimate_plan_bytes(reference_df) // BYTES_PER_ID_PART, MAX_ID_PARTS
    )
    return {
        "parted_by": f"pmod(xxhash64(transaction_id), {num_partitions})",
        "sorted_by": ["transaction_id"],
    }


def accept_corrections(
    draft: Release, log_table: str, corrections: DataFrame, layout: dict
) -> DataFrame:
    """Log and return the corrections that now take effect, each with the one it `supersedes`, if any."""
    incoming = latest_corrections(corrections)
    row_struct = F.struct(*corrections.columns)
    if log_table not in draft:
        return draft.append(
            log_table,
            incoming.withColumn("supersedes", F.when(F.lit(False), row_struct)),
            **layout,
        )
    incoming = materialize(incoming)
    logged = _TransactionIdLookup(incoming).fetch(draft, log_table)
    current = latest_corrections(logged.drop("supersedes")).select(
        "transaction_id", row_struct.alias("supersedes")
    )
    is_newer = F.struct(*CORRECTION_ORDER) > F.struct(
        *(f"supersedes.{name}" for name in CORRECTION_ORDER)
    )
    accepted = incoming.join(current, "transaction_id", "left").filter(
        F.col("supersedes").isNull() | is_newer
    )
    return draft.append(log_table, accepted)


def merge_into_fact(
    warehouse: Warehouse, corrections: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> None:
    """Update, insert and delete stored fact rows, rewriting only the monthly partitions that lose or gain a row.

    These partitions are found by scanning two fact columns, and their unchanged rows are copied without a shuffle.
    In the same release, stored exceptions for the corrected IDs are replaced by those the new rows raise under the
    condition rules in `rules`. The model is considered unvalidated until `validate_warehouse` runs again.
    """
    with warehouse.update() as draft:
        accepted = accept_corrections(
            draft, MERGED_CORRECTIONS, corrections, _id_lookup_layout(corrections)
        )
        replacements = accepted.filter("is_void IS NOT TRUE").withColumn(
            SOURCE, F.lit(CORRECTION_SOURCE)
        )
        corrected_ids, new_rows = run_concurrently(
            draft.spark,
            partial(KeySet, accepted.select("transaction_id")),
            lambda: materialize(
                union_all(
                    [draft[FACT].limit(0), stored_fact_rows(replacements, draft)],
                    fill=True,
                )
            ),
        )
        old_rows = corrected_ids.matching(
            draft[FACT].select("transaction_id", "date_key")
        )
        partitions = draft.parts_of(
            FACT, old_rows.unionByName(new_rows.select(old_rows.columns))
        )
        unshuffled, shuffled = corrected_ids.others(draft.read_parts(FACT, partitions))
        draft.rewrite(FACT, partitions, shuffled.unionByName(new_rows), unshuffled)
        if partitions and EXCEPTION_FACTS in draft:
            exception_dfs = list(corrected_ids.others(draft[EXCEPTION_FACTS]))
            if condition_rules := [rule for rule in rules if rule.is_condition]:
                exception_dfs.append(
                    build_exception_facts(
                        TableStarSchema(draft).with_fact(
                            TableStarSchema.linked(new_rows)
                        ),
                        condition_rules,
                    )
                )
            store_exceptions(draft, union_all(exception_dfs, fill=True))


def read_corrected_fact(release: Release) -> DataFrame:
    """Read the fact table, with a `corrected` flag marking rows that come from a correction."""
    return release[FACT].select(
        *FACT_COLUMNS, (F.col(SOURCE) == CORRECTION_SOURCE).alias("corrected")
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate of the fact table, maintained incrementally by adding and retracting individual rows.

    Each sum is stored with its count of non-null values, so it reverts to null when its last value is
    retracted, exactly as in a full rebuild. A copy of the feed is stored alongside, partitioned and sorted by
    ID, so that a batch of corrections reads only about as many feed rows as it retracts.

    Attributes:
        table: the name of the stored table.
        groups: the grouping columns.
        matched: the dimensions a row must match to be included.
        counts: the predicate to count for each output column; `txn_count` is always included.
        sums: the expression to sum for each output column.
        parted_by: the time partitioning expression, if the table is large enough to need one.
    """

    table: str
    groups: tuple[str, ...]
    matched: tuple[str, ...]
    counts: Mapping[str, str]
    sums: Mapping[str, str]
    parted_by: str | None = None

    def build(self, draft: Release, star: FeedStar) -> None:
        """Build and store the aggregate from the uncorrected feed."""
        feed = star.tables["txn_feed"]
        totals = self._tally(self._rows(star).withColumn("adds", F.lit(True)))
        draft.drop(self._log_table)
        run_concurrently(
            draft.spark,
            partial(draft.replace, self.table, totals, self.parted_by),
            partial(
                draft.replace,
                self._originals_table,
                feed.select(*TRANSACTION_COLUMNS),
                **_id_lookup_layout(feed),
            ),
        )

    def correct(self, draft: Release, star: FeedStar, corrections: DataFrame) -> None:
        """Retract superseded rows and add their replacements, rewriting only the affected partitions.

        `star` must be the one the aggregate was built from; corrections never change its calendar.
        """
        accepted = accept_corrections(
            draft, self._log_table, corrections, draft.layout(self._originals_table)
        )
        originals = _TransactionIdLookup(accepted.filter("supersedes IS NULL")).fetch(
            draft, self._originals_table
        )
        deltas = checkpoint(
            self._tally(
                self._rows(
                    star.over(materialize(_correction_deltas(originals, accepted)))
                )
            )
        )
        partitions = draft.parts_of(self.table, deltas)
        count_columns = [
            name for name in deltas.columns if name not in (*self.groups, *self.sums)
        ]
        merged = (
            draft.read_parts(self.table, partitions)
            .unionByName(deltas)
            .groupBy(*self.groups)
            .agg(
                *(
                    F.when(F.sum(f"{name}_values") > 0, total(name)).alias(name)
                    for name in self.sums
                ),
                *(F.sum(name).alias(name) for name in count_columns),
            )
        )
        draft.rewrite(self.table, partitions, merged.filter(F.col("txn_count") > 0))

    def read(self, release: Release) -> DataFrame:
        """Read the aggregate for reporting, without its internal value counts."""
        return release[self.table].select(
            *self.groups, "txn_count", *self.counts, *self.sums
        )

    @property
    def _log_table(self) -> str:
        return f"{self.table}_corrections"

    @property
    def _originals_table(self) -> str:
        return f"{self.table}_originals"

    def _rows(self, star: FeedStar) -> DataFrame:
        return star.rows(*self.groups, matched=self.matched)

    def _tally(self, df: DataFrame) -> DataFrame:
        """Compute counts and sums per group, subtracting rows where `adds` is false."""
        predicates = {"txn_count": "TRUE", **self.counts}
        predicates |= {
            f"{name}_values": f"({amount}) IS NOT NULL"
            for name, amount in self.sums.items()
        }

        def apply_sign(expression: str) -> Column:
            return F.expr(f"IF(adds, {expression}, -({expression}))")

        return df.groupBy(*self.groups).agg(
            *(
                F.sum(apply_sign(f"IF({predicate}, 1, 0)")).alias(name)
                for name, predicate in predicates.items()
            ),
            *(
                total(apply_sign(amount)).alias(name)
                for name, amount in self.sums.items()
            ),
        )


def _correction_deltas(originals: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the feed rows that the accepted corrections add or retract, distinguished by `adds`."""
    superseded = replacement_rows(
        accepted.filter(F.col("supersedes").isNotNull()).select("supersedes.*")
    )
    retractions = originals.unionByName(superseded).withColumn("adds", F.lit(False))
    return retractions.unionByName(
        replacement_rows(accepted).withColumn("adds", F.lit(True))
    )


DAILY_SPEND = IncrementalAggregate(
    table="daily_spend",
    groups=("date", "region", "category"),
    matched=DIMENSIONS,
    counts={},
    sums={"net_amount": "signed_amount", "refund_amount": REFUNDED_AMOUNT},
    parted_by="year(date) * 100 + month(date)",
)
MONTHLY_FIGURES = IncrementalAggregate(
    table="monthly_figures",
    groups=("year", "month"),
    matched=("date",),
    counts={"refund_count": IS_REFUND},
    sums={"net_revenue": "signed_amount"},
)
