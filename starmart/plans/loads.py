"""Alternatives to a full rebuild of the fact table: incremental, per-run and constraint-checked loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_of_key, parse_day, utc_day
from starmart.functions.money import total
from starmart.model.build import build_dimension_tables
from starmart.model.calendar import Calendar
from starmart.model.fact import FEED_SOURCE, source_column, stored_fact_rows
from starmart.model.layout import append_fact, append_feed, drop_fact
from starmart.model.schedule import Schedule
from starmart.model.tables import DIM_DATE, FACT, KEYED_DIMENSIONS, LOADED_RUNS, STAGING
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import lookup
from starmart.operators.versions import flag_first_per_key
from starmart.quality.constraints import MAX_LENGTHS
from starmart.sources.inputs import Tables
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Release, Warehouse

QUARANTINE = "quarantined_transactions"


def ensure_dimensions(draft: Release, inputs: Tables) -> None:
    """Create the account and merchant dimensions only if missing, so existing surrogate keys never change."""
    draft.replace_all(
        build_dimension_tables(
            inputs, [name for name in KEYED_DIMENSIONS if name not in draft]
        )
    )


def find_unloaded_rows(release: Release, feed: DataFrame) -> DataFrame:
    """Return the feed rows that are not yet in the staging table, preserving duplicates.

    Most are newer than the staging high-water mark, so the scan can skip older data. But a file may land long after
    its rows' `received_at`, so older rows are counted per arrival day, reading only that column, and any day
    with more feed rows than staged rows is compared row by row.
    """
    if STAGING not in release:
        return feed
    staged = (
        release[STAGING]
        .filter(source_column(release[STAGING]) == FEED_SOURCE)
        .select(feed.columns)
    )
    if (
        watermark_micros := staged.agg(F.unix_micros(F.max("received_at"))).first()[0]
    ) is None:
        return feed.exceptAll(staged)
    is_newer = F.col("received_at") > F.timestamp_micros(F.lit(watermark_micros))
    older, staged = (
        df.withColumn("_day", F.zeroifnull(F.unix_date(utc_day(F.col("received_at")))))
        for df in (feed.filter(~is_newer | F.isnull("received_at")), staged)
    )
    deltas = older.selectExpr("_day", "1 AS surplus").union(
        staged.selectExpr("_day", "-1")
    )
    backfill_days = materialize(
        deltas.groupBy("_day")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus > 0")
    )
    if not (day_count := backfill_days.count()):
        return feed.filter(is_newer)
    older, staged = (
        lookup(df, backfill_days, ["_day"], "left_semi", table_rows=day_count)
        for df in (older, staged)
    )
    return feed.filter(is_newer).unionByName(
        materialize(older.exceptAll(staged)).drop("_day")
    )


def load_incremental(warehouse: Warehouse, inputs: Tables) -> None:
    """Append all feed rows missing from the model, regardless of how it was loaded, and refresh the date dimension.

    Earlier loads are not modified. The load is idempotent: interrupting or rerunning it never loses or duplicates rows.
    """
    with warehouse.update() as draft:
        new_rows = find_unloaded_rows(draft, inputs["txn_feed"])
        if FACT in draft and new_rows.isEmpty():
            return
        new_rows, _ = run_concurrently(
            draft.spark,
            partial(draft.append, STAGING, new_rows),
            partial(ensure_dimensions, draft, inputs),
        )
        run_concurrently(
            draft.spark,
            partial(append_feed, draft, new_rows, draft),
            partial(_refresh_calendar, draft),
        )


def load_new_runs(warehouse: Warehouse, inputs: Tables, runs: DataFrame) -> None:
    """Load like `load_incremental`, up to the latest unloaded run in `runs`, tagging each row with a `run_id`.

    Each row is assigned to the earliest unloaded run at or after its arrival, regardless of its business date. The
    rows and their run records are committed atomically. Runs must be loaded in chronological order.
    """
    with warehouse.update() as draft:
        if LOADED_RUNS in draft:
            runs = runs.join(draft[LOADED_RUNS], "run_id", "left_anti")
        cutoff_micros = runs.agg(F.unix_micros(F.max("run_at"))).first()[0]
        if cutoff_micros is None and LOADED_RUNS in draft:
            return
        # Filter on a literal so that predicate pushdown skips the files of later runs.
        due_rows = inputs["txn_feed"].filter(
            F.col("received_at")
            <= F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
        )
        new_rows, schedule, *_ = run_concurrently(
            draft.spark,
            lambda: draft.append(STAGING, find_unloaded_rows(draft, due_rows)),
            partial(Schedule, runs),
            partial(ensure_dimensions, draft, inputs),
            partial(draft.append, LOADED_RUNS, runs),
        )
        _append_to_model(
            draft,
            schedule.assign(stored_fact_rows(new_rows, draft), "received_at").drop(
                "slot", "run_at"
            ),
        )


def update_calendar(warehouse: Warehouse) -> None:
    """Refresh the date dimension after streaming loads so that it matches a full rebuild."""
    with warehouse.update() as draft:
        _refresh_calendar(draft)


def _append_to_model(draft: Release, new_facts: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        partial(append_fact, draft, new_facts),
        partial(_refresh_calendar, draft),
    )


def _refresh_calendar(draft: Release) -> None:
    """Derive the date dimension from the staging table, so corrections never change its range."""
    calendar = Calendar.of_feed(draft[STAGING])
    if DIM_DATE not in draft or calendar != Calendar.of_days(draft[DIM_DATE]):
        draft.replace(DIM_DATE, calendar.days(draft.spark))


def build_load_report(release: Release) -> DataFrame:
    """Summarize the fact rows added by each loaded run. A row is late if it is dated over a day before its run."""
    is_orphan = F.col("account_key").isNull() | F.col("merchant_key").isNull()
    daily_totals = (
        release[FACT]
        .groupBy("run_id", "date_key")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_orphan).alias("orphans"),
            total("signed_amount").alias("net"),
        )
    )
    is_late = F.datediff(utc_day(F.col("run_at")), day_of_key(F.col("date_key"))) > 1
    return (
        release[LOADED_RUNS]
        .join(daily_totals, "run_id", "left")
        .groupBy("run_id")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("rows_loaded"),
            F.zeroifnull(F.sum("orphans")).alias("orphan_rows"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("rows")))).alias("late_rows"),
            total("net").alias("net_revenue"),
        )
    )


def load_with_constraints(warehouse: Warehouse, inputs: Tables) -> None:
    """Overwrite the fact table with the feed rows that satisfy its declared constraints, and quarantine the rest.

    A quarantined row keeps its original values and gets the first `status` that applies:
    `too_long`, `null_value`, `unknown_date`, or `repeated_key` for duplicates after an id's first valid row.
    """
    feed = inputs["txn_feed"]
    dimensions = build_dimension_tables(inputs)
    checked = materialize(
        _with_constraint_status(feed, Calendar.of_days(dimensions[DIM_DATE]))
    )
    accepted = checked.filter("status IS NULL")
    rejected = checked.dropna(subset="status").select(*feed.columns, "status")
    with warehouse.update() as draft:
        drop_fact(draft)
        write_other_tables = partial(
            draft.replace_all, {**dimensions, STAGING: feed, QUARANTINE: rejected}
        )
        run_concurrently(
            draft.spark,
            write_other_tables,
            partial(append_feed, draft, accepted, dimensions),
        )


def _with_constraint_status(feed: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a `status` naming the violated constraint, or null. Valid rows rank first when deduplicating by id."""
    txn_id = F.col("transaction_id")
    year = F.year(parse_day(F.col("txn_date")))
    violation = (
        F.when(F.length(txn_id) > MAX_LENGTHS[FACT]["transaction_id"], "too_long")
        .when(
            txn_id.isNull() | F.col("amount").isNull() | F.col("is_refund").isNull(),
            "null_value",
        )
        .when(~year.between(calendar.first_year, calendar.last_year), "unknown_date")
    )
    ranked = flag_first_per_key(
        feed.withColumn("fault", violation),
        ["transaction_id"],
        ["fault", "received_at"],
        "first",
    )
    return ranked.withColumn(
        "status", F.coalesce("fault", F.when(~F.col("first"), "repeated_key"))
    )
