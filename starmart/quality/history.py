"""Data-quality history: the exception counts that a full rebuild would report at each scheduled run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.model.calendar import year_qualifies
from starmart.model.schedule import Schedule
from starmart.model.star import FeedStar
from starmart.quality.rules import BAD_DATE, STANDARD_RULES, get_rule_conditions
from starmart.sources.warehouse import Warehouse

HISTORY = "dq_history"

# These rules give a row the same result in every run; the date rule depends on each run's calendar.
_CALENDAR_INDEPENDENT_RULES = tuple(
    rule for rule in STANDARD_RULES if rule is not BAD_DATE
)
_COUNT_COLUMNS = ("fact_rows", *(rule.name for rule in _CALENDAR_INDEPENDENT_RULES))


def count_exceptions_by_run(star: FeedStar, runs: DataFrame) -> DataFrame:
    """Count exceptions per run and rule over the feed rows received up to that run, including zero counts.

    Instead of rebuilding for each run, the feed is scanned once and each row is assigned to the first run that
    includes it. Cumulative totals per year then determine each run's calendar and counts.
    """
    schedule = Schedule(runs)
    totals = _totals_by_run(_cumulative_counts_by_run_and_year(star, schedule))
    rule_structs = [
        rule.labelled(
            fact_rows=F.zeroifnull("fact_rows"), exception_count=F.zeroifnull(rule.name)
        )
        for rule in STANDARD_RULES
    ]
    return (
        runs.join(schedule.slots.drop("run_id"), "run_at")
        .join(totals, "slot", "left")
        .select(
            "run_id",
            F.col("run_at").alias("detected_at"),
            F.inline(F.array(*rule_structs)),
        )
    )


def record_runs(warehouse: Warehouse, star: FeedStar, runs: DataFrame) -> None:
    """Upsert each run's exception counts into the history table. Recording a run again replaces only its rows."""
    with warehouse.update() as draft:
        draft.upsert(HISTORY, count_exceptions_by_run(star, runs), ["run_id"])


def _cumulative_counts_by_run_and_year(star: FeedStar, schedule: Schedule) -> DataFrame:
    incremental_counts = (
        schedule.assign(
            star.rows(*get_rule_conditions(_CALENDAR_INDEPENDENT_RULES)), "received_at"
        )
        .groupBy("slot", F.year("txn_day").alias("year"))
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                F.count_if(rule.broken).alias(rule.name)
                for rule in _CALENDAR_INDEPENDENT_RULES
            ),
        )
    )
    year_window = Window.partitionBy("year").orderBy("slot")
    cumulative_counts = incremental_counts.select(
        "year",
        F.sequence(
            "slot",
            F.lead("slot", default=schedule.slot_count + 1).over(year_window) - 1,
        ).alias("unchanged"),
        *(F.sum(column).over(year_window).alias(column) for column in _COUNT_COLUMNS),
    )
    return cumulative_counts.select(
        F.explode("unchanged").alias("slot"), "year", *_COUNT_COLUMNS
    )


def _totals_by_run(cumulative_counts: DataFrame) -> DataFrame:
    run_window = Window.partitionBy("slot")
    year = F.col("year")
    row_count = F.col("fact_rows")
    valid_year = F.when(year_qualifies(row_count, F.col("dated_rows")), year)
    return (
        cumulative_counts.withColumn(
            "dated_rows", F.sum(F.when(year.isNotNull(), row_count)).over(run_window)
        )
        .withColumn(
            "in_calendar",
            year.between(
                F.min(valid_year).over(run_window), F.max(valid_year).over(run_window)
            ),
        )
        .groupBy("slot")
        .agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
            F.sum(F.when(F.col("in_calendar"), 0).otherwise(row_count)).alias(
                BAD_DATE.name
            ),
        )
    )
