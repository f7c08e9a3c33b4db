"""Datasets for the executive and data quality dashboard pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_midnight
from starmart.functions.money import TOTAL, coalesce_zero, safe_divide, total
from starmart.model.fact import FACT_COLUMNS
from starmart.model.schedule import Schedule
from starmart.model.star import StarSchema
from starmart.operators.joins import KeySet, null_safe_join, lookup
from starmart.operators.reshape import aggregate_to_rows, union_all
from starmart.quality.rules import (
    STANDARD_RULES,
    exceptions_per_row,
    get_rule_conditions,
)
from starmart.quality.validation import read_stored_exceptions
from starmart.reports.measures import QUALITY_MEASURES, evaluate_measures
from starmart.reports.time_measures import TIME_MEASURES, monthly_measures
from starmart.sources.scratch import materialize


def monthly_trend(star: StarSchema) -> DataFrame:
    """Compute time measures and average ticket for every calendar month."""
    monthly = monthly_measures(
        star, own={"average_ticket": safe_divide(F.sum("amount"), F.count("*"))}
    )
    return monthly.select("year", "month", *TIME_MEASURES, "average_ticket")


def restatements(star: StarSchema, refresh_runs: DataFrame) -> DataFrame:
    """Compute how late-arriving rows changed each month after its close (the first refresh run after month end).

    The fact table must include `received_at`.
    """
    month_starts = star.dimension("date").filter(F.col("day") == 1)
    month_ends = month_starts.select(
        "year", "month", utc_midnight(F.add_months("date", 1)).alias("over_at")
    )
    close_times = (
        Schedule(refresh_runs)
        .assign(month_ends, "over_at")
        .select("year", "month", F.col("run_at").alias("closed_at"))
    )
    txns = star.rows("year", "month", matched=("date",))
    is_late = F.coalesce(F.col("received_at") > F.col("closed_at"), F.lit(False))
    amount = F.col("signed_amount")
    return (
        lookup(
            txns, close_times, ["year", "month"], table_rows=len(star.calendar) // 28
        )
        .groupBy("year", "month", "closed_at")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_late).alias("late_count"),
            coalesce_zero(F.sum(F.when(~is_late, amount))).alias("net_at_close"),
            coalesce_zero(F.sum(F.when(is_late, amount))).alias("late_net"),
            coalesce_zero(F.sum(amount)).alias("net_revenue"),
        )
    )


def quality_by_rule(star: StarSchema) -> DataFrame:
    """Return exception count and affected revenue per violated rule, with overall net revenue and quality score.

    Uses the stored exceptions of a validated model. Otherwise evaluates the standard rules in the same scan.
    """
    if exceptions := read_stored_exceptions(star):
        net_revenue, score = evaluate_measures(
            star, ["net_revenue", "data_quality_score"]
        ).first()
        return exceptions.fact.groupBy("rule", "severity").agg(
            F.count("*").alias("exception_count"),
            total("signed_amount").alias("affected_net_revenue"),
            F.lit(net_revenue).cast(TOTAL).alias("total_net_revenue"),
            F.lit(score).cast("double").alias("data_quality_score"),
        )
    overall_aggs = {
        "total_net_revenue": total("signed_amount"),
        "data_quality_score": 1
        - safe_divide(F.sum(exceptions_per_row()), F.count("*")),
    }
    rule_aggs = (
        rule.labelled(
            exception_count=F.count_if(rule.broken),
            affected_net_revenue=total(F.when(rule.broken, F.col("signed_amount"))),
            **overall_aggs,
        )
        for rule in STANDARD_RULES
    )
    return aggregate_to_rows(star.rows(*get_rule_conditions()), rule_aggs).filter(
        F.col("exception_count") > 0
    )


def quality_scorecard(
    star: StarSchema, by: tuple[str, ...] = ("segment", "category")
) -> DataFrame:
    """Compute transaction volume, net revenue and quality measures per slice."""
    return evaluate_measures(
        star, ("total_transactions", "net_revenue", *QUALITY_MEASURES), by
    )


def quality_impact_by_slice(
    star: StarSchema, by: tuple[str, ...] = ("year", "month", "region")
) -> DataFrame:
    """Compute quality measures per slice, plus net revenue including and excluding invalid rows."""
    measures = ("total_transactions", *QUALITY_MEASURES, "net_revenue")
    if (exceptions := read_stored_exceptions(star)) is None:
        clean_revenue = total(F.when(exceptions_per_row() == 0, F.col("signed_amount")))
        return evaluate_measures(
            star, measures, by, own={"clean_net_revenue": clean_revenue}
        )
    # Transaction ids may be duplicated, so identify invalid rows by id plus a hash of their values and null flags.
    row_hash = F.xxhash64(*FACT_COLUMNS, *map(F.isnull, FACT_COLUMNS))
    invalid_keys = KeySet(
        materialize(
            exceptions.fact.select(
                "transaction_id", row_hash.alias("content")
            ).distinct()
        )
    )
    clean_star = star.with_fact(
        union_all(invalid_keys.others(star.fact.withColumn("content", row_hash)))
    )
    clean_revenue = evaluate_measures(
        clean_star, [], by, own={"clean_net_revenue": total("signed_amount")}
    )
    return null_safe_join(
        evaluate_measures(star, measures, by), clean_revenue, by, "left"
    )
