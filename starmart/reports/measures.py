"""Dashboard measures that can be grouped and filtered by any model attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import (
    Conditions,
    Expression,
    all_of,
    as_column,
    as_list,
    split_conditions,
)
from starmart.functions.money import IS_REFUND, safe_divide, total
from starmart.model.star import StarSchema
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import build_struct
from starmart.operators.sizing import estimate_in_memory_partitions
from starmart.quality.rules import (
    STANDARD_RULES,
    Rule,
    exceptions_per_row,
    find_exceptions,
    get_rule_conditions,
)
from starmart.quality.validation import read_stored_exceptions

CORE_MEASURES = (
    "total_transactions",
    "net_revenue",
    "gross_amount",
    "average_ticket",
    "refund_count",
    "refund_rate",
)
QUALITY_MEASURES = ("exception_count", "exception_rate", "data_quality_score")


def evaluate_measures(
    star: StarSchema,
    measures: Sequence[str] = CORE_MEASURES,
    by: Sequence[str] = (),
    where: Conditions = (),
    own: Mapping[str, Expression] | None = None,
    is_refund: bool | None = None,
    rules: Sequence[Rule] | None = None,
    slice_exceptions: bool = True,
) -> DataFrame:
    """Compute the requested measures, grouped by the attributes in `by`.

    Rows with no matching dimension member are grouped under null, so slices add up to the total.
    `refund_count` ignores any filter or grouping on `is_refund`: it always counts the refunds.

    Args:
        measures: names from `CORE_MEASURES` and `QUALITY_MEASURES`.
        where: filter conditions, combined with AND. If a refund measure is requested, a condition that
            references both `is_refund` and other columns is rejected, since the refund filter cannot be separated.
        own: custom measures, as a mapping from name to aggregate expression over model attributes.
        is_refund: if set, keep only refunds (True) or only non-refunds (False).
        rules: rules used for the quality measures. Defaults to the stored exceptions of a validated
            model, regardless of which rules produced them, and to the standard rules otherwise.
        slice_exceptions: if False, every slice reports the exception count of the whole model.
    """
    own, where = own or {}, as_list(where) + (
        [] if is_refund is None else [F.col("is_refund") == is_refund]
    )
    if unknown := set(measures) - {*CORE_MEASURES, *QUALITY_MEASURES}:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    aggregates = {
        "total_transactions": F.count("*"),
        "net_revenue": total("signed_amount"),
        "gross_amount": total("amount"),
        "refund_count": F.count_if("is_refund"),
        **{name: as_column(aggregate) for name, aggregate in own.items()},
    }
    required_exprs = [*by, *own.values()]
    exceptions = None
    if set(measures) & set(QUALITY_MEASURES):
        exceptions, rules = (
            read_stored_exceptions(star) if rules is None else None
        ), rules or STANDARD_RULES
        if (
            exceptions is None
            and slice_exceptions
            and all(rule.is_condition for rule in rules)
        ):
            aggregates["exception_count"] = F.zeroifnull(
                F.sum(exceptions_per_row(rules))
            )
            required_exprs += get_rule_conditions(rules)
        elif exceptions is None:
            exceptions = star.with_fact(
                find_exceptions(star, rules, star.fact.drop("transaction_id").columns)
            )

    filtered = _filter_rows(star, required_exprs, where)
    slices = filtered.groupBy(*by).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    if exceptions is not None:
        filter_context = (by, where) if slice_exceptions else ((), ())
        slices = _with_context_count(
            slices, "exception_count", exceptions, *filter_context
        )
    if {"refund_count", "refund_rate"} & set(measures):
        refund_filters, other_filters = split_conditions(where, filtered, {"is_refund"})
        if refund_filters or "is_refund" in by:
            other_group_cols = [name for name in by if name != "is_refund"]
            slices = _with_context_count(
                slices,
                "refund_count",
                star,
                other_group_cols,
                [*other_filters, "is_refund"],
            )
    derived = derived_measures()
    return slices.select(
        *by, *(derived.get(name, F.col(name)).alias(name) for name in measures), *own
    )


def derived_measures() -> dict[str, Column]:
    """Return the ratio measures, which are computed after their counts and sums have been aggregated."""
    txn_count = F.col("total_transactions")
    exception_rate = safe_divide(F.col("exception_count"), txn_count)
    return {
        "average_ticket": safe_divide(F.col("gross_amount"), txn_count),
        "refund_rate": safe_divide(F.col("refund_count"), txn_count),
        "exception_rate": exception_rate,
        "data_quality_score": 1 - F.coalesce(exception_rate, F.lit(0.0)),
    }


def _filter_rows(
    star: StarSchema, required_exprs: Sequence[Expression], where: Sequence[Expression]
) -> DataFrame:
    return (
        star.rows(*required_exprs, *where)
        .withColumn("is_refund", F.expr(IS_REFUND))
        .filter(all_of(where))
    )


def _with_context_count(
    slices: DataFrame,
    count_col: str,
    star: StarSchema,
    by: Sequence[str],
    where: Sequence[Expression],
) -> DataFrame:
    """Set `count_col` to the row count of `star` under a grouping and filter that may differ from those of `slices`."""
    filtered = _filter_rows(star, by, where)
    if not by:
        return slices.withColumn(count_col, F.lit(filtered.count()).cast("long"))
    counts = filtered.groupBy(*by).agg(F.count("*").alias(count_col))
    return null_safe_join(slices.drop(count_col), counts, by, "left").fillna(
        {count_col: 0}
    )


def year_region_category_cube(star: StarSchema) -> DataFrame:
    """Compute transaction count, exact distinct accounts and net revenue for all eight grouping sets of the cube.

    The fact table is pre-aggregated by account, year and category. Each account has one region, so
    distinct counts are additive across regions and only four grouping sets need account-level rows.
    Those four are expanded after repartitioning by account, whereas `cube` would shuffle every expanded row.
    Adaptive query execution cannot anticipate the expansion, so the partition count is based on the fact table size.
    """
    additive_aggs = [
        F.sum("txn_count").alias("txn_count"),
        total("net_revenue").alias("net_revenue"),
    ]
    per_account = (
        star.rows("year", "region", "category", "account_listed")
        .groupBy(
            F.when(F.col("account_listed"), F.col("account_ref")).alias("account"),
            "region",
            "year",
            "category",
        )
        .agg(
            F.count("*").alias("txn_count"), total("signed_amount").alias("net_revenue")
        )
    )
    group_cols = ["all_years", "all_categories", "year", "category"]
    flags = (False, True)
    levels = [
        build_struct(all_years=all_years, all_categories=all_categories)
        for all_years in flags
        for all_categories in flags
    ]
    subtotals = (
        per_account.repartition(estimate_in_memory_partitions(star.fact), "account")
        .select("*", F.inline(F.array(*levels)))
        .withColumn("year", F.when(~F.col("all_years"), F.col("year")))
        .withColumn("category", F.when(~F.col("all_categories"), F.col("category")))
        .groupBy("account", "region", *group_cols)
        .agg(*additive_aggs)
    )
    by_region = subtotals.groupBy(*group_cols, "region").agg(
        F.count("account").alias("active_accounts"), *additive_aggs
    )
    cube = by_region.groupingSets(
        [[*group_cols, "region"], group_cols], *group_cols, "region"
    ).agg(
        (F.grouping("region") == 1).alias("all_regions"),
        F.sum("active_accounts").alias("active_accounts"),
        *additive_aggs,
    )
    flag_cols = ("all_years", "all_regions", "all_categories")
    return cube.select(
        *flag_cols,
        "year",
        "region",
        "category",
        "txn_count",
        "active_accounts",
        "net_revenue",
    )
