"""Data quality rules and exception detection. Rules flag invalid rows but never remove them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import Expression, as_column
from starmart.model.star import StarSchema
from starmart.operators.joins import KeySet, lookup
from starmart.operators.reshape import build_struct, union_all
from starmart.operators.versions import latest
from starmart.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check that identifies invalid fact rows.

    `test` is either a row-level condition on fact columns and dimension attributes that is true for
    violations, or a function that takes the star schema and returns the violating fact rows (or only
    their `transaction_id`). Prefer a condition: all conditions share a single scan of the fact table.
    """

    name: str
    severity: str
    description: str
    test: Expression | Callable[[StarSchema], DataFrame]

    @property
    def is_condition(self) -> bool:
        """Whether the rule is a row-level condition."""
        return isinstance(self.test, Expression)

    @property
    def broken(self) -> Column:
        """Boolean column that is true for rows violating the rule. A null condition is treated as false."""
        if not self.is_condition:
            raise TypeError(
                f"rule {self.name} looks at whole tables and cannot be evaluated row by row"
            )
        return F.coalesce(as_column(self.test), F.lit(False))

    def labelled(self, **extra_fields: Column) -> Column:
        """Build a struct of `rule` and `severity`, followed by any extra fields."""
        return build_struct(rule=self.name, severity=self.severity, **extra_fields)


ORPHAN_MERCHANT = Rule(
    "orphan_merchant",
    "error",
    "The merchant is missing or not listed.",
    "NOT merchant_listed",
)
ORPHAN_ACCOUNT = Rule(
    "orphan_account",
    "error",
    "The account is missing or not listed.",
    "NOT account_listed",
)
BAD_DATE = Rule(
    "missing_or_out_of_range_date",
    "error",
    "The date is no day of the calendar.",
    "date IS NULL",
)
NEGATIVE_NON_REFUND = Rule(
    "negative_non_refund",
    "warning",
    "The amount is below zero, yet no refund.",
    "amount < 0 AND is_refund IS NOT TRUE",
)
STANDARD_RULES = (ORPHAN_MERCHANT, ORPHAN_ACCOUNT, BAD_DATE, NEGATIVE_NON_REFUND)


def _find_duplicate_id_rows(star: StarSchema) -> DataFrame:
    duplicate_ids = materialize(
        star.fact.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    return KeySet(duplicate_ids).matching(star.fact)


# Optional rules that can be added to the standard set.
BEFORE_ACCOUNT_OPENED = Rule(
    "before_account_opened",
    "warning",
    "The transaction is dated before its account was opened.",
    "txn_day < opened_on",
)
REPEATED_TRANSACTION_ID = Rule(
    "repeated_transaction_id",
    "error",
    "Another row has the same transaction id.",
    _find_duplicate_id_rows,
)


def get_rule_conditions(rules: Sequence[Rule] = STANDARD_RULES) -> list[Expression]:
    """Return the rule conditions, so `StarSchema.rows` can resolve the attributes they reference."""
    return [rule.test for rule in rules]


def exceptions_per_row(rules: Sequence[Rule] = STANDARD_RULES) -> Column:
    """Return a column counting the rules that each row violates."""
    return reduce(add, (rule.broken.cast("int") for rule in rules))


def exception_rows(
    star: StarSchema, *attributes: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per fact row and violated condition, including that fact row's `attributes`.

    Exceptions are never joined back on `transaction_id`, because duplicate ids would fan out the join.
    """
    rule_results = [rule.labelled(broken=rule.broken) for rule in rules]
    return (
        star.rows(*attributes, *get_rule_conditions(rules))
        .filter(reduce(or_, (rule.broken for rule in rules)))
        .select("transaction_id", F.inline(F.array(*rule_results)), *attributes)
        .filter("broken")
        .drop("broken")
    )


def find_exceptions(
    star: StarSchema,
    rules: Sequence[Rule] = STANDARD_RULES,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return `transaction_id`, `rule`, `severity` and the given fact `columns` for each row- or table-level violation."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "validation needs at least one rule, and a different name for each"
        )
    dfs_by_rule = {
        rule: with_fact_columns(star, rule.test(star), columns)
        for rule in rules
        if not rule.is_condition
    }
    exception_dfs = [
        df.select("transaction_id", F.inline(F.array(rule.labelled())), *columns)
        for rule, df in dfs_by_rule.items()
    ]
    if row_level_rules := [rule for rule in rules if rule.is_condition]:
        exception_dfs.append(exception_rows(star, *columns, rules=row_level_rules))
    return union_all(exception_dfs)


def with_fact_columns(
    star: StarSchema, exceptions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Look up fact `columns` by `transaction_id` if any are missing, deduplicating the fact rows to avoid fan-out."""
    if set(columns) <= set(exceptions.columns):
        return exceptions
    exceptions = materialize(exceptions.drop(*columns))
    matched_facts = lookup(
        star.fact,
        exceptions.select("transaction_id").distinct(),
        ["transaction_id"],
        "left_semi",
    )
    deduplicated = materialize(
        latest(
            matched_facts.select("transaction_id", *columns),
            ["transaction_id"],
            columns,
        )
    )
    return lookup(exceptions, deduplicated, ["transaction_id"])
