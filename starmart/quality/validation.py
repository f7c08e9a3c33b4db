"""Validate a built model, producing the exception table and a summary for alerting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.layout import is_validated, record_validation
from starmart.model.star import StarSchema, TableStarSchema
from starmart.model.tables import EXCEPTION_FACTS, EXCEPTIONS, FACT
from starmart.operators.concurrency import run_concurrently
from starmart.quality.rules import (
    STANDARD_RULES,
    Rule,
    find_exceptions,
    with_fact_columns,
)
from starmart.sources.database import Database
from starmart.sources.warehouse import Release

EXCEPTION_COLUMNS = ("transaction_id", "rule", "severity", "detected_at")


@dataclass(frozen=True)
class ValidationSummary:
    """Result of a validation run. A row is counted once for each rule it violates."""

    total_fact_rows: int
    by_rule: Mapping[str, int]

    @property
    def total_exceptions(self) -> int:
        """Total number of exceptions across all rules."""
        return sum(self.by_rule.values())

    @property
    def exception_rate(self) -> float:
        """Exceptions per fact row, unrounded. Can exceed 1, and is 0 for an empty fact table."""
        return self.total_exceptions / max(self.total_fact_rows, 1)

    @property
    def reported_rate(self) -> float:
        """The exception rate rounded half up to four decimal places."""
        rate = Decimal(self.total_exceptions) / max(self.total_fact_rows, 1)
        return float(rate.quantize(Decimal("0.0001"), ROUND_HALF_UP))

    @property
    def passed(self) -> bool:
        """Whether no exceptions were found. Even a single warning fails the run."""
        return self.total_exceptions == 0

    def as_dict(self) -> dict:
        """Return the summary as a JSON-serializable dict."""
        return {
            "passed": self.passed,
            "total_fact_rows": self.total_fact_rows,
            "total_exceptions": self.total_exceptions,
            "exception_rate": self.reported_rate,
            "by_rule": dict(self.by_rule),
        }


def build_exception_table(
    star: StarSchema,
    rules: Sequence[Rule] = STANDARD_RULES,
    detected_at: datetime | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return all exceptions with a single `detected_at` timestamp for the run, defaulting to the current time."""
    return find_exceptions(star, rules, columns).withColumn(
        "detected_at", F.lit(detected_at or datetime.now(UTC))
    )


def build_exception_facts(
    star: TableStarSchema, rules: Sequence[Rule], detected_at: datetime | None = None
) -> DataFrame:
    """Build the exception table, including all stored columns of each violating fact row."""
    return build_exception_table(
        star, rules, detected_at, star.tables[FACT].drop("transaction_id").columns
    )


def store_exceptions(draft: Release, exception_facts: DataFrame) -> None:
    """Overwrite the stored exception facts. The exception table is a four-column projection of the same files."""
    draft.replace(EXCEPTION_FACTS, exception_facts)
    draft.project(EXCEPTIONS, EXCEPTION_FACTS, EXCEPTION_COLUMNS)


def validate(
    store: Release | Database,
    rules: Sequence[Rule] = STANDARD_RULES,
    detected_at: datetime | None = None,
    star: StarSchema | None = None,
) -> ValidationSummary:
    """Validate the stored model, or `star` if given, and overwrite the exception table even if the result is empty."""
    is_release_model = star is None and isinstance(store, Release)
    is_database_model = star is None and not is_release_model
    star = star or TableStarSchema(store)
    if is_release_model:
        store_exceptions(store, build_exception_facts(star, rules, detected_at))
    else:
        store.replace_all({EXCEPTIONS: build_exception_table(star, rules, detected_at)})
    count_rows = (
        partial(store.row_count, FACT) if is_database_model else star.fact.count
    )
    fact_count, rule_counts = run_concurrently(
        store.spark, count_rows, store[EXCEPTIONS].groupBy("rule").count().collect
    )
    summary = ValidationSummary(
        fact_count, {rule.name: 0 for rule in rules} | dict(rule_counts)
    )
    if is_release_model:
        record_validation(store, summary.as_dict())
    return summary


def read_stored_exceptions(star: StarSchema) -> StarSchema | None:
    """Read a validated model's exceptions as a star schema whose fact table includes `rule` and `severity`.

    No rules are evaluated. Returns None if `star` is not a stored model with an exception table.
    Raises ValueError if a release has changed since validation, as its exceptions may be incomplete.
    """
    tables = star.tables
    if not isinstance(star, TableStarSchema) or EXCEPTIONS not in tables:
        return None
    if isinstance(tables, Release) and not is_validated(tables):
        raise ValueError(
            "the model has changed since its validation; validate it again"
        )
    exceptions = tables[EXCEPTION_FACTS if EXCEPTION_FACTS in tables else EXCEPTIONS]
    exceptions = star.linked(
        with_fact_columns(
            star.all_days(), exceptions, tables[FACT].drop("transaction_id").columns
        )
    )
    return star.with_fact(
        exceptions.filter(star.is_during(*star.period)) if star.period else exceptions
    )
