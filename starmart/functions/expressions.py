"""Helpers for rules, measures and filters given as SQL strings or Columns."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = str | Column
Conditions = Expression | Sequence[Expression]


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def extract_identifiers(*expressions: Expression) -> set[str]:
    """Return the lowercased word tokens in the expressions, a superset of the column names they reference."""
    return {
        token
        for expression in expressions
        for token in re.findall(r"\w+", str(expression).lower())
    }


def as_list(conditions: Conditions) -> list[Expression]:
    """Normalize a single condition or a sequence of conditions to a list."""
    return [conditions] if isinstance(conditions, Expression) else list(conditions)


def all_of(conditions: Sequence[Expression]) -> Column:
    """Combine conditions with AND. An empty sequence evaluates to true."""
    return reduce(and_, map(as_column, conditions), F.lit(True))


def split_conditions(
    conditions: Sequence[Expression], df: DataFrame, columns: set[str]
) -> tuple[list[Expression], list[Expression]]:
    """Split conditions on `df` into those referencing only `columns` and those referencing none. Raise on a mix."""
    column_conditions, other_conditions = [], []
    for condition in conditions:
        references = (
            df.select(as_column(condition))
            ._jdf.queryExecution()
            .analyzed()
            .references()
            .toSeq()
        )
        referenced_columns = {
            references.apply(i).name().lower() for i in range(references.size())
        }
        if referenced_columns & columns and referenced_columns - columns:
            names = ", ".join(sorted(referenced_columns & columns))
            raise ValueError(
                f"give the test of {names} as a condition of its own: {condition}"
            )
        (
            column_conditions if referenced_columns & columns else other_conditions
        ).append(condition)
    return column_conditions, other_conditions
