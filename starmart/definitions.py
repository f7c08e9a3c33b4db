"""Reference SQL for the queries that have an exact result.

The SQL runs on DuckDB against the input tables and is written for clarity rather than
scale. The tests compare each query's output with its reference SQL.
"""

import sys
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(query: Callable) -> bool:
    """Return whether a query has reference SQL. Approximate queries and ML models do not."""
    return _get_sql_path(query).is_file()


def load_query_sql(query: Callable) -> str:
    """Load a query's reference SQL from its package's `sql` folder as a single statement."""
    return with_model_ctes(_get_sql_path(query).read_text(encoding="utf-8"))


def with_model_ctes(statement: str) -> str:
    """Prepend the shared calendar, dimension, feed and exception CTEs to a statement."""
    shared_ctes = (files("starmart.model") / "sql" / "star_schema.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def _get_sql_path(query: Callable) -> Traversable:
    return (
        files(sys.modules[query.__module__].__package__)
        / "sql"
        / f"{query.__name__}.sql"
    )
