"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.definitions import with_model_ctes
from starmart.operators import skew
from starmart.sources.inputs import SCHEMAS, Inputs


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def txn(
    transaction_id,
    account="A1",
    merchant=1,
    day="2024-01-15",
    amount=10,
    refund=False,
    received="2024-01-16",
):
    return (
        transaction_id,
        account,
        merchant,
        day,
        money(amount),
        refund,
        utc_timestamp(received),
    )


def correction(correction_id, transaction_id, void=False, **txn_fields):
    *row, received_at = txn(transaction_id, **txn_fields)
    return correction_id, *row, void, received_at


def arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, ddl))


def write_inputs(spark, data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return Inputs(spark, str(data_dir))


def row_multiset(result):
    """Return the rows of a DataFrame, Arrow table or list as a multiset, rounding floats to ten significant digits."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in result
    )


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_model_sql(data_dir, statement):
    """Run a SQL statement that may reference the star schema CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_model_ctes(statement)).to_pylist()
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_plans(spark):
    """Force large-table plans on small inputs: no automatic broadcast joins, salted hot keys and multi-partition sorts."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with patch.object(skew, "SAMPLE_ONE_IN", 1), session_settings(spark, settings):
        yield
