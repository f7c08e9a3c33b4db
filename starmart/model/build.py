"""Build the star schema from the three input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.calendar import MIN_YEAR_SHARE, Calendar
from starmart.model.dimensions import (
    build_account_dimension,
    build_merchant_dimension,
    require_unique_ids,
)
from starmart.model.fact import fact_rows
from starmart.model.tables import (
    DIM_ACCOUNT,
    DIM_DATE,
    DIM_MERCHANT,
    DIMENSION_TABLES,
    FACT,
    MODEL_TABLES,
    STAGING,
)
from starmart.operators.concurrency import run_concurrently
from starmart.operators.reshape import union_all
from starmart.sources.inputs import Tables


def build_dimension_tables(
    inputs: Tables,
    table_names: Sequence[str] = DIMENSION_TABLES,
    min_share: float = MIN_YEAR_SHARE,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """Build the named dimensions without writing them. If `strict`, reject inputs with duplicate or null ids."""
    spark = inputs["accounts"].sparkSession
    builders = {
        DIM_DATE: lambda: Calendar.of_feed(inputs["txn_feed"], min_share).days(spark),
        DIM_ACCOUNT: lambda: build_account_dimension(inputs["accounts"]),
        DIM_MERCHANT: lambda: build_merchant_dimension(inputs["merchants"]),
    }
    checks = {
        DIM_ACCOUNT: lambda: require_unique_ids(inputs["accounts"], "account_id"),
        DIM_MERCHANT: lambda: require_unique_ids(inputs["merchants"], "merchant_id"),
    }
    steps = [builders[name] for name in table_names] + [
        check for name, check in checks.items() if strict and name in table_names
    ]
    return dict(zip(table_names, run_concurrently(spark, *steps)))


def build_model_tables(
    inputs: Tables, min_share: float = MIN_YEAR_SHARE, strict: bool = True
) -> dict[str, DataFrame]:
    """Build the five model tables without writing them. The staging table is the raw feed, kept for lineage."""
    feed = inputs["txn_feed"]
    dimensions = build_dimension_tables(inputs, min_share=min_share, strict=strict)
    return {**dimensions, FACT: fact_rows(feed, dimensions), STAGING: feed}


def table_row_counts(
    tables: Tables, table_names: Sequence[str] = MODEL_TABLES
) -> DataFrame:
    """Return the `row_count` of each named table."""
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in table_names
    )
