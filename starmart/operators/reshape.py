"""Helpers for building DataFrames from literals, aggregates and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a job summary, without using Python workers."""
    row_type = f"struct<{schema}>"
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<{row_type}>"))
    )


def build_struct(**fields: object) -> Column:
    """Build a struct from the given Columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates. Unlike a union of aggregates, this scans `df` only once."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With `fill`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
