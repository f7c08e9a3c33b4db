"""Queries that build the model tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.build import build_dimension_tables
from starmart.model.calendar import Calendar, year_profile
from starmart.model.dimensions import build_account_dimension, build_merchant_dimension
from starmart.model.fact import fact_rows
from starmart.model.tables import KEYED_DIMENSIONS
from starmart.sources.inputs import Inputs


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning the feed's dominant years."""
    return Calendar.of_feed(Inputs(spark, sf_dir)["txn_feed"]).days(spark)


def calendar_year_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count feed rows per year and flag the years included in the calendar."""
    return year_profile(Inputs(spark, sf_dir)["txn_feed"])


def dim_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the account dimension with dense surrogate keys and typed attributes."""
    return build_account_dimension(Inputs(spark, sf_dir)["accounts"])


def dim_merchant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the merchant dimension with dense surrogate keys."""
    return build_merchant_dimension(Inputs(spark, sf_dir)["merchants"])


def fact_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one fact row per feed row, with dimension keys and a signed amount."""
    inputs = Inputs(spark, sf_dir)
    return fact_rows(
        inputs["txn_feed"], build_dimension_tables(inputs, KEYED_DIMENSIONS)
    )
