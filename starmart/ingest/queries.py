"""Ingestion queries that produce feed rows from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.ingest.csv_lines import CSV_INGEST_TABLES, ingest_lines
from starmart.ingest.defects import inject_feed_defects
from starmart.sources.inputs import TRANSACTION_COLUMNS, Inputs
from starmart.sources.warehouse import Warehouse


def csv_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV exports and return each line's status and values from the staging and quarantine tables."""
    warehouse = Warehouse.temporary(spark)
    ingest_lines(warehouse, Inputs(spark, sf_dir)["txn_csv_lines"])
    return CSV_INGEST_TABLES.outcomes(warehouse.latest())


def inject_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed with known defects injected into about 2% of its transactions."""
    inputs = Inputs(spark, sf_dir)
    return inject_feed_defects(
        inputs["txn_feed"].select(*TRANSACTION_COLUMNS), inputs["merchants"]
    )
