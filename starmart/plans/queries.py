"""Entry points that run each batch job end to end on a directory of input tables and return its stored output.

Each call uses a new temporary warehouse that exists for the lifetime of the application.
"""

from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL, total
from starmart.model.build import table_row_counts
from starmart.model.dimensions import build_account_dimension
from starmart.model.star import FeedStar
from starmart.model.tables import EXCEPTIONS, FACT, MODEL_TABLES, STAGING
from starmart.operators.concurrency import run_concurrently
from starmart.operators.reshape import create_literal_df, union_all
from starmart.plans import account_changes, corrections, extract, loads, multi_source
from starmart.quality.rules import STANDARD_RULES
from starmart.sources.inputs import Inputs, Tables
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.starmart.jdbc.url"
# Maximum exception rate that each consumer accepts.
MAX_RATES = {"strict": 0.02, "normal": 0.05}
LIFECYCLE_MAX_RATE = 0.035
# Jobs that demonstrate incremental loading use the rows received before this cutoff as their initial load.
FIRST_LOAD_BEFORE = datetime(2025, 1, 1, tzinfo=UTC)


def multi_source_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model from the feed, branch CSV lines and terminal messages, and reconcile each source."""
    warehouse = Warehouse.temporary(spark)
    multi_source.refresh_from_all_sources(warehouse, Inputs(spark, sf_dir))
    return multi_source.reconcile_sources(warehouse.latest())


def star_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the fully resolved transactions partitioned by month and read them back."""
    warehouse = Warehouse.temporary(spark)
    extract.export_transactions(warehouse, FeedStar.read(spark, sf_dir))
    return warehouse.read(extract.EXTRACT)


def incremental_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the earlier half of the scheduled runs, then the rest, and return the per-run load report."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    runs = inputs["refresh_runs"]
    mean_run_at = runs.agg(F.avg(F.unix_seconds("run_at"))).first()[0]
    for run_batch in (
        runs.filter(F.unix_seconds("run_at") <= F.lit(mean_run_at)),
        runs,
    ):
        loads.load_new_runs(warehouse, inputs, run_batch)
    return loads.build_load_report(warehouse.latest())


def constrained_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load with constraint checks and return each feed row's status: `loaded` or its quarantine reason."""
    warehouse = Warehouse.temporary(spark)
    loads.load_with_constraints(warehouse, Inputs(spark, sf_dir))
    loaded = warehouse.read(FACT).select(
        "transaction_id", "received_at", F.lit("loaded").alias("status")
    )
    return loaded.unionByName(warehouse.read(loads.QUARANTINE).select(*loaded.columns))


def daily_spend_maintenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily spend summary, apply corrections and return the stored result."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    star = FeedStar(inputs)
    with warehouse.update() as draft:
        corrections.DAILY_SPEND.build(draft, star)
    with warehouse.update() as draft:
        corrections.DAILY_SPEND.correct(draft, star, inputs["txn_corrections"])
    return corrections.DAILY_SPEND.read(warehouse.latest())


def dim_account_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the updates into the account dimension and return it with each account's change type."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.update() as draft:
        draft.replace(
            account_changes.DIM_ACCOUNT, build_account_dimension(inputs["accounts"])
        )
    return account_changes.upsert_accounts(warehouse, inputs["account_updates"])


def dim_account_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each account's region and segment."""
    inputs = Inputs(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    return account_changes.store_account_history(
        warehouse, inputs["accounts"], inputs["account_updates"]
    )


def _initial_load_inputs(inputs: Inputs) -> Tables:
    initial_feed = inputs["txn_feed"].filter(F.col("received_at") < FIRST_LOAD_BEFORE)
    return {
        "txn_feed": initial_feed,
        "accounts": inputs["accounts"],
        "merchants": inputs["merchants"],
    }


def _count_visible_rows(warehouse: Warehouse) -> int:
    release = warehouse.latest()
    return release[FACT].count() if FACT in release else 0
