"""Command-line interface for scheduled jobs. Results are printed to stdout as a single line of JSON."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starmart.catalog import all_queries
from starmart.plans.account_changes import repair_late_accounts, upsert_accounts
from starmart.plans.corrections import merge_into_fact
from starmart.plans.loads import load_incremental
from starmart.plans.publishing import (
    publish_to_catalog,
    release_to_database,
    set_up_database,
)
from starmart.plans.refresh import (
    promote,
    refresh,
    refresh_database,
    validate_warehouse,
)
from starmart.quality.validation import validate
from starmart.session import get_session
from starmart.sources.database import Database
from starmart.sources.inputs import Inputs
from starmart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Validation failures are reported in the result rather than raised."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (args.run is _update or getattr(args, "catalog", None)) and _is_jdbc_url(
        args.warehouse
    ):
        parser.error("update and --catalog need a warehouse folder")
    print(json.dumps(args.run(get_session(), args)))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    inputs = Inputs(spark, args.inputs)
    if not _is_jdbc_url(args.warehouse):
        return _run_and_publish(
            spark, args, lambda warehouse: refresh(warehouse, inputs).as_dict()
        )
    database = Database(spark, args.warehouse)
    if args.max_rate is None:
        report = refresh_database(database, inputs)
        set_up_database(database, database)
        return report.as_dict()
    candidate = Warehouse.temporary(spark)
    report = refresh(candidate, inputs)
    return {
        **report.as_dict(),
        "published": release_to_database(candidate, database, args.max_rate),
    }


def _update(spark: SparkSession, args: argparse.Namespace) -> dict:
    inputs = Inputs(spark, args.inputs)

    def update(warehouse: Warehouse) -> dict:
        load_incremental(warehouse, inputs)
        if args.corrections:
            merge_into_fact(warehouse, inputs["txn_corrections"])
        if args.accounts:
            upsert_accounts(warehouse, inputs["account_updates"])
            repair_late_accounts(warehouse, inputs["account_updates"])
        return validate_warehouse(warehouse).as_dict()

    return _run_and_publish(spark, args, update)


def _run_and_publish(
    spark: SparkSession, args: argparse.Namespace, job: Callable[[Warehouse], dict]
) -> dict:
    """Run a job on the live warehouse, or on the candidate if a quality gate is set, then update the catalog."""
    live_warehouse = Warehouse(spark, args.warehouse)
    if args.max_rate is None:
        result = job(live_warehouse)
    else:
        candidate = live_warehouse.for_target("candidate")
        result = {
            **job(candidate),
            "published": promote(candidate, live_warehouse.target, args.max_rate),
        }
    if args.catalog and result.get("published", True):
        publish_to_catalog(live_warehouse.latest(), args.catalog)
    return result


def _validate(spark: SparkSession, args: argparse.Namespace) -> dict:
    if _is_jdbc_url(args.warehouse):
        return validate(Database(spark, args.warehouse)).as_dict()
    return validate_warehouse(Warehouse(spark, args.warehouse)).as_dict()


def _query(spark: SparkSession, args: argparse.Namespace) -> dict:
    all_queries()[args.name](spark, args.inputs).write.parquet(args.output)
    return {args.name: spark.read.parquet(args.output).count()}


def _is_jdbc_url(warehouse: str) -> bool:
    return warehouse.startswith("jdbc:")


def _build_parser() -> argparse.ArgumentParser:
    inputs_parser = argparse.ArgumentParser(add_help=False)
    inputs_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="warehouse folder or JDBC connection string"
    )
    publish_parser = argparse.ArgumentParser(
        add_help=False, parents=[inputs_parser, warehouse_parser]
    )
    publish_parser.add_argument(
        "--max-rate", type=float, help="publish only up to this exception rate"
    )
    publish_parser.add_argument(
        "--catalog",
        help="catalog database in which to offer the published tables and views",
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="Dimensional reporting on Spark."
    )
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "refresh", parents=[publish_parser], help="rebuild and validate the model"
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "update", parents=[publish_parser], help="load only what is new, and validate"
    )
    command.add_argument(
        "--corrections", action="store_true", help="also merge txn_corrections"
    )
    command.add_argument(
        "--accounts", action="store_true", help="also apply account_updates"
    )
    command.set_defaults(run=_update)

    command = commands.add_parser(
        "validate", parents=[warehouse_parser], help="validate the stored model"
    )
    command.set_defaults(run=_validate)

    command = commands.add_parser(
        "query",
        parents=[inputs_parser],
        help="write a ready-made query's result as Parquet",
    )
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    command.set_defaults(run=_query)
    return parser
