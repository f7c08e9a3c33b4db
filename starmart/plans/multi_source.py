"""Build one model from three sources and reconcile every record received."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import safe_divide, total
from starmart.ingest.csv_lines import CSV_INGEST_TABLES, parse_lines
from starmart.ingest.messages import MESSAGE_INGEST_TABLES, parse_messages
from starmart.model.fact import FEED_SOURCE, SOURCE, with_derived_columns
from starmart.model.tables import EXCEPTION_FACTS, FACT, STAGING
from starmart.operators.concurrency import run_concurrently
from starmart.operators.reshape import create_literal_df, union_all
from starmart.plans.refresh import RefreshReport, rebuild
from starmart.sources.inputs import TRANSACTION_COLUMNS, Tables
from starmart.sources.warehouse import Release, Warehouse

INTAKES = (CSV_INGEST_TABLES, MESSAGE_INGEST_TABLES)

_RECEIVED_METADATA_KEY = "received_records"


def refresh_from_all_sources(warehouse: Warehouse, inputs: Tables) -> RefreshReport:
    """Rebuild and validate the model from the feed and the accepted branch CSV lines and terminal messages.

    Staging and fact rows have a `source` column. Rejected records are quarantined per source, in the same release.
    """
    feed = inputs["txn_feed"]
    lines = inputs["txn_csv_lines"]
    messages = inputs["txn_messages"]
    with warehouse.update() as draft:
        draft.drop(
            *(
                table
                for ingest in INTAKES
                for table in (ingest.staging, ingest.quarantine)
            )
        )
        *counts, _, _ = run_concurrently(
            draft.spark,
            *(df.count for df in (feed, lines, messages)),
            partial(CSV_INGEST_TABLES.append, draft, parse_lines(lines)),
            partial(
                MESSAGE_INGEST_TABLES.append, draft, parse_messages(messages.distinct())
            ),
        )
        draft.notes[_RECEIVED_METADATA_KEY] = dict(
            zip([FEED_SOURCE, *(ingest.source for ingest in INTAKES)], counts)
        )
        accepted = [
            draft[ingest.staging].select(
                *TRANSACTION_COLUMNS, *ingest.kept, F.lit(ingest.source).alias(SOURCE)
            )
            for ingest in INTAKES
        ]
        combined = union_all(
            [feed.withColumn(SOURCE, F.lit(FEED_SOURCE)), *accepted], fill=True
        )
        return rebuild(draft, ChainMap({"txn_feed": combined}, inputs))


def reconcile_sources(release: Release) -> DataFrame:
    """Report received, skipped, rejected and loaded counts, revenue and exceptions per source from the stored tables.

    Headers, empty lines and duplicate messages are skipped. A source is `reconciled` if its row count and
    net revenue in the fact table exactly match those in staging.
    """

    def aggregate_by_source(
        df: DataFrame, count_alias: str, net_alias: str | None = None
    ) -> DataFrame:
        revenue_aggs = [total("signed_amount").alias(net_alias)] if net_alias else []
        return df.groupBy(SOURCE).agg(F.count("*").alias(count_alias), *revenue_aggs)

    received_counts = release.notes[_RECEIVED_METADATA_KEY].items()
    rejected = union_all(
        release[ingest.quarantine].select(F.lit(ingest.source).alias(SOURCE))
        for ingest in INTAKES
    )
    metrics = [
        create_literal_df(
            release.spark,
            list(received_counts),
            f"{SOURCE} string, received_rows bigint",
        ),
        aggregate_by_source(rejected, "rejected_rows"),
        aggregate_by_source(
            with_derived_columns(release[STAGING]), "staged_rows", "staged_net"
        ),
        aggregate_by_source(release[FACT], "loaded_rows", "net_revenue"),
        aggregate_by_source(release[EXCEPTION_FACTS], "exception_count"),
    ]
    count_columns = (
        "received_rows",
        "rejected_rows",
        "staged_rows",
        "loaded_rows",
        "exception_count",
    )
    source_totals = (
        union_all(metrics, fill=True)
        .groupBy(SOURCE)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            *(total(name).alias(name) for name in ("staged_net", "net_revenue")),
        )
    )
    return source_totals.select(
        SOURCE,
        "received_rows",
        F.expr("received_rows - rejected_rows - staged_rows").alias("skipped_rows"),
        "rejected_rows",
        "loaded_rows",
        "net_revenue",
        "exception_count",
        safe_divide(F.col("exception_count"), F.col("loaded_rows")).alias(
            "exception_rate"
        ),
        F.expr("loaded_rows = staged_rows AND net_revenue <=> staged_net").alias(
            "reconciled"
        ),
    )
