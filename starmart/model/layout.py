"""The model's warehouse storage layout. All jobs that build or modify the model follow it to stay compatible.

The fact table has the columns of `stored_fact_rows`. It is partitioned by month and sorted by day, so reports
read, and updates rewrite, only the relevant partitions.
"""

import hashlib
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.fact import stored_fact_rows
from starmart.model.tables import (
    DIMENSION_TABLES,
    EXCEPTIONS,
    FACT,
    FACT_RECORDS,
    MERGED_CORRECTIONS,
)
from starmart.operators.joins import KeySet
from starmart.operators.reshape import union_all
from starmart.sources.inputs import Tables
from starmart.sources.warehouse import Release

# Null dates and dates outside these years go to partition 0, so that typos do not create extra partitions.
FIRST_YEAR, LAST_YEAR = 1980, 2079
FACT_PARTITION_EXPR = (
    f"IF(date_key DIV 10000 BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, date_key DIV 100, 0)"
)

VALIDATION_METADATA_KEY = "validation"
_VALIDATED_FOLDERS_KEY = "validated_folders"


def append_fact(draft: Release, rows: DataFrame) -> None:
    """Append rows to the fact table, skipping late-arriving rows superseded by an already merged correction."""
    if MERGED_CORRECTIONS in draft:
        rows = union_all(
            KeySet(draft[MERGED_CORRECTIONS].select("transaction_id")).others(rows)
        )
    draft.append(FACT, rows, parted_by=FACT_PARTITION_EXPR, sorted_by=["date_key"])


def append_feed(draft: Release, feed: DataFrame, dimensions: Tables) -> None:
    """Append feed rows like `append_fact`, using one shuffle for key lookups and partitioning where possible."""
    if MERGED_CORRECTIONS in draft:
        append_fact(draft, stored_fact_rows(feed, dimensions))
    else:
        rows = stored_fact_rows(
            feed, dimensions, gathered_by=F.expr(FACT_PARTITION_EXPR)
        )
        draft.append(
            FACT,
            rows,
            parted_by=FACT_PARTITION_EXPR,
            sorted_by=["date_key"],
            in_place=True,
        )


def drop_fact(draft: Release) -> None:
    """Drop the fact table, its dependent tables and its validation metadata before a rebuild."""
    draft.drop(FACT, *FACT_RECORDS)
    for metadata_key in (VALIDATION_METADATA_KEY, _VALIDATED_FOLDERS_KEY):
        draft.notes.pop(metadata_key, None)


def read_fact_partitions(
    release: Release, start_date: date, end_date: date
) -> DataFrame:
    """Read the fact partitions that may contain rows in the inclusive date range."""
    months = range(
        start_date.year * 100 + start_date.month,
        end_date.year * 100 + end_date.month + 1,
    )
    outlier_partitions = (
        ["0"] if start_date.year < FIRST_YEAR or end_date.year > LAST_YEAR else []
    )
    return release.read_parts(
        FACT,
        [partition for partition in release.parts(FACT) if int(partition) in months]
        + outlier_partitions,
    )


def record_validation(draft: Release, results: dict) -> None:
    """Record validation results with a fingerprint of the folders that were validated."""
    draft.notes |= {
        VALIDATION_METADATA_KEY: results,
        _VALIDATED_FOLDERS_KEY: _fingerprint(draft),
    }


def is_validated(release: Release) -> bool:
    """Check whether the fact, dimension and exception tables are unchanged since the last validation."""
    return release.notes.get(_VALIDATED_FOLDERS_KEY) == _fingerprint(release)


def _fingerprint(release: Release) -> str:
    """Hash the tables' folder paths. Written folders are immutable, so their paths identify their content."""
    tables = [name for name in (FACT, *DIMENSION_TABLES, EXCEPTIONS) if name in release]
    folders = sorted(
        folder.removeprefix(release.root)
        for name in tables
        for folder in release.folders(name)
    )
    return hashlib.sha256("\n".join(folders).encode()).hexdigest()
