"""Transaction corrections: full-row replacements, where the latest takes precedence."""

from pyspark.sql import DataFrame

from starmart.operators.versions import latest
from starmart.sources.inputs import TRANSACTION_COLUMNS

CORRECTION_ORDER = ("received_at", "correction_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each transaction id."""
    return latest(corrections, ["transaction_id"], CORRECTION_ORDER)


def replacement_rows(corrections: DataFrame) -> DataFrame:
    """Convert corrections to replacement feed rows, excluding voids."""
    return corrections.filter("is_void IS NOT TRUE").select(*TRANSACTION_COLUMNS)
