"""Account history derived from the account snapshot and its pending updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.operators.versions import build_scd2_versions, latest

UPDATE_ORDER = ("changed_at", "update_id")
VERSIONED_ATTRIBUTES = ("region", "segment")


def current_values(updates: DataFrame) -> DataFrame:
    """Return the latest values for each updated account, in the schema of the accounts table."""
    return latest(updates, ["account_id"], UPDATE_ORDER).drop(*UPDATE_ORDER)


def account_versions(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history for region and segment. The snapshot is the initial version (null `valid_from`)."""
    columns = ("account_id", *VERSIONED_ATTRIBUTES)
    changes = latest(
        updates.select(*columns, *UPDATE_ORDER),
        ["account_id", "changed_at"],
        ["update_id"],
    )
    states = accounts.select(*columns).unionByName(changes, allowMissingColumns=True)
    return build_scd2_versions(states, "account_id", "changed_at", VERSIONED_ATTRIBUTES)


def daily_values(accounts: DataFrame, updates: DataFrame, attribute: str) -> DataFrame:
    """Return an attribute's end-of-day value per UTC `date` with an update, plus its snapshot value (null date)."""
    dated_updates = updates.select(
        "account_id",
        utc_day(F.col("changed_at")).alias("date"),
        attribute,
        *UPDATE_ORDER
    )
    changes = latest(dated_updates, ["account_id", "date"], UPDATE_ORDER).drop(
        *UPDATE_ORDER
    )
    return changes.unionByName(
        accounts.select("account_id", attribute), allowMissingColumns=True
    )
