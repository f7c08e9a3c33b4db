"""Apply account updates to a stored model while preserving existing surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model.account_history import (
    UPDATE_ORDER,
    account_versions,
    current_values,
)
from starmart.model.dimensions import build_account_dimension, typed_accounts
from starmart.model.fact import ORPHAN_ACCOUNT_ID
from starmart.model.tables import (
    APPLIED_ACCOUNT_UPDATES,
    DIM_ACCOUNT,
    EXCEPTION_FACTS,
    FACT,
)
from starmart.operators.joins import Lookup, join_lookups
from starmart.operators.versions import latest
from starmart.quality.rules import ORPHAN_ACCOUNT
from starmart.quality.validation import store_exceptions
from starmart.sources.warehouse import Release, Warehouse

ACCOUNT_HISTORY = "dim_account_history"
REPAIRS = "repaired_transactions"
UPDATED_ATTRIBUTES = ("region", "segment", "opened_on")

_REPAIR_COLUMNS = ("transaction_id", "account_id", "account_key", "amount")


def upsert_accounts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert each account's latest update (SCD Type 1), assigning new accounts keys above the current maximum.

    The latest applied update per account is stored, so an older update that arrives late has no effect.
    Returns the stored dimension with each account's `outcome`: inserted, updated or unchanged.
    """
    attributes = F.struct(*UPDATED_ATTRIBUTES)
    with warehouse.update() as draft:
        current_dim = draft[DIM_ACCOUNT]
        latest_updates = typed_accounts(_upsert_latest_updates(draft, updates)).select(
            "account_id", attributes.alias("new")
        )
        updated_columns = {
            name: F.coalesce("new", attributes)[name] for name in UPDATED_ATTRIBUTES
        }
        existing_accounts = (
            current_dim.join(latest_updates, "account_id", "left")
            .withColumns(updated_columns)
            .select(*current_dim.columns)
        )
        updated_dim = draft.replace(
            DIM_ACCOUNT,
            existing_accounts.unionByName(
                _build_new_accounts(current_dim, updates), allowMissingColumns=True
            ),
        )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == attributes, "unchanged")
        .otherwise("updated")
    )
    compared = updated_dim.join(
        current_dim.select("account_key", attributes.alias("old")),
        "account_key",
        "left",
    )
    return compared.select(*updated_dim.columns, outcome.alias("outcome"))


def store_account_history(
    warehouse: Warehouse, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Overwrite the account history (SCD Type 2) and return the stored table."""
    with warehouse.update() as draft:
        return draft.replace(ACCOUNT_HISTORY, account_versions(accounts, updates))


def repair_late_accounts(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Insert late-arriving accounts from `updates` and backfill the account key on orphan facts that now match.

    Their `orphan_account` exceptions are removed in the same release. Returns the repaired rows, which are
    also appended to an audit table. Only fact partitions that contain repaired rows are rewritten.
    """
    has_orphan_id = F.isnotnull(ORPHAN_ACCOUNT_ID)
    with warehouse.update() as draft:
        new_accounts = draft.append(
            DIM_ACCOUNT, _build_new_accounts(draft[DIM_ACCOUNT], updates)
        )
        _upsert_latest_updates(
            draft,
            _merge_join_on_account_id(
                latest(updates, ["account_id"], UPDATE_ORDER), new_accounts, "left_semi"
            ),
        )
        account_keys = (
            draft[DIM_ACCOUNT]
            .select("account_id", "account_key")
            .toDF(ORPHAN_ACCOUNT_ID, "found_key")
        )
        account_lookup = Lookup(account_keys, [ORPHAN_ACCOUNT_ID])

        def resolve_orphans(df: DataFrame) -> DataFrame:
            """Join and return only the orphan rows, setting `account_key` and `account_id` where the account now exists."""
            is_matched = F.isnotnull("found_key")
            orphan_id = F.col(ORPHAN_ACCOUNT_ID)
            id_columns = {
                "account_id": F.when(is_matched, orphan_id),
                ORPHAN_ACCOUNT_ID: F.when(~is_matched, orphan_id),
            }
            orphans = join_lookups(df.filter(has_orphan_id), [account_lookup])
            return orphans.withColumns(
                {"account_key": F.col("found_key"), **id_columns}
            )

        resolved = resolve_orphans(draft[FACT]).dropna(subset="account_id")
        repaired = draft.append(REPAIRS, resolved.select(*_REPAIR_COLUMNS, "date_key"))
        partitions = draft.parts_of(FACT, repaired)
        partition_rows = draft.read_parts(FACT, partitions)
        draft.rewrite(
            FACT,
            partitions,
            resolve_orphans(partition_rows).select(partition_rows.columns),
            partition_rows.filter(~has_orphan_id),
        )
        if partitions and EXCEPTION_FACTS in draft:
            exceptions = draft[EXCEPTION_FACTS]
            is_resolved = F.isnotnull("account_id") & (
                F.col("rule") == ORPHAN_ACCOUNT.name
            )
            open_exceptions = resolve_orphans(exceptions).filter(~is_resolved)
            store_exceptions(
                draft,
                exceptions.filter(~has_orphan_id).union(
                    open_exceptions.select(exceptions.columns)
                ),
            )
    return repaired.drop("date_key")


def _upsert_latest_updates(draft: Release, updates: DataFrame) -> DataFrame:
    """Merge `updates` with previously applied updates, then store and return the latest one per account."""
    if APPLIED_ACCOUNT_UPDATES in draft:
        updates = updates.unionByName(draft[APPLIED_ACCOUNT_UPDATES])
    return draft.replace(
        APPLIED_ACCOUNT_UPDATES, latest(updates, ["account_id"], UPDATE_ORDER)
    )


def _build_new_accounts(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    max_key = dimension.agg(F.max("account_key")).first()[0] or 0
    return build_account_dimension(
        _merge_join_on_account_id(current_values(updates), dimension, "left_anti"),
        max_key + 1,
    )


def _merge_join_on_account_id(
    df: DataFrame, accounts: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join `df` to stored accounts using a sort-merge join, which can spill to disk.

    Sorted IDs compress so well that Spark would otherwise broadcast millions of them to every task.
    """
    return df.join(accounts.select("account_id").hint("merge"), "account_id", how)
