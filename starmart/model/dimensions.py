"""The account and merchant dimensions, with dense surrogate keys ordered by source id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day
from starmart.operators.ordering import with_row_number


class InvalidListError(ValueError):
    """Raised when an account or merchant table is not a valid dimension source."""


def require_unique_ids(df: DataFrame, id_column: str) -> None:
    """Raise `InvalidListError` on null or duplicate ids. Duplicates would fan out fact rows in joins."""
    counts = df.groupBy(id_column).count()
    violations = counts.filter((F.col("count") > 1) | F.col(id_column).isNull()).take(5)
    if violations:
        examples = ", ".join(repr(row[id_column]) for row in violations)
        raise InvalidListError(
            f"{id_column} must be unique and not null; offenders include {examples}"
        )


def typed_accounts(accounts: DataFrame) -> DataFrame:
    """Parse `opened_on` as a date, setting invalid values to null."""
    return accounts.withColumn("opened_on", parse_day(F.col("opened_on")))


def build_account_dimension(accounts: DataFrame, first_key: int = 1) -> DataFrame:
    """Add the `account_key` surrogate key and parse `opened_on`; other columns pass through."""
    return with_row_number(
        typed_accounts(accounts), ["account_id"], "account_key", first_key
    )


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Add the `merchant_key` surrogate key; other columns pass through."""
    return with_row_number(merchants, ["merchant_id"], "merchant_key")
