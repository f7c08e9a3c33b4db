"""The input tables and their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "merchant_id",
    "txn_date",
    "amount",
    "is_refund",
)
TRANSACTION_SCHEMA = (
    "transaction_id string, account_id string, merchant_id bigint, txn_date string, "
    "amount decimal(18,2), is_refund boolean"
)
_ACCOUNT_SCHEMA = "account_id string, region string, segment string, opened_on string"

SCHEMAS = {
    "txn_feed": f"{TRANSACTION_SCHEMA}, received_at timestamp",
    "accounts": _ACCOUNT_SCHEMA,
    "merchants": "merchant_id bigint, merchant_name string, category string",
    "txn_corrections": f"correction_id bigint, {TRANSACTION_SCHEMA}, is_void boolean, received_at timestamp",
    "account_updates": f"update_id bigint, {_ACCOUNT_SCHEMA}, changed_at timestamp",
    "merchant_successors": "merchant_id bigint, successor_id bigint",
    "txn_csv_lines": "line_id bigint, file_name string, raw_line string",
    "txn_messages": "message_id bigint, payload string, received_at timestamp",
    "refresh_runs": "run_id bigint, run_at timestamp",
    "report_filters": (
        "filter_id bigint, regions array<string>, segments array<string>, categories array<string>, "
        "date_from date, date_to date, is_refund boolean"
    ),
}


class Inputs(Tables):
    """The input tables in one folder, each stored as `<name>.parquet` and loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's path, which is either a Parquet file or a folder of Parquet files."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def columns_of(tables: Tables, name: str) -> list[str]:
    """Return a table's column names, without loading it if its schema is declared."""
    return (
        StructType.fromDDL(SCHEMAS[name]).names
        if isinstance(tables, Inputs)
        else tables[name].columns
    )


def conform(**tables: DataFrame) -> Tables:
    """Cast DataFrames from any other source to the declared input types; extra columns are kept."""
    return {
        name: df.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(SCHEMAS[name])
            }
        )
        for name, df in tables.items()
    }
