"""Parsing and ingestion of branch CSV exports.

Spark's CSV reader accepts stray quotes and numbers such as `1e3`, which is too lenient for financial data.
Lines are validated against strict regexes instead, and invalid lines are quarantined.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import AMOUNT
from starmart.ingest.staging import IngestTables, with_parse_status
from starmart.sources.inputs import TRANSACTION_COLUMNS
from starmart.sources.warehouse import Warehouse

CSV_INGEST_TABLES = IngestTables(
    "csv_lines", "line_id", evidence=("file_name", "raw_line")
)

_HEADER_PREFIX = "transaction_id,"
# Matches a field and its trailing comma. A field is either fully quoted or has no quotes or commas.
_FIELD_PATTERN = '("[^"]*+"|[^",]*+),'
# Validation regex and target data type for each non-string field.
_TYPED_FIELDS = {
    "merchant_id": (r"-?[0-9]{1,18}", "bigint"),
    "amount": (r"-?[0-9]{1,16}(\.[0-9]{1,2})?", AMOUNT),
    "is_refund": (r"(?i:true|false|1|0)", "boolean"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `status` and the transaction columns, dropping empty lines and headers."""
    line = F.col("raw_line")
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"^(?:{_FIELD_PATTERN}){{{len(TRANSACTION_COLUMNS)}}}\z"
    )
    records = lines.filter((line != "") & ~line.startswith(_HEADER_PREFIX))
    records = records.withColumn(
        "_fields",
        F.when(
            is_well_formed, F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN))
        ),
    )

    values = {
        name: F.nullif(F.replace(F.get("_fields", index), F.lit('"')), F.lit(""))
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    checks = [values["transaction_id"].isNotNull()]
    for name, (pattern, data_type) in _TYPED_FIELDS.items():
        checks.append(values[name].isNull() | values[name].rlike(rf"^{pattern}\z"))
        values[name] = values[name].try_cast(data_type)
    return with_parse_status(
        records, F.col("_fields").isNotNull(), reduce(and_, checks), values
    ).drop("_fields")


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the staging and quarantine tables with the parsed lines. Invalid lines never fail the load."""
    with warehouse.update() as draft:
        draft.drop(CSV_INGEST_TABLES.staging, CSV_INGEST_TABLES.quarantine)
        CSV_INGEST_TABLES.append(draft, parse_lines(lines))
