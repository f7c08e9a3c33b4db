"""Parsing and validation of JSON messages from payment terminals."""

import re
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starmart.ingest.staging import (
    BAD_SHAPE,
    BAD_VALUE,
    OK,
    IngestTables,
    with_parse_status,
)
from starmart.ingest.strict_json import JsonNumber, parse_top_level_members
from starmart.sources.inputs import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from starmart.sources.shipping import ship_package

MESSAGE_INGEST_TABLES = IngestTables(
    "messages", "message_id", evidence=("payload", "received_at"), kept=("received_at",)
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Allowed types for each JSON field, as reported by `schema_of_variant`.
_FIELD_TYPES = {
    "transaction_id": "STRING",
    "account_id": "STRING",
    "merchant_id": "BIGINT",
    "txn_date": "STRING",
    "amount": "BIGINT|DECIMAL|DOUBLE",
    "is_refund": "BOOLEAN",
}
_CENT = Decimal("0.01")
_ROUNDS_OUT_OF_RANGE = Decimal("9999999999999999.995")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload`, adding `status` and the transaction columns.

    Spark's parser handles nearly all messages, but it rejects some valid ones, such as those with very long
    numbers or very deep nesting. Rejected messages are therefore reparsed by a fallback parser without those limits.
    """
    ship_package(messages.sparkSession)
    result_schema = f"status string, {TRANSACTION_SCHEMA}"
    arrow_type = to_arrow_type(StructType.fromDDL(result_schema))

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else _parse_payload(text)
                for text in payloads.to_pylist()
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer cannot duplicate the call, and with it the entire first parse.
    fallback_udf = F.arrow_udf(parse_batch, result_schema).asNondeterministic()
    rejected_payload = F.when(F.col("status") != OK, F.col("payload"))
    parsed = _parse_in_spark(messages).withColumn(
        "_again", fallback_udf(rejected_payload)
    )
    output_columns = {
        name: F.coalesce(f"_again.{name}", name)
        for name in ("status", *TRANSACTION_COLUMNS)
    }
    return parsed.withColumns(output_columns).drop("_again")


def _parse_payload(payload: str) -> dict:
    if (fields := parse_top_level_members(payload)) is None:
        return {"status": BAD_SHAPE}
    non_null_fields = {
        name: fields[name]
        for name in TRANSACTION_COLUMNS
        if fields.get(name) is not None
    }
    values = {name: _typed(name, value) for name, value in non_null_fields.items()}
    is_valid = "transaction_id" in values and None not in values.values()
    return {"status": OK, **values} if is_valid else {"status": BAD_VALUE}


def _typed(name: str, value: object) -> object:
    """Convert a JSON value to its column's type, returning None if it has the wrong type or is out of range."""
    if name == "is_refund":
        return value if isinstance(value, bool) else None
    if name not in ("merchant_id", "amount"):
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
    if not isinstance(value, JsonNumber):
        return None
    if name == "merchant_id":
        is_integer = re.fullmatch(r"-?[0-9]{1,19}", value.literal)
        return (
            int(value.literal)
            if is_integer and -(2**63) <= int(value.literal) < 2**63
            else None
        )
    mantissa, _, exponent = value.literal.lower().partition("e")
    # Clamp the exponent: beyond this bound, any nonzero amount already overflows or rounds to zero.
    max_exponent = len(mantissa) + 20
    amount = Decimal(
        f"{mantissa}e{max(-max_exponent, min(Decimal(exponent or 0), max_exponent))}"
    )
    return (
        amount.quantize(_CENT, ROUND_HALF_UP)
        if amount.copy_abs() < _ROUNDS_OUT_OF_RANGE
        else None
    )


def _parse_in_spark(messages: DataFrame) -> DataFrame:
    """Parse messages with Spark's built-in JSON parser. Accepted rows are final; rejected rows need the fallback.

    A typed parse alone would coerce 17 to "17" and "9.50" to 9.50, so the fields are also read
    as variants, which preserve their JSON types. The typed parse rounds amounts without floating point.
    """
    payload = F.col("payload")
    variant_schema = ", ".join(f"{name} variant" for name in TRANSACTION_COLUMNS)
    records = messages.withColumns(
        {
            "_members": F.from_json(
                payload,
                f"{variant_schema}, unread string",
                {"columnNameOfCorruptRecord": "unread"},
            ),
            "_typed": F.from_json(payload, TRANSACTION_SCHEMA),
        }
    )
    fields = F.col("_members")
    values = {name: F.col("_typed")[name] for name in TRANSACTION_COLUMNS}
    checks = [fields["unread"].isNull(), values["transaction_id"].isNotNull()]
    for name, allowed_types in _FIELD_TYPES.items():
        actual_type = F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID"))
        checks.append(
            (actual_type == "VOID")
            | (actual_type.rlike(f"^({allowed_types})") & values[name].isNotNull())
        )
    return with_parse_status(
        records, _is_single_json_object(payload), reduce(and_, checks), values
    ).drop("_members", "_typed")


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object.

    Spark ignores trailing content after a JSON value, so the payload is parsed inside both an array and an
    object. No trailing content is valid in both.
    """
    array_length = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    wrapper_object = F.from_json(
        F.concat(F.lit('{"value":'), payload, F.lit("}")),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        payload.rlike(r"^\s*\{") & (array_length == 1) & (F.size(wrapper_object) == 1)
    )
