"""Shared helpers for assigning a parse status and routing records to staging or quarantine."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.inputs import TRANSACTION_COLUMNS
from starmart.sources.warehouse import Release

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def with_parse_status(
    records: DataFrame,
    is_well_formed: Column,
    is_valid: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add `status` and the transaction `values`, which are null unless the record is both well-formed and valid."""
    status = F.when(
        is_well_formed, F.when(is_valid, OK).otherwise(BAD_VALUE)
    ).otherwise(BAD_SHAPE)
    accepted_values = {
        name: F.when(F.col("status") == OK, values[name])
        for name in TRANSACTION_COLUMNS
    }
    return records.withColumn("status", status).withColumns(accepted_values)


class IngestTables:
    """Staging and quarantine tables for one source, keyed by `record_id`.

    `evidence` lists the columns stored for rejected records, and `kept` any extra columns stored for accepted ones.
    """

    def __init__(
        self,
        source: str,
        record_id: str,
        evidence: Sequence[str],
        kept: Sequence[str] = (),
    ):
        self.source = source
        self.staging = f"stg_{source}"
        self.quarantine = f"quarantined_{source}"
        self.record_id = record_id
        self.evidence = evidence
        self.kept = kept

    def append(self, draft: Release, parsed: DataFrame) -> None:
        """Append accepted records to staging and rejected records to quarantine, parsing each only once."""
        columns = {
            self.staging: (self.record_id, *TRANSACTION_COLUMNS, *self.kept),
            self.quarantine: (self.record_id, *self.evidence, "status"),
        }
        draft.append_routed(
            parsed,
            F.when(F.col("status") == OK, self.staging).otherwise(self.quarantine),
            columns,
        )

    def outcomes(self, release: Release) -> DataFrame:
        """Return the status of every stored record, with transaction values for accepted records."""
        accepted = release[self.staging].select(
            self.record_id, F.lit(OK).alias("status"), *TRANSACTION_COLUMNS
        )
        return accepted.unionByName(
            release[self.quarantine].select(self.record_id, "status"),
            allowMissingColumns=True,
        )
