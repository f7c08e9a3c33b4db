"""A denormalized export of the model, for dashboard imports and ad-hoc analysis."""

from pyspark.sql import functions as F

from starmart.model.star import DIMENSIONS, StarSchema
from starmart.sources.warehouse import Warehouse

EXTRACT = "transaction_extract"
EXTRACT_COLUMNS = (
    "transaction_id",
    "date",
    "year",
    "quarter",
    "month",
    "is_weekend",
    "account_id",
    "region",
    "segment",
    "merchant_id",
    "merchant_name",
    "category",
    "amount",
    "signed_amount",
    "is_refund",
)
_PARTITION_COLUMNS = ("year", "month")


def export_transactions(warehouse: Warehouse, star: StarSchema) -> str:
    """Overwrite the export of transactions matching all dimensions and return the root of its year/month partitions."""
    in_calendar_range = F.expr("date_key DIV 10000").between(
        star.calendar.first_year, star.calendar.last_year
    )
    month_key = F.when(in_calendar_range, F.expr("date_key DIV 100"))
    extract_df = star.attach(
        star.fact, *EXTRACT_COLUMNS, matched=DIMENSIONS, gathered_by=month_key
    ).select(*EXTRACT_COLUMNS)
    with warehouse.update() as draft:
        draft.export(EXTRACT, extract_df, _PARTITION_COLUMNS)
    return draft.folders(EXTRACT)[0]
