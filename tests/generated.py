"""Synthetic inputs of any size. Pseudorandom values are hashes of the row ID, so the data is deterministic."""

from pyspark.sql import functions as F

from starmart.ingest.defects import inject_feed_defects


def hash_bucket_sql(salt, num_buckets):
    return f"pmod(xxhash64('{salt}', id), {num_buckets})"


def generate_inputs(spark, rows, accounts=5_000, merchants=8, days=365):
    """Generate reference tables and a valid feed from 2024-01-01, with uniform dates and keys and 6% refunds."""
    txn_date_sql = f"date_add(DATE '2024-01-01', INT({hash_bucket_sql('day', days)}))"
    return {
        "accounts": spark.range(accounts).selectExpr(
            "format_string('A%06d', id) AS account_id",
            f"concat('Region ', {hash_bucket_sql('region', 5)}) AS region",
            f"concat('Segment ', {hash_bucket_sql('segment', 4)}) AS segment",
            "'2020-01-01' AS opened_on",
        ),
        "merchants": spark.range(merchants).selectExpr(
            "id AS merchant_id",
            "concat('Merchant ', id) AS merchant_name",
            "concat('Category ', id % 7) AS category",
        ),
        "txn_feed": spark.range(rows).selectExpr(
            "format_string('T%09d', id) AS transaction_id",
            f"format_string('A%06d', {hash_bucket_sql('account', accounts)}) AS account_id",
            f"{hash_bucket_sql('merchant', merchants)} AS merchant_id",
            f"STRING({txn_date_sql}) AS txn_date",
            f"CAST(({hash_bucket_sql('amount', 90_000)} + 100) / 100 AS decimal(18,2)) AS amount",
            f"{hash_bucket_sql('refund', 100)} < 6 AS is_refund",
            f"TIMESTAMP({txn_date_sql} + 1) AS received_at",
        ),
    }


def with_defects(inputs):
    """Return the inputs with defects injected into about 2% of the feed rows."""
    return {
        **inputs,
        "txn_feed": inject_feed_defects(inputs["txn_feed"], inputs["merchants"]).drop(
            "defect"
        ),
    }


def with_inflated_amounts(feed, one_in):
    """Inject outliers by multiplying a sample of purchase amounts by 100 and prefixing their IDs with "!"."""
    is_outlier = (
        (F.xxhash64("transaction_id") % one_in == 0)
        & (F.col("amount") > 0)
        & ~F.col("is_refund")
    )
    tagged_id = F.when(is_outlier, F.concat(F.lit("!"), "transaction_id")).otherwise(
        F.col("transaction_id")
    )
    inflated_amount = (F.col("amount") * F.when(is_outlier, 100).otherwise(1)).cast(
        "decimal(18,2)"
    )
    return feed.withColumns({"transaction_id": tagged_id, "amount": inflated_amount})
