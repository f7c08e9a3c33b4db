import pyarrow as pa

from starmart.llm.runtime import map_batches, prepare_workers
from starmart.session import overridden

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_map_batches_limits_batch_size_without_dropping_rows(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(0, 3_000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    batch_stats = map_batches(
        texts_df, measure_batches, "rows long, size long"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 3_000
    assert max(batch.size for batch in batch_stats) < 5 * 2**20


def test_prepare_workers_preserves_configured_batch_size(spark):
    with overridden(spark, {BATCH_SETTING: "32m"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_SETTING) == "32m"
