"""Test retries of tasks that fail while writing a file. Enabling retries requires a separate Spark session."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from starmart.llm.arrays import flatten_bytes
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.session import get_session


def bytes_at_the_second_attempt(texts):
    if TaskContext.get().attemptNumber() == 0:
        raise InterruptedError("lost for the test")
    return flatten_bytes(texts)


def write_and_read(folder):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark = get_session("local[2,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    docs_df = spark.range(90).selectExpr(
        "id AS doc_id", "format_string('%02d', id) AS text"
    )
    manifest_count = write_token_files(
        docs_df, bytes_at_the_second_attempt, folder
    ).count()
    return manifest_count, sorted(
        map(tuple, read_token_files(spark, folder, "u1").collect())
    )


def test_ignores_files_from_failed_attempts(tmp_path, monkeypatch, pytestconfig):
    monkeypatch.setenv("PYTHONPATH", str(pytestconfig.rootpath), prepend=":")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        manifest_count, rows = pool.submit(write_and_read, str(tmp_path)).result()
    assert manifest_count == 3 and len(list(tmp_path.glob("*.s8b"))) == 6
    assert rows == [(doc_id, 2 * doc_id, 2, b"%02d" % doc_id) for doc_id in range(90)]
