"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps concurrently in the caller's job group, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
