"""Collect execution metrics from the Spark event log for all jobs run within a block."""

import json
import re
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    # Maximum number of rows written to files by a single task.
    largest_write: int = 0
    # Location and columns of each executed file scan.
    scans: list[tuple[str, list[str]]] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)


@contextmanager
def measured(spark, folder):
    """Yield an `ExecutionMetrics` instance that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    execution_metrics = ExecutionMetrics()
    (folder := folder / uuid4().hex).mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield execution_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    final_plans, updated_accumulator_ids = {}, set()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            execution_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            execution_metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            execution_metrics.largest_write = max(
                execution_metrics.largest_write,
                task_metrics["Output Metrics"]["Records Written"],
            )
            updated_accumulator_ids.update(
                metric["ID"] for metric in event["Task Info"]["Accumulables"]
            )
        if "sparkPlanInfo" in event:
            final_plans[event["executionId"]] = list(_walk_plan(event["sparkPlanInfo"]))

    execution_metrics.plans = [
        "\n".join(node["simpleString"] for node in nodes)
        for nodes in final_plans.values()
    ]
    # Deduplicate by accumulator ID: a reused exchange repeats its scan with the same accumulators.
    scans = {
        metric["accumulatorId"]: node["metadata"]
        for nodes in final_plans.values()
        for node in nodes
        for metric in node["metrics"]
        if "Location" in node["metadata"] and metric["name"] == "number of output rows"
    }
    execution_metrics.scans = [
        (scan["Location"].rstrip("]"), re.findall(r"(\w+):", scan["ReadSchema"]))
        for accumulator_id, scan in scans.items()
        if accumulator_id in updated_accumulator_ids
    ]


def _walk_plan(plan):
    if not plan["nodeName"].startswith(("WholeStageCodegen", "InputAdapter")):
        yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)
