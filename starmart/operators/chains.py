"""Resolve chains of linked nodes to their terminal nodes."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.sources.scratch import materialize

_JUMPS_PER_PASS = 3


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Given `edges` (node, next), return each node's terminal node (`end`) and the number of `hops` to it.

    Each node has at most one outgoing edge. Nodes that lead into a cycle get a null end. Uses pointer
    jumping, so the number of passes is logarithmic in the length of the longest chain.
    Once a pass resolves no new nodes, all remaining nodes lead into cycles.
    """
    paths = materialize(
        edges.selectExpr("node", "next AS end", "1L AS hops", "false AS done")
    )
    resolved_count = 0
    while True:
        observation = Observation()
        metrics = (F.count_if("done").alias("finished"), F.count("*").alias("nodes"))
        paths = materialize(_pointer_jump(paths).observe(observation, *metrics))
        if observation.get["finished"] in (resolved_count, observation.get["nodes"]):
            return paths.select(
                "node",
                *(
                    F.when(F.col("done"), F.col(name)).alias(name)
                    for name in ("end", "hops")
                )
            )
        resolved_count = observation.get["finished"]


def _pointer_jump(paths: DataFrame) -> DataFrame:
    shortcuts = paths.select(
        F.col("node").alias("end"), F.struct("end", "hops", "done").alias("onward")
    )
    extended_paths = paths
    for _ in range(_JUMPS_PER_PASS):
        extended_paths = lookup(extended_paths, shortcuts, ["end"]).select(
            "node",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
    return extended_paths
