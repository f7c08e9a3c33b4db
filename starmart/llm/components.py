"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.runtime import (
    broadcast_if_small,
    join_summary,
    materialize_to_storage,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    The result is materialized and has no rows for roots. The iteration count is logarithmic in component size,
    and the edge count never grows. Neighbours are only aggregated and joined, never collected into a list, so
    adaptive query execution can split the skewed partition of a high-degree node.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize_to_storage(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_storage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_summary(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize_to_storage(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    neighbour_edges = (
        edges.join(broadcast_if_small(min_neighbours), "node")
        .filter("root <> smallest")
        .select("root", "smallest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("is_node") + 1 - F.min("is_node")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
