"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, a path converges in a logarithmic number of iterations, and a high-degree node costs only a
min aggregation and a lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from orderloom.operators.joins import lookup_join
from orderloom.runtime.scratch import materialize_measuring


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges, metrics = materialize_measuring(
        directed_edges.filter("node > root").distinct(), moved=count("*")
    )
    while metrics["moved"]:
        edges, metrics = materialize_measuring(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbor, if any."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "beyond")
    return lookup_join(edges, min_neighbors, "root", "left").selectExpr(
        "node", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbors to the node's minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.max("moved").alias("moved")
    )
    redirected_edges = (
        lookup_join(edges.drop("moved"), min_neighbors, "node")
        .filter("root > least")
        .selectExpr("root AS node", "least", "true AS moved")
    )
    return (
        min_neighbors.unionByName(redirected_edges)
        .groupBy("node", col("least").alias("root"))
        .agg(F.max("moved").alias("moved"))
    )
