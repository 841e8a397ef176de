"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from platewise.plans.joins import lookup
from platewise.plans.scratch import LoopScratch, materialize
from platewise.plans.sizing import shared


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the minimum reachable node.

    The iteration count grows with the logarithm of a component's size, not with its diameter,
    and the edge count never increases.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS smaller"
    )
    edges = materialize(edges.filter("node != smaller").distinct())
    loop = LoopScratch(edges.sparkSession)
    while not _is_star_forest(edges):
        with loop.step():
            edges = materialize(
                _link_smaller_neighbors(shared(_link_larger_neighbors(edges)))
            )
    roots = edges.selectExpr("smaller AS node", "smaller").distinct()
    return edges.unionByName(roots).withColumnRenamed("smaller", "component")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("lowest"))


def _link_larger_neighbors(edges: DataFrame) -> DataFrame:
    """Large-star step: link each node's larger neighbors to the minimum of its neighborhood."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "smaller")
    joined = lookup(edges, min_neighbors, "smaller", "left")
    return joined.selectExpr("node", "coalesce(lowest, smaller) AS smaller")


def _link_smaller_neighbors(edges: DataFrame) -> DataFrame:
    """Small-star step: link each node and its other smaller neighbors to its minimum neighbor."""
    joined = lookup(edges, _min_neighbors(edges), "node")
    linked = joined.selectExpr(
        "if(smaller = lowest, node, smaller) AS node", "lowest AS smaller"
    )
    return linked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, points)"
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points").alias("points")
    )
    return nodes.filter("points AND degree > 1").isEmpty()
