"""Find connected components by alternating large-star and small-star operations (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.joins import null_safe_join
from grantscope.session import materialize_iteration


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = null_safe_join(
        edges,
        _find_min_neighbors(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = null_safe_join(edges, _find_min_neighbors(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(is_high) AS inner"))
        .filter("`inner`")
        .isEmpty()
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between nodes `a` and `b`, label each `node` with the smallest node in its `component`.

    The smallest node of each component is omitted from the result. The edge count never grows, and adjacency
    lists are never collected: minimums use partial aggregation and are joined back in a way that lets adaptive
    query execution split skewed partitions. Each iteration is materialized in the shared directory.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for iteration in count():
        edges = materialize_iteration(edges.distinct(), 2 * iteration + 1)
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(_large_star(edges))
